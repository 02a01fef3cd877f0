with counted as (
    select 'fact_declarations' as source, count(*) - count(columns([
               'declaration_no', 'date_key', 'importer_key', 'exporter_key', 'commodity_key', 'route_key',
               'declared_value', 'weight_kg', 'risk_score', 'risk_level'])) from fact_declarations
    union all by name
    select 'dim_importer' as source, count(*) - count(columns(['importer_id', 'importer_name'])) from dim_importer
    union all by name
    select 'dim_exporter' as source, count(*) - count(columns(['exporter_id', 'exporter_name'])) from dim_exporter
    union all by name
    select 'dim_commodity' as source, count(*) - count(columns(['hs_code', 'description'])) from dim_commodity
    union all by name
    select 'dim_date' as source, count(*) - count(full_date) as full_date from dim_date
)
select 'completeness' as category, source || '.' || checked as name, violations = 0 as passed,
       if(passed, 'OK', violations || ' NULL(s)') as detail, violations
from (unpivot counted on columns(* exclude (source)) into name checked value violations)
