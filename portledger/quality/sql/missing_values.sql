with nulls as (
    select declaration_id as id, declaration_no as number, columns([
               'declaration_id', 'declaration_no', 'date_key', 'importer_key', 'exporter_key', 'commodity_key',
               'route_key', 'declared_value', 'weight_kg', 'risk_score', 'risk_level', 'is_flagged',
               'currency_code']) is null
    from $stg_declarations
)
select column_name, id as declaration_id, number as declaration_no
from (unpivot nulls on columns(* exclude (id, number)) into name column_name value is_missing)
where is_missing
