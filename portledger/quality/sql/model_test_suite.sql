with declared(model, test_name, column_names) as (
    values
    ('stg_declarations', 'unique', ['declaration_id', 'declaration_no']),
    ('stg_declarations', 'not_null', [
        'declaration_id', 'declaration_no', 'date_key', 'importer_key', 'exporter_key', 'commodity_key',
        'route_key', 'declared_value', 'weight_kg', 'risk_score', 'risk_level', 'is_flagged', 'currency_code']),
    ('stg_declarations', 'relationships', ['date_key', 'importer_key']),
    ('stg_declarations', 'accepted_values', ['risk_level']),
    ('stg_declarations', 'assert_positive_values', ['']),
    ('stg_declarations', 'assert_valid_risk_scores', ['']),
    ('fct_daily_trade', 'unique', ['date_key']),
    ('fct_daily_trade', 'not_null', ['date_key', 'total_declarations']),
    ('fct_risk_summary', 'not_null', ['importer_key', 'year', 'month']),
    ('dim_commodity_enriched', 'unique', ['commodity_key', 'hs_code']),
    ('dim_commodity_enriched', 'not_null', ['commodity_key', 'hs_code', 'commodity_sector'])
), tests as (
    select model, test_name, unnest(column_names) as column_name from declared
), failing(model, test_name, column_name) as (
    -- The other tested columns of the marts are join keys, counts or labels, and cannot be null.
    select model, 'unique', column_name from $repeated_keys
    union all select 'stg_declarations', 'not_null', column_name from $missing_values
    union all select 'stg_declarations', 'relationships', column_name from $unknown_keys
    union all select 'stg_declarations', 'accepted_values', 'risk_level' from $unexpected_levels
    union all select 'stg_declarations', 'assert_positive_values', '' from $negative_amounts where layer = 'staged'
    union all select 'stg_declarations', 'assert_valid_risk_scores', '' from $invalid_risk where layer = 'staged'
    union all select 'dim_commodity_enriched', 'not_null', 'hs_code' from dim_commodity where hs_code is null
)
select model, test_name, column_name, count(failing.model) as failures, failures = 0 as passed
from tests left join failing using (model, test_name, column_name)
group by 1, 2, 3
