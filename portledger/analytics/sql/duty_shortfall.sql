select declaration_id, importer_key, hs_code, currency_code, declared_value, duty_rate, duty_amount,
       (declared_value::decimal(30, 2) * duty_rate * 0.01)::decimal(18, 2) as expected_duty,
       (expected_duty - duty_amount)::decimal(18, 2) as shortfall
from $stg_declarations join dim_commodity using (commodity_key)
where declaration_type = 'IMPORT' and shortfall > 0
