select declaration_id, importer_key, commodity_key, hs_heading, declared_value, weight_kg,
       declared_value / weight_kg as unit_value
from fact_declarations join dim_commodity using (commodity_key)
where declared_value > 0 and weight_kg > 0
