select declaration_id, importer_key, commodity_key, unit_value,
       median(unit_value) over (partition by commodity_key) as median_unit_value,
       unit_value / median_unit_value as value_ratio,
       count(*) over (partition by commodity_key) as peer_count
from $priced_declarations
qualify peer_count >= 5 and unit_value < median_unit_value / 2
