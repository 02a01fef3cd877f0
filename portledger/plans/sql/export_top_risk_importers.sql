select row_number() over (order by avg_risk_score desc nulls first, importer_key) as report_row,
       * replace (nullif(importer_id, '') as importer_id, nullif(importer_name, '') as importer_name,
                  nullif(importer_country, '') as importer_country)
from $importer_risk_profile
qualify report_row <= 50
