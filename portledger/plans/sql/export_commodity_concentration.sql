select row_number() over (order by total_declared_value desc nulls first, commodity_key) as report_row,
       * replace (nullif(hs_code, '') as hs_code, nullif(hs_chapter, '') as hs_chapter,
                  nullif(commodity_description, '') as commodity_description)
from $commodity_concentration
