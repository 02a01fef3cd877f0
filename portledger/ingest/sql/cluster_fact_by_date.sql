select year::int as date_year, date_key,
       count(*) as row_count,
       sum(declared_value)::decimal(25, 2) as total_declared_value,
       min(declaration_id) as min_declaration_id,
       max(declaration_id) as max_declaration_id
from fact_declarations left join dim_date using (date_key)
group by all
