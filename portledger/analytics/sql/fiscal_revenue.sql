select fiscal_year, fiscal_quarter, currency_code,
       count(*) as declarations,
       sum(duty_amount)::decimal(22, 2) as total_duty,
       sum(tax_amount)::decimal(22, 2) as total_tax,
       (total_duty + total_tax)::decimal(25, 2) as revenue,
       (sum(revenue) over (partition by fiscal_year, currency_code order by fiscal_quarter))::decimal(25, 2)
           as revenue_to_date
from $stg_declarations join dim_date using (date_key)
group by 1, 2, 3
