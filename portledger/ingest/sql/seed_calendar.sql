select strftime(day, '%Y%m%d')::bigint as date_key,
       day::date as full_date,
       year(day)::smallint as year,
       quarter(day)::smallint as quarter,
       month(day)::smallint as month,
       rpad(monthname(day), 9, ' ') as month_name,
       weekofyear(day)::smallint as week,
       dayofmonth(day)::smallint as day_of_month,
       isodow(day)::smallint as day_of_week,
       rpad(dayname(day), 9, ' ') as day_name,
       isodow(day) > 5 as is_weekend,
       false as is_holiday,
       (year(day) + quarter(day) // 4)::smallint as fiscal_year,
       [1, 2, 3, 1][quarter(day)]::smallint as fiscal_quarter
from range(date '2022-01-01', date '2025-01-01', interval 1 day) as days(day)
where strftime(day, '%Y%m%d')::bigint not in (select date_key from dim_date)
