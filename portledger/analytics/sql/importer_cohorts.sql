with trade as (
    select *, make_date(year, 3 * quarter - 2, 1) as quarter_start
    from $stg_declarations join dim_date using (date_key) semi join dim_importer using (importer_key)
), members as (
    select importer_key, min(quarter_start) as cohort_start, count(*) over (partition by cohort_start) as cohort_size
    from trade
    group by importer_key
)
select cohort_start, quarter_start,
       count(distinct importer_key) as active_importers,
       count(*) as declarations,
       sum(declared_value)::decimal(25, 2) as total_value,
       (100 * avg(is_flagged::int))::decimal(38, 9)::decimal(5, 2) as flagged_pct,
       (100 * active_importers / cohort_size)::decimal(38, 9)::decimal(5, 2) as retained_pct
from trade join members using (importer_key)
group by cohort_start, quarter_start, cohort_size
