with sectors(first_chapter, last_chapter, sector) as (
    values (1, 15, 'Agricultural & Food Products'), (25, 27, 'Mineral Products & Fuels'),
           (28, 38, 'Chemical & Pharmaceutical'), (50, 63, 'Textiles & Apparel'),
           (71, 71, 'Precious Metals & Stones'), (72, 76, 'Base Metals'), (78, 83, 'Base Metals'),
           (84, 85, 'Machinery & Electronics'), (86, 89, 'Transport Equipment')
), chapters as (
    select printf('%02d', unnest(range(first_chapter, last_chapter + 1))) as hs_chapter, sector from sectors
)
select commodity_key, hs_code, hs_chapter, hs_heading, hs_subheading,
       chapter_desc as hs_chapter_description,
       heading_desc as hs_heading_description,
       description as commodity_description,
       ifnull(sector, 'Other') as commodity_sector,
       unit_of_measure, duty_rate, is_restricted, is_prohibited,
       count(declaration_id) as total_declarations,
       count(distinct importer_key) as distinct_importers,
       count(distinct exporter_key) as distinct_exporters,
       ifnull(sum(declared_value), 0)::decimal(25, 2) as total_declared_value,
       ifnull(sum(weight_kg), 0)::decimal(22, 3) as total_weight_kg,
       avg(declared_value / weight_kg) filter (weight_kg <> 0) as avg_unit_value,
       ifnull(avg(risk_score), 0) as avg_risk_score,
       count(*) filter (is_flagged) as flagged_count,
       min(date_key) as first_seen_date_key,
       max(date_key) as last_seen_date_key
from dim_commodity left join chapters using (hs_chapter) left join $stg_declarations using (commodity_key)
group by all
