with nodes as (
    select [code for code in [hs_chapter, hs_heading, hs_subheading] if code is not null] as path, *
    from (
        select hs_chapter, hs_heading, hs_subheading,
               count(*) as declarations,
               sum(declared_value)::decimal(25, 2) as total_value,
               sum(duty_amount)::decimal(22, 2) as total_duty,
               count(distinct importer_key) as distinct_importers
        from $stg_declarations join dim_commodity using (commodity_key)
        group by rollup (hs_chapter, hs_heading, hs_subheading)
        having declarations > 0
    )
)
select ['TOTAL', 'CHAPTER', 'HEADING', 'SUBHEADING'][len(node.path) + 1] as hs_level, node.* exclude (path),
       node.total_value / nullif(parent.total_value, 0) as parent_share
from nodes as node left join nodes as parent on parent.path = node.path[:-2] and len(node.path) > 0
