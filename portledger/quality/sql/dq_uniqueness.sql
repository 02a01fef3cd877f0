with counted(name, violations) as (
    values
    ('fact_declarations.declaration_no',
     (select count(*) filter (n > 1) from (select count(*) as n from fact_declarations group by declaration_no))),
    ('dim_importer.importer_id',
     (select count(*) filter (n > 1) from (select count(*) as n from dim_importer group by importer_id))),
    ('dim_exporter.exporter_id',
     (select count(*) filter (n > 1) from (select count(*) as n from dim_exporter group by exporter_id))),
    ('dim_commodity.hs_code',
     (select count(*) filter (n > 1) from (select count(*) as n from dim_commodity group by hs_code))),
    ('dim_customs_post.post_code',
     (select count(*) filter (n > 1) from (select count(*) as n from dim_customs_post group by post_code))),
    ('dim_date.date_key',
     (select count(*) filter (n > 1) from (select count(*) as n from dim_date group by date_key)))
)
select 'uniqueness' as category, name, violations = 0 as passed,
       if(passed, 'OK', violations || ' duplicate group(s)') as detail, violations
from counted
