with states as (
    select importer_key, null::timestamp as valid_from, null::bigint as feed_id, importer_id, importer_name, tax_id,
           country_code, country_name, city, registration_date, importer_type, is_active
    from dim_importer
    union by name
    select stored.importer_key, received_at as valid_from, sent.* exclude (importer_key, received_at)
    from importer_feed as sent
    join dim_importer as stored on stored.importer_id = sent.importer_id
    where sent.importer_name is not null and sent.country_code is not null
      and sent.country_name is not null and sent.is_active is not null
),
changes as (
    select *, (importer_name, tax_id, country_code, country_name, city, registration_date, importer_type, is_active)
              as attributes
    from states
    qualify attributes is distinct from
        lag(attributes) over (partition by importer_key order by valid_from nulls first, feed_id)
),
versions as (
    select *, row_number() over in_order as version_no, lead(valid_from) over in_order as valid_to
    from changes
    window in_order as (partition by importer_key order by valid_from nulls first, feed_id)
)
select filing.*, importer_id, version_no, importer_name, importer_type,
       case when version_no is null then 'UNKNOWN' when is_active then 'ACTIVE' else 'INACTIVE' end as standing
from (select distinct feed_id, received_at, declaration_no, importer_key from declaration_feed) as filing
left join versions
  on versions.importer_key = filing.importer_key
 and (valid_from is null or valid_from <= received_at)
 and (valid_to is null or valid_to > received_at)
