with messages as (
    select distinct * exclude (importer_key) from importer_feed
    where importer_id || importer_name || country_code || country_name || is_active is not null
), compared as (
    select *, lag(messages) over (partition by importer_id order by received_at, feed_id) as prior from messages
), versions as (
    select * exclude (prior), if(prior is null, null, concat_ws(', ',
        if(importer_name is distinct from prior.importer_name, 'importer_name', null),
        if(tax_id is distinct from prior.tax_id, 'tax_id', null),
        if(country_code is distinct from prior.country_code, 'country_code', null),
        if(country_name is distinct from prior.country_name, 'country_name', null),
        if(city is distinct from prior.city, 'city', null),
        if(registration_date is distinct from prior.registration_date, 'registration_date', null),
        if(importer_type is distinct from prior.importer_type, 'importer_type', null),
        if(is_active is distinct from prior.is_active, 'is_active', null)
    )) as changed
    from compared
)
select * exclude (received_at), received_at as valid_from,
       lead(received_at) over (partition by importer_id order by received_at, feed_id) as valid_to
from versions
where changed is distinct from ''
