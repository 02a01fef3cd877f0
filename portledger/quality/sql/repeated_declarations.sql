with numbered as (
    select *, min(declaration_id) over same as original_id, count(*) over same as copies,
           arg_min(created_at, declaration_id) over same as first_created_at
    from $stg_declarations
    where declaration_no is not null
    window same as (partition by declaration_no)
), cells as (
    from (select declaration_id, columns(* exclude (declaration_id))::varchar from $stg_declarations)
    unpivot include nulls (cell for column_name in (columns(* exclude (declaration_id, created_at, updated_at))))
), differences as (
    select numbered.declaration_id, string_agg(own.column_name, ', ' order by place) as differs_in
    from numbered
    join cells as own using (declaration_id)
    join cells as original on original.declaration_id = original_id and original.column_name = own.column_name
    join (select name, cid as place from pragma_table_info('fact_declarations')) on name = own.column_name
    where own.cell is distinct from original.cell
    group by 1
)
select declaration_id, declaration_no, original_id, copies,
       (created_at::date - first_created_at::date)::int as days_after_original,
       declared_value, ifnull(differs_in, '') as differs_in
from numbered left join differences using (declaration_id)
where declaration_id <> original_id
