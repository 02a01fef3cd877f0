select 'raw' as layer, * from fact_declarations union all select 'staged', * from $stg_declarations
