with stale as $summary_control_totals,
enlarged as (from fact_declarations union all by name from $new_declarations),
fresh as (with fact_declarations as (from enlarged) from $summary_control_totals)
select summary,
       stale.row_count as rows_before, stale.declarations as declarations_before,
       fresh.row_count as rows_after, fresh.declarations as declarations_after, fresh.total_value as value_after
from stale join fresh using (summary)
