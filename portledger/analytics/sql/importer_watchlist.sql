with record as (
    select importer_key, count(*) as declarations,
           count(*) filter (inspection_result not in ('', 'CLEARED')) as findings
    from $stg_declarations
    group by 1
), hits as (
    select importer_key, 'duty' as screen, 1 as times from $duty_shortfall
    union all select importer_key, 'value', 1 from $undervaluation_screen
    union all select importer_key, 'control', unchecked_count from $restricted_goods_compliance
    union all select importer_key, 'split', 1 from $split_consignments
    union all select importer_key, 'shift', 1 from $tariff_shifts
), counted as (
    select importer_key, importer_id, importer_name, declarations, findings,
           sum(if(screen = 'duty', times, 0))::bigint as duty_shortfalls,
           sum(if(screen = 'value', times, 0))::bigint as undervaluations,
           sum(if(screen = 'control', times, 0))::bigint as unchecked_controls,
           sum(if(screen = 'split', times, 0))::bigint as split_runs,
           sum(if(screen = 'shift', times, 0))::bigint as tariff_shifts
    from dim_importer join record using (importer_key) left join hits using (importer_key)
    group by all
)
select *,
       len([n for n in [findings, duty_shortfalls, undervaluations, unchecked_controls, split_runs, tariff_shifts]
            if n > 0])::int as kinds_of_signal
from counted
where kinds_of_signal >= 2
