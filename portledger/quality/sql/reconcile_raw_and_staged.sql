select year, month,
       count(*) as declarations,
       sum(ifnull(raw.declared_value, 0))::decimal(25, 2) as raw_value,
       sum(staged.declared_value)::decimal(25, 2) as staged_value,
       (staged_value - raw_value)::decimal(25, 2) as value_gap,
       count(*) filter ((raw.declared_value >= 0 and raw.weight_kg >= 0
                         and raw.duty_amount >= 0 and raw.tax_amount >= 0) is not true) as amounts_changed,
       count(*) filter (raw.risk_score is distinct from staged.risk_score) as scores_changed,
       count(*) filter (raw.risk_level <> staged.risk_level) as levels_changed
from fact_declarations as raw
left join dim_date using (date_key)
join $stg_declarations as staged using (declaration_id)
group by 1, 2
