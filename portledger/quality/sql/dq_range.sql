with counted(expectation, unit, violations) as (
    select 'risk_score IN [0,100]', 'out-of-range', count(*) from fact_declarations
    where risk_score not between 0 and 100
    union all select 'declared_value >= 0', 'negative', count(*) from fact_declarations where declared_value < 0
    union all select 'weight_kg >= 0', 'negative', count(*) from fact_declarations where weight_kg < 0
    union all select 'risk_level valid enum', 'invalid', count(*) from fact_declarations
    where risk_level not in ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
)
select 'range' as category, 'fact_declarations.' || expectation as name, violations = 0 as passed,
       if(passed, 'OK', violations || ' ' || unit) as detail, violations
from counted
