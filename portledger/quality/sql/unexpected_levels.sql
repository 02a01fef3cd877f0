select risk_level, count(*) as n_records
from $stg_declarations
where risk_level not in ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
group by all
