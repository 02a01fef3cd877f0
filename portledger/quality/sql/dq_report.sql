select *,
       count(*) over () as total_checks,
       count(*) filter (passed) over () as passed_checks,
       count(*) filter (not passed) over () as failed_checks,
       bool_and(passed) over () as run_passed
from ($dq_completeness union all $dq_uniqueness union all $dq_referential union all $dq_range)
