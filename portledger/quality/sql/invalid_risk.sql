select layer, declaration_id, declaration_no, risk_score, risk_level
from $raw_and_staged
where not (risk_score between 0 and 100 and risk_level in ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))
