select layer, declaration_id, declaration_no, declared_value, weight_kg, duty_amount
from $raw_and_staged
where declared_value < 0 or weight_kg < 0 or duty_amount < 0
