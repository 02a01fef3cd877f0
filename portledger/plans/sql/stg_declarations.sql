select * replace (
    trim(declaration_no, ' ') as declaration_no,
    if(declared_value > 0, declared_value, 0)::decimal(15, 2) as declared_value,
    ifnull(statistical_value, declared_value) as statistical_value,
    if(weight_kg > 0, weight_kg, 0)::decimal(12, 3) as weight_kg,
    if(duty_amount > 0, duty_amount, 0)::decimal(12, 2) as duty_amount,
    if(tax_amount > 0, tax_amount, 0)::decimal(12, 2) as tax_amount,
    if(risk_score > 0, least(risk_score, 100), 0)::decimal(5, 2) as risk_score,
    upper(trim(risk_level, ' ')) as risk_level,
    is_flagged is true as is_flagged,
    upper(trim(inspection_result, ' ')) as inspection_result,
    upper(trim(declaration_type, ' ')) as declaration_type,
    upper(trim(currency_code, ' ')) as currency_code
)
from fact_declarations
