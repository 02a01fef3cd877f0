select commodity_key,
       count(*) as declarations,
       regr_slope(ln(declared_value), ln(weight_kg)) as elasticity,
       geomean(weight_kg) as typical_weight_kg,
       exp(regr_intercept(ln(declared_value), ln(weight_kg)) + elasticity * ln(typical_weight_kg)) as typical_value,
       if(count(distinct declared_value) > 1, regr_r2(ln(declared_value), ln(weight_kg)), null) as r_squared
from $priced_declarations
group by 1
having declarations >= 10 and count(distinct weight_kg) >= 3
