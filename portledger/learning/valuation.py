"""Regress declared value on weight to provide a valuation benchmark for each commodity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, exp, expr, log, var_pop

from portledger.functions.declarations import has_unit_value
from portledger.sources.star import Star


def _has_three_distinct_values(column: str) -> Column:
    """Return an aggregate that is true if some value lies strictly between the column's min and max.

    This holds if and only if the sum of (x - min) * (max - x) is positive. The expanded form needs only exact
    decimal sums, whereas a distinct count would shuffle nearly every row.
    """
    return expr(
        f"(min({column}) + max({column})) * sum({column})"
        f" > sum({column} * {column}) + count(*) * min({column}) * max({column})"
    )


def fit_value_weight_curves(star: Star, min_declarations: int = 10) -> DataFrame:
    """Fit a least-squares line of log value on log weight for each commodity with at least three distinct weights.

    An `elasticity` of 1 means a constant price per kilogram, and a lower value means a bulk discount. The line
    passes through the geometric means, `typical_weight_kg` and `typical_value`.
    """
    log_weight = log("weight_kg")
    log_value = log("declared_value")
    moments = (
        star.fact.filter(has_unit_value())
        .groupBy("commodity_key")
        .agg(
            count("*").alias("declarations"),
            _has_three_distinct_values("weight_kg").alias("is_spread"),
            (F.min("declared_value") < F.max("declared_value")).alias("value_varies"),
            exp(avg(log_weight)).alias("typical_weight_kg"),
            exp(avg(log_value)).alias("typical_value"),
            var_pop(log_weight).alias("weight_variance"),
            var_pop(log_value).alias("value_variance"),
            covar_pop(log_weight, log_value).alias("covariance"),
        )
    )
    return (
        moments.filter((col("declarations") >= min_declarations) & col("is_spread"))
        .join(star.commodities.select("commodity_key"), "commodity_key")
        .withColumn(
            "elasticity",
            expr("if(value_varies, try_divide(covariance, weight_variance), 0)"),
        )
        .selectExpr(
            *(
                "commodity_key",
                "declarations",
                "elasticity",
                "typical_weight_kg",
                "typical_value",
            ),
            "if(value_varies, least(try_divide(elasticity * covariance, value_variance), 1), NULL) AS r_squared",
        )
    )
