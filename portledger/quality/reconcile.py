"""Reconcile raw and staged data to explain differences between the summaries (raw) and the marts (cleaned)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, struct

from portledger.functions.arithmetic import decimal_sum, zero_if_null
from portledger.functions.measures import sum_measure
from portledger.operators.joins import star_join
from portledger.plans.staging import AMOUNT_COLUMNS, cleaning_rules
from portledger.sources.star import Star


def reconcile_raw_and_staged(star: Star) -> DataFrame:
    """Compute the monthly value difference and number of rows changed by cleaning.

    Rows with no matching date are grouped under a null month. Raw and cleaned values are compared within each
    row, so the fact table is scanned once and no large join is needed.
    """
    cleaning_exprs = cleaning_rules()

    def count_changed_rows(*columns: str) -> Column:
        cleaned_struct = struct(
            *(cleaning_exprs[column].alias(column) for column in columns)
        )
        return count_if(struct(*columns) != cleaned_struct)

    raw_value = zero_if_null(sum_measure("declared_value"))
    staged_value = decimal_sum("cleaned_value", places=2, result_digits=25)
    declarations = star.fact.withColumn(
        "cleaned_value", cleaning_exprs["declared_value"]
    )
    joined_df = star_join(
        declarations, optional=[star.dates.select("date_key", "year", "month")]
    )
    return joined_df.groupBy("year", "month").agg(
        count("*").alias("declarations"),
        raw_value.alias("raw_value"),
        staged_value.alias("staged_value"),
        (staged_value - raw_value).cast("decimal(25,2)").alias("value_gap"),
        count_changed_rows(*AMOUNT_COLUMNS).alias("amounts_changed"),
        count_changed_rows("risk_score").alias("scores_changed"),
        count_changed_rows("risk_level").alias("levels_changed"),
    )
