"""Detect duplicate declarations, which are double-counted in every total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, struct

from portledger.functions.changes import changed_columns
from portledger.operators.aggregates import summarize
from portledger.operators.joins import prefilter, star_join
from portledger.plans.staging import staged
from portledger.schema import FACT
from portledger.scratch import materialize
from portledger.sources.star import Star


def repeated_declarations(star: Star) -> DataFrame:
    """Return staged declarations that duplicate the `declaration_no` of a row with a lower id (`original_id`).

    `differs_in` lists the columns that differ from the original. Exact duplicates can be dropped safely;
    conflicting ones need manual review to decide which version is correct.
    """
    declarations = staged(star)
    key_counts = summarize(
        declarations,
        ["declaration_no"],
        original_id=F.min("declaration_id"),
        copies=count("*"),
    )
    duplicate_keys = materialize(key_counts.filter("copies > 1"))
    matched_df = materialize(
        star_join(
            prefilter(declarations, duplicate_keys.select("declaration_no")),
            duplicate_keys,
        )
    )
    originals = matched_df.filter("declaration_id = original_id").select(
        "original_id", struct("*").alias("original")
    )
    return star_join(
        matched_df.filter("declaration_id != original_id"), originals
    ).select(
        "declaration_id",
        "declaration_no",
        "original_id",
        "copies",
        datediff("created_at", "original.created_at").alias("days_after_original"),
        "declared_value",
        changed_columns(FACT.business_columns, "original").alias("differs_in"),
    )
