"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "su", "ta", "ro", "pi"),
    "bb": ("sch", "ung", "ei", "ver", "keit", "ü", "pf", "zt"),
    "cc": ("eau", "qué", "oi", "ç", "eux", "gn", "è", "ail"),
}
# Column names that collide with the operators' temporary columns or need quoting.
CLASHING_COLUMNS = (
    "row",
    "id",
    "host",
    "keys",
    "places",
    "content",
    "rank",
    "tokens",
    "leader",
    "_salt",
    "a.b c",
)


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(words)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def make_documents(
    spark: SparkSession, texts: list[str | None], source: str = "site"
) -> DataFrame:
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "aa", source) for doc_id, text in enumerate(texts)],
    )


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "aa", "site"),
    (3, " \t\r\n\v\f ", "aa", None),
    (4, "12 34 -- !!", "bb", "site"),
    (5, "One", "aa", "site"),
    (6, "ÉCOLE\u00a0two\x1cwords \U0001f600 \x00", "cc", ""),
    (7, prose(7), "aa", "site"),
    (7, prose(7), "aa", "site"),
    (7, prose(70, language="bb"), "bb", "site"),
    (None, prose(8), "aa", None),
    (None, prose(9, language="bb"), None, "site"),
    (-10, prose(10, words=70_000), "aa", "site"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS))


def assert_clashing_columns_preserved(
    rows: list[dict], but: tuple[str, ...] = ()
) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in but
    )
