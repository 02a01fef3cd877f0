"""Write and read CSV exports that preserve values exactly."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part
from pyspark.sql.types import StructType

from portledger.files import Folder, literal
from portledger.operators.numbering import number_scanned_rows

# The marker file that identifies a folder as an export, and the archive folder for replaced exports.
EXPORT_MARKER = "_EXPORT"
REPLACED_EXPORTS = "_replaced"

# RFC 4180 in UTF-8. Spark would otherwise escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header. Sorted by name, they preserve the row order of `df`.

    Missing parent folders are created. An existing export at `path` stays in place until the new one is complete, and
    is then archived in the sibling `_replaced` folder; anything else at `path` raises FileExistsError. An empty
    DataFrame still produces one header-only part file. Nulls and empty strings are both written as empty fields.
    """
    parent, _, name = Folder(df.sparkSession, path).path.rpartition("/")
    folder = Folder(df.sparkSession, f"{parent}/")
    staging_name = f".{name}.{uuid.uuid4().hex}"
    target_exists = folder.has(name)
    if target_exists and not folder.has(f"{name}/{EXPORT_MARKER}"):
        raise FileExistsError(f"{folder.child(name)} exists and is no earlier export")
    # Quote empty fields in a single-column report, or they would be written as blank lines.
    empty_value = '""' if len(df.columns) == 1 else ""
    df.write.options(**_CSV_OPTIONS).csv(
        folder.child(staging_name), emptyValue=empty_value, nullValue=empty_value
    )
    folder.create_text(f"{staging_name}/{EXPORT_MARKER}", "")
    if target_exists:
        folder.make_folder(REPLACED_EXPORTS)
        folder.rename(
            name, f"{REPLACED_EXPORTS}/{datetime.now():%Y%m%d_%H%M%S_%f}_{name}"
        )
    folder.rename(staging_name, name)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).csv(
        literal(path), schema, multiLine=True, mode="FAILFAST"
    )


def read_numbered_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an export and prepend a `report_row` column with each row's row number within it."""
    df = read_csv(spark, path, schema)
    export_folder = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    return number_scanned_rows(df, "report_row", within=export_folder).select(
        "report_row", *df.columns
    )
