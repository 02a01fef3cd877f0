"""Read CSV files into a DataFrame of lines: `file_name`, `target_table`, `line_no` and `line_text`.

Files are read as plain text, so a large file can be split across tasks even if its quoted fields contain line
breaks. The lines are materialized once, and only those of multiline records are shuffled for reassembly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    explode,
    expr,
    lit,
    struct,
)

from portledger.files import Folder, literal
from portledger.functions.csv import UNCLOSED_QUOTE_PATTERN
from portledger.operators.joins import lookup
from portledger.operators.numbering import number_rows, number_scanned_rows
from portledger.operators.sizes import fits_broadcast
from portledger.schema import CSV_LINES
from portledger.scratch import materialize
from portledger.sources.csv_export import EXPORT_MARKER, REPLACED_EXPORTS

# Markers, checksums and archive folders that writers create alongside their data files.
_METADATA_FILE_PATTERN = re.compile(
    rf"_SUCCESS|{EXPORT_MARKER}|{REPLACED_EXPORTS}|\..*\.crc"
)


def read_drop_folder(
    spark: SparkSession, path: str, table: str | None = None
) -> DataFrame:
    """Read the lines at `path`, either from CSV files (see `read_csv_files`) or from a `.parquet` archive of lines."""
    if not str(path).rstrip("/").endswith(".parquet"):
        return read_csv_files(spark, [str(path)], table)
    lines_df = spark.read.schema(CSV_LINES.ddl).parquet(literal(path))
    return lines_df.filter(col("target_table") == table) if table else lines_df


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    table: str | None = None,
    paths_are_files: bool = False,
) -> DataFrame:
    """Recursively read the UTF-8 files at `paths`, returning one row per header or record.

    A file's target table is `table`, or the name of its parent folder by default. `line_no` is the
    line on which a record starts. File names must be unique within a target table.

    Files that Spark's readers skip get one placeholder row with `line_no` 0, so that a load can account for them. Its
    `line_text` is empty for an empty file, and null for a hidden file or folder (name starting with `_` or `.`). Set
    `paths_are_files` to skip the search for hidden files.
    """
    if not paths:
        return spark.createDataFrame([], CSV_LINES.ddl).limit(0)
    scan_df = spark.read.text(
        [literal(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    _validate_unique_file_names(_listed_files(scan_df), table)
    # Materialize the target table name with the lines, so that filtering on one table skips the others' data.
    tagged_df = scan_df.select(*_file_columns(table, "_metadata.file_path"), "value")
    raw_lines_df = number_scanned_rows(
        tagged_df, "line_no", within=col("_metadata.file_path")
    )
    # Strip the carriage return by bytes: a character-based substring would also drop a malformed byte before it.
    strip_cr_expr = r"if(endswith(value, '\r'), string(substring(binary(value), 1, octet_length(value) - 1)), value)"
    lines_df = _merge_multiline_records(raw_lines_df).selectExpr(
        "file_name", "target_table", "line_no", f"{strip_cr_expr} AS line_text"
    )
    skipped_df = _skipped_file_rows(
        scan_df,
        raw_lines_df.filter("line_no = 1"),
        [] if paths_are_files else paths,
        table,
    )
    return lines_df.unionByName(materialize(skipped_df))


def list_skipped_files(
    spark: SparkSession, folder: str, table: str | None = None
) -> DataFrame:
    """Return the `read_csv_files` placeholder rows for hidden and zero-byte files, using only a file listing."""
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal(folder))
    )
    return _skipped_file_rows(
        scan_df,
        scan_df.filter("length > 0").selectExpr("_metadata.file_path AS source"),
        [folder],
        table,
    )


def _skipped_file_rows(
    scan_df: DataFrame,
    non_empty_df: DataFrame,
    folders: Sequence[str],
    table: str | None,
) -> DataFrame:
    spark = scan_df.sparkSession
    empty_files_df = (
        _listed_files(scan_df)
        .select(_file_columns(table))
        .subtract(non_empty_df.select(_file_columns(table)))
    )
    skipped_df = empty_files_df.selectExpr("*", "0L AS line_no", "'' AS line_text")
    if hidden_path_parts := [
        path.split("/")
        for folder in folders
        for path in _find_hidden_files(Folder(spark, folder))
    ]:
        hidden_rows = {
            (name, table or folder, 0, None) for *_, folder, name in hidden_path_parts
        }
        skipped_df = skipped_df.unionByName(
            spark.createDataFrame(list(hidden_rows), CSV_LINES.ddl).coalesce(1)
        )
    return skipped_df


def _find_hidden_files(folder: Folder) -> Iterator[str]:
    if folder.path.rpartition("/")[2].startswith(("_", ".")) and not folder.has_match(
        "*"
    ):
        yield folder.path
    glob_prefix = ""
    while folder.has_match(f"{glob_prefix}*"):
        for path in folder.find(f"{glob_prefix}[_.]*"):
            if not _METADATA_FILE_PATTERN.fullmatch(path.rpartition("/")[2]):
                yield path
        glob_prefix += "[^_.]*/"


def _listed_files(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input file paths in a `source` column, without transferring them from the JVM to Python."""
    return scan_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(scan_df._jdf.inputFiles())).alias("source")
    )


def _validate_unique_file_names(files_df: DataFrame, table: str | None) -> None:
    paths_by_name_df = files_df.groupBy(_file_columns(table)).agg(
        F.min("source").alias("one"), F.max("source").alias("other")
    )
    if duplicate := paths_by_name_df.filter("one != other").first():
        raise ValueError(
            f"{duplicate.one} and {duplicate.other} have the same name and target table"
        )


def _file_columns(table: str | None, path_col: str = "source") -> list[Column]:
    name, folder = (
        expr(f"url_decode(replace(split_part({path_col}, '/', {part}), '+', '%2B'))")
        for part in (-1, -2)
    )
    return [
        name.alias("file_name"),
        (lit(table) if table else folder).alias("target_table"),
    ]


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each record with quoted line breaks into one row, regardless of how many lines it spans."""
    odd_quote_lines_df = materialize(
        lines_df.filter(
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
        ).select(
            "source",
            "line_no",
            col("value").rlike(UNCLOSED_QUOTE_PATTERN).alias("can_open"),
        )
    )
    if odd_quote_lines_df.isEmpty():
        return lines_df
    span_lines_df = materialize(
        _record_spans(odd_quote_lines_df).select(
            "source", "first", expr("explode(sequence(first, last)) AS line_no")
        )
    )
    joined_df = lookup(
        lines_df, span_lines_df, ["source", "line_no"], skew_of=odd_quote_lines_df
    )
    if not fits_broadcast(span_lines_df):
        joined_df = materialize(joined_df, compression="zstd")
    merged_df = (
        joined_df.filter("first IS NOT NULL")
        .groupBy("source", "file_name", "target_table", "first")
        .agg(
            array_join(
                array_sort(collect_list(struct("line_no", "value")))["value"], "\n"
            )
        )
        .toDF("source", "file_name", "target_table", "line_no", "value")
    )
    return (
        joined_df.filter("first IS NULL")
        .drop("first")
        .unionByName(materialize(merged_df))
    )


def _record_spans(odd_quote_lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record, given the lines with an odd quote count.

    Such a line closes the open quoted field, if there is one. Otherwise it opens a field, or has no effect if the
    quote is stray. So in a run of consecutive `can_open` lines, every other line opens a field, starting with the first.
    """
    numbered_df = number_rows(odd_quote_lines_df, ["source", "line_no"], "place")
    candidates_df = number_rows(
        numbered_df.filter("can_open"), ["place"], "rank"
    ).withColumn("run", expr("place - rank"))
    run_starts_df = candidates_df.groupBy("source", "run").agg(
        F.min("place").alias("run_start")
    )
    opening_lines_df = lookup(candidates_df, run_starts_df, ["source", "run"]).filter(
        "(place - run_start) % 2 = 0"
    )
    return opening_lines_df.select(
        "source", (col("place") + 1).alias("place"), col("line_no").alias("first")
    ).join(
        numbered_df.select("source", "place", col("line_no").alias("last")),
        ["source", "place"],
    )
