"""Read and write web archives (WARC, ISO 28500) on any file system that Spark supports.

Each record is a row with a `header` (the raw version line and named fields) and a binary `block`.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    rtrim,
)

from portledger.files import Folder, literal
from portledger.llm.texts import SLICE_BYTES, map_texts

BLANK_LINE = "\r\n\r\n"

_SEPARATOR = BLANK_LINE.encode()
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})[ \t]*(?:\r|$)", re.IGNORECASE
)
_LINE_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)


def header_field(name: str, header: str = "header") -> Column:
    """Return the first value of a header field, matching its name case-insensitively, or null if it is absent."""
    values = regexp_extract_all(
        header, lit(rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"), 1
    )
    return rtrim(get(values, 0))


def parse_fields(header: str) -> list[tuple[str, str]]:
    """Parse a WARC or HTTP header into ordered (name, value) pairs, skipping the first line and unfolding the rest."""
    lines = _LINE_FOLD_PATTERN.sub(" ", header).split("\n")[1:]
    return [
        (name.strip(), value.strip())
        for name, colon, value in (line.partition(":") for line in lines)
        if colon
    ]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `.warc.gz` and `.warc` files at `path` into `file`, `header`, `block` and `fault` columns.

    A compressed file is streamed through a single task. An uncompressed file is loaded fully into memory, because
    an input split could not distinguish a record from a payload that looks like one. No data is skipped: a record
    cut off by the end of the file has `fault` set to `truncated`, and unparseable bytes are returned as blocks with
    `fault` set to `malformed`.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for file, file_chunks in groupby(chunks, itemgetter(0)):
            records = (
                (file, *record)
                for record in _parse_records(chunk for _, chunk in file_chunks)
            )
            yield from to_record_batches(records, _READ_SCHEMA)

    def read_chunks(pattern: str, **options) -> DataFrame:
        chunks = spark.read.text(
            literal(path), pathGlobFilter=pattern, recursiveFileLookup=True, **options
        )
        return chunks.select(
            col("_metadata.file_path"), col("value").cast("binary").alias("chunk")
        )

    gzip_chunks = read_chunks("*.warc.gz", lineSep=BLANK_LINE).withColumn(
        "chunk", concat("chunk", lit(_SEPARATOR))
    )
    chunks = gzip_chunks.union(read_chunks("*.warc", wholetext=True))
    return chunks.mapInArrow(
        parse_partition, "file string, header string, block binary, fault string"
    )


def _parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[str | None, bytes, str | None]]:
    """Reassemble records from blank-line-delimited segments, using Content-Length to find the end of each block."""
    segments = (
        segment
        for chunk in chunks
        for segment in chunk.removesuffix(_SEPARATOR).split(_SEPARATOR)
    )
    segments = pairwise(chain(segments, [None]))
    for segment, next_segment in segments:
        header = segment.lstrip(b"\r\n")
        length_match = header.startswith(b"WARC/") and _CONTENT_LENGTH.search(header)
        if not length_match:
            if header:
                yield None, header, "malformed"
            continue
        length, parts, size = int(length_match[1]), [], 0
        while size < length and next_segment is not None:
            part, next_segment = next(segments)
            parts += [part, _SEPARATOR]
            size += len(part) + len(_SEPARATOR)
        data = b"".join(parts)
        is_truncated = next_segment is None and size < length + len(_SEPARATOR)
        error = (
            "truncated"
            if is_truncated
            else "malformed" if data[length:].strip(b"\r\n") else None
        )
        yield header.decode(errors="replace"), (
            data.removesuffix(_SEPARATOR) if error else data[:length]
        ), error


def to_record_batches(
    records: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size. `schema` must have a `block` field."""
    rows = []
    size = 0
    block_index = schema.get_field_index("block")
    for record in records:
        rows.append(record)
        size += len(record[block_index]) + 2**9
        if size >= 4 * SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema)
            rows, size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)


def write_warc(records: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write the records with a non-null header to a new directory, one `.warc.gz` file per partition.

    Each record is a separate gzip member, so that archive tools can seek to it. A null block is written as empty.
    """

    # Spark's text writer appends a separator to each row, so drop the member's trailing zero byte and let the
    # NUL separator restore it.
    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, compression_level, mtime=0)
        return (compressed + _EMPTY_GZIP_MEMBER if compressed[-1] else compressed)[:-1]

    block = coalesce(col("block").cast("string"), lit(""))
    serialized = concat("header", lit(BLANK_LINE), block, lit(BLANK_LINE))
    gzip_members = map_texts(
        lambda batch: pa.array(map(compress_record, batch.to_pylist()), pa.binary()),
        serialized,
        "binary",
    )
    records.filter("header IS NOT NULL").select(gzip_members.cast("string")).write.text(
        str(path), "none", lineSep="\0"
    )
    folder = Folder(records.sparkSession, path)
    for part_file in folder.find("part-*.txt"):
        name = part_file.rpartition("/")[2]
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")
