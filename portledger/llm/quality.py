"""Quality rules: remove boilerplate lines repeated across a host, and reject documents with too little text left."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    regexp_count,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from portledger.llm.frames import pack_row, unpack_row
from portledger.llm.recurrence import (
    distinct_documents,
    find_key_positions,
    find_recurring_keys,
)
from portledger.llm.texts import (
    WORD_PATTERN,
    decode_texts,
    nondeterministic_arrow_udf,
    iter_text_slices,
    to_utf8_bytes,
)
from portledger.scratch import materialize

STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_IGNORED_LINE_BYTES = (string.punctuation + " \t\v\f\r").encode()
# Maximum length in bytes at which a normalised line counts as short.
_SHORT_LINE_BYTES = 16


@dataclass(frozen=True)
class QualityThresholds:
    # A document fails outright if it has fewer words, or a higher percentage of its words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if it appears in more than this many documents of its host, regardless of the host's size.
    max_line_documents: int = 4
    # Lines of two or three words recur by chance, so they are kept while within both this host share and this count.
    max_line_share: float = 0.005
    max_short_line_documents: int = 50
    # A document that had lines removed is marked `depleted` if its remaining words fall below either threshold.
    min_words_left: int = 25
    min_share_left: float = 0.2


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
    host_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Remove each host's frequent lines from the text, and add quality statistics and flags to every row.

    Lines are split on line feeds and compared ignoring case, whitespace, ASCII punctuation and digit values.
    Lines that are empty after normalisation are never removed. A line counts once per document, and a host's
    documents with identical normalised lines, including duplicate rows, count once. If near-duplicates would
    deplete each other, the longest keeps their shared lines.

    Every row is returned, with these columns added or replaced:
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
      `n_repeat_words` (words in trigrams that occur more than once), all computed on the original text;
    - `n_removed_lines`, `n_removed_words`;
    - `base_failed`, `depleted`, and `kept`, which is true when both are false.

    A null text stays null, has no words and fails. A null host is treated as a regular host. `key_col` is only
    used to distribute duplicates across tasks, and may be null or non-unique.
    """
    df = pack_row(
        documents,
        id=col(key_col),
        text=col(text_col).cast("string"),
        host=xxhash64(host_col),
    )
    keys = line_keys(col("text"), col("host"))
    keyed = df.withColumns({"keys": keys, "line_words": _line_word_counts(col("text"))})
    distinct_docs = distinct_documents(keyed, F.min("line_words").alias("line_words"))
    is_short = col("key").bitwiseAND(1) == 1
    is_rare = (col("share") <= thresholds.max_line_share) & (
        col("documents") <= thresholds.max_short_line_documents
    )
    frequent_lines = materialize(
        find_recurring_keys(distinct_docs, thresholds.max_line_documents + 1).filter(
            ~(is_short & is_rare)
        )
    )
    exempt_lines = _find_near_duplicate_lines(distinct_docs, frequent_lines, thresholds)
    df, positions = find_key_positions(
        df, keys, distinct_docs, frequent_lines, spread_by="id", spared=exempt_lines
    )

    # Vectorised UDFs in the same projection share a Python worker, so the text is sent to it only once.
    annotated = df.withColumns(
        {"places": positions, "counts": text_statistics(col("text"))}
    )
    annotated = annotated.withColumn(
        "lines", when(size("places") > 0, split("text", "\n"))
    )
    removed_text = array_join(
        transform("places", lambda position: col("lines")[position]), "\n"
    )
    annotated = annotated.withColumn(
        "removed_words",
        coalesce(regexp_count(removed_text, lit(WORD_PATTERN)), lit(0)).cast("long"),
    )

    total_words = col("counts.n_words")
    remaining_words = col("counts.n_words") - col("removed_words")
    failed = (total_words < thresholds.min_words) | (
        100 * col("counts.n_repeat_words") > thresholds.max_repeat_percent * total_words
    )
    depleted = _has_too_few_words_left(total_words, remaining_words, thresholds)
    return unpack_row(
        annotated,
        {
            text_col: when(
                size("places") > 0, _join_remaining_lines(col("lines"), col("places"))
            ).otherwise(col("text")),
            **{name: col("counts")[name] for name in STAT_COLUMNS},
            "n_removed_lines": size("places").cast("long"),
            "n_removed_words": col("removed_words"),
            "base_failed": failed,
            "depleted": depleted,
            "kept": ~(failed | depleted),
        },
    )


def _has_too_few_words_left(
    total: Column, remaining: Column, thresholds: QualityThresholds
) -> Column:
    return (remaining < total) & (
        (remaining < thresholds.min_words_left)
        | (remaining < thresholds.min_share_left * total)
    )


def _find_near_duplicate_lines(
    distinct_docs: DataFrame, frequent_lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each line `key` that is frequent only due to near-duplicates, with the `content` hash of the longest one.

    Boilerplate appears alongside many different texts. A line is treated as main content instead if most of the
    documents containing it would be depleted, and the rest are too few to make it frequent.
    """
    documents, positions = find_key_positions(
        distinct_docs, col("keys"), distinct_docs, frequent_lines, spread_by="host"
    )
    word_counts = documents.withColumn("places", positions).selectExpr(
        "content",
        "array_distinct(transform(places, place -> keys[place])) AS lost_keys",
        "aggregate(line_words, 0L, (total, own) -> total + own) AS words",
        "aggregate(places, 0L, (total, place) -> total + line_words[place]) AS lost_words",
    )
    depleted_docs = word_counts.filter(
        _has_too_few_words_left(
            col("words"), col("words") - col("lost_words"), thresholds
        )
    )
    occurrences = depleted_docs.select(
        explode("lost_keys").alias("key"), struct("words", "content").alias("holder")
    )
    line_stats = occurrences.groupBy("key").agg(
        F.count("*").alias("copies"), F.max("holder").alias("longest")
    )
    other_doc_count = col("documents") - col("copies")
    is_main_content = (other_doc_count < col("copies")) & (
        other_doc_count <= thresholds.max_line_documents
    )
    return materialize(
        line_stats.join(frequent_lines, "key")
        .filter(is_main_content)
        .select("key", "longest.content")
    )


def _join_remaining_lines(lines: Column, removed_positions: Column) -> Column:
    """Drop the lines at `removed_positions` and join the rest, in time linear in the text length."""
    lower_bounds = array_prepend(removed_positions, -1)
    upper_bounds = array_append(removed_positions, size(lines))
    slices = zip_with(
        lower_bounds,
        upper_bounds,
        lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
    )
    return array_join(flatten(slices), "\n")


def line_keys(text: Column, seed: Column) -> Column:
    """Return the seeded hash of each normalised line, or null if it is empty. The low bit is set for short lines."""

    def hash_line(line: bytes, seed: int) -> int:
        return (xxhash.xxh3_64_intdigest(line, seed % 2**64) - 2**63) & -2 | (
            len(line) <= _SHORT_LINE_BYTES
        )

    def hash_lines(text: str, seed: int) -> list[int | None]:
        lines = (
            text.casefold()
            .encode()
            .translate(_DIGITS_TO_ZERO, _IGNORED_LINE_BYTES)
            .split(b"\n")
        )
        return [hash_line(line, seed) if line else None for line in lines]

    def hash_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        contents = (
            content
            for chunk in iter_text_slices([texts])
            for content in decode_texts(chunk)
        )
        return pa.array(
            map(hash_lines, contents, seeds.to_pylist()), pa.list_(pa.int64())
        )

    return nondeterministic_arrow_udf(hash_batch, "array<bigint>")(
        to_utf8_bytes(text), seed
    )


def _line_word_counts(text: Column) -> Column:
    """Count the words in each line."""

    def count_batch(texts: pa.Array) -> pa.Array:
        contents = (
            content.encode()
            for chunk in iter_text_slices([texts])
            for content in decode_texts(chunk)
        )
        counts = (
            [len(line.split()) for line in content.split(b"\n")] for content in contents
        )
        return pa.array(counts, pa.list_(pa.int32()))

    return nondeterministic_arrow_udf(count_batch, "array<int>")(to_utf8_bytes(text))


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, with one field per name in `STAT_COLUMNS`."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_statistics(chunk) for chunk in iter_text_slices([texts])]
        )

    return nondeterministic_arrow_udf(
        compute_batch, ", ".join(f"{name} bigint" for name in STAT_COLUMNS)
    )(to_utf8_bytes(text))


def _compute_statistics(texts: pa.Array) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    doc_indices = tokens.value_parent_indices().to_numpy()[is_word]
    contents = texts.to_pylist()
    lines_per_doc = [
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    ]
    counts = (
        np.bincount(doc_indices, minlength=len(texts)),
        np.bincount(doc_indices, pc.utf8_length(words).to_numpy(), len(texts)),
        [len(content) - len(content.translate(None, SYMBOLS)) for content in contents],
        [len(lines) - len(set(lines)) for lines in lines_per_doc],
        np.bincount(
            doc_indices[_repeated_trigram_mask(words, doc_indices)],
            minlength=len(texts),
        ),
    )
    return pa.StructArray.from_arrays(
        [np.asarray(count, np.int64) for count in counts], STAT_COLUMNS
    )


def _repeated_trigram_mask(words: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same document."""
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = doc_indices[starts].astype(np.int64)
    for offset in range(3):
        if (int(trigram_ids.max(initial=0)) + 1) * vocab_size >= 2**63:
            trigram_ids = np.unique(trigram_ids, return_inverse=True)[1]
        trigram_ids = trigram_ids * vocab_size + word_ids[starts + offset]
    trigram_ids = pa.array(trigram_ids).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(words), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
