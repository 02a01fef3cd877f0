import hashlib
import os
import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit

from portledger.llm import bpe, pieces, queries
from tests.comparison import collect_rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    with duckdb.connect(config={"threads": 1}) as connection:
        yield bpe.Codec(connection, ranks)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_reference_encoder(ranks)


def assert_round_trip(codec, expected_ids, texts: list[str]) -> None:
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    packed_ids = codec.encode(text_bytes)
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in packed_ids.to_pylist()
    ] == list(map(expected_ids, texts))
    assert codec.decode(packed_ids) == text_bytes


def test_sample_document_digests_match_tiktoken(spark, data_dir, expected_ids):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    digests = collect_rows(queries.token_digests(spark, data_dir))
    assert len(digests) == len(texts)
    for row in digests:
        ids = np.array(expected_ids(texts[row["doc_id"]]), "<u4")
        assert (row["n_tokens"], row["ids_sha256"]) == (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
        )


FRAGMENTS = ["the", "'s", "ll", "  ", *"a' \n\t\u00a0\u2003\u3000\x85\x1c7é中!"]


@settings(max_examples=40, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=5
    )
)
def test_round_trips_mixed_whitespace_punctuation_and_scripts(
    codec, expected_ids, texts
):
    assert_round_trip(codec, expected_ids, texts)


def test_round_trips_all_unicode_letters_and_digits(codec, expected_ids):
    chars = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # After a letter or digit, "'s" is one token. Any other character is grouped with the apostrophe instead.
    assert_round_trip(codec, expected_ids, ["'s ".join(chars)])


def test_round_trips_very_long_words(codec, expected_ids):
    syllables = "".join(
        random.Random(0).choices(["th", "er", "ing", "é", "中"], k=4000)
    )
    assert_round_trip(
        codec,
        expected_ids,
        [" " + "a" * 9001, " " * 3000 + "x", "=" * 3001, "abcdefg" * 500, syllables],
    )


def test_handles_long_range_and_out_of_order_merges():
    # In a run of ascending code points the last pair merges first, so the run's end determines how its start is split.
    chars = [chr(0x2500 + offset).encode() for offset in range(200)]
    tokens = [bytes([byte]) for byte in range(256)] + [b"abab", b"xyz", b"ba", b"ab"]
    adjacent_pairs = [first + second for first, second in zip(chars, chars[1:])]
    tokens += [
        *dict.fromkeys(char[:2] for char in chars),
        *chars,
        *reversed(adjacent_pairs),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [b"".join(chars[:199] * 2 + chars).decode(), "xyz", "xyzxyz", "ab" * 300]
    with duckdb.connect() as connection:
        assert_round_trip(
            bpe.Codec(connection, ranks), make_reference_encoder(ranks), texts
        )


def test_full_cache_does_not_affect_results(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 100)
    for seed in (1, 2, 1):
        assert_round_trip(codec, expected_ids, [corpus.prose(seed), "<|endoftext|>"])


def test_handles_edge_case_rows(spark, ranks, expected_ids):
    rows = collect_rows(
        bpe.decode(
            bpe.encode(corpus.make_edge_case_documents(spark).coalesce(1), ranks), ranks
        )
    )
    corpus.assert_clashing_columns_preserved(rows)
    assert len(rows) == len(corpus.EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert (row["token_ids"], row["decoded"].decode()) == (
            expected_ids(row["text"] or ""),
            row["text"] or "",
        )


def test_unknown_ids_and_malformed_text_become_replacement_characters(spark, ranks):
    ids_df = corpus.table(
        spark,
        "token_ids array<bigint>",
        [([ranks[b"a"], None, -5, 2**40],), (None,), ([],)],
    )
    decoded = [
        row["decoded"].decode()
        for row in collect_rows(bpe.decode(ids_df.coalesce(1), ranks))
    ]
    assert decoded == ["a" + "\ufffd" * 3, "", ""]
    malformed_df = spark.range(0, 1, 1, 1).select(
        lit(b"caf\xe9").cast("string").alias("text")
    )
    assert (
        bpe.encode_and_decode(malformed_df, ranks).select("decoded").first()[0].decode()
        == "caf\ufffd"
    )


def test_empty_table(spark, ranks):
    assert (
        bpe.encode_and_decode(corpus.make_documents(spark, []), ranks).collect() == []
    )


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(corpus.make_documents(spark, []), {b"a": 0})
