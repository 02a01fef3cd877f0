import base64
import gzip
import hashlib
import json
import zlib
from collections import Counter

import pytest

from portledger.llm.derivatives import derive_records
from portledger.llm.http_response import Response
from portledger.llm.warc import parse_fields, read_warc, write_warc
from tests.comparison import collect_rows
from tests.llm import corpus
from tests.llm.corpus import table

RECORDS_SCHEMA = "header string, block binary"
# The page and all records in this module are synthetic test data.
PAGE = (
    "<title>Caf&eacute;</title><script>'<p>'</script>"
    "<p>Un <b>thé</b><br>noir<!-- no --> <a class=x href='/a?b&amp;c'>ici</a>"
)


def sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_http_response(body: bytes, *fields: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body


def make_record(
    record_id: int, block: bytes, *fields: str, kind: str = "response"
) -> tuple[str, bytes]:
    header_fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2030-01-02T03:04:05Z",
        *fields,
    ]
    return (
        "\r\n".join(["WARC/1.0", *header_fields, f"Content-Length: {len(block)}"]),
        block,
    )


def serialize_records(records: list[tuple[str, bytes]]) -> bytes:
    return b"".join(
        header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def collect_derived_records(spark, records) -> list[tuple[dict, bytes]]:
    derived_df = derive_records(
        corpus.with_clashing_columns(table(spark, RECORDS_SCHEMA, records))
    )
    return [
        (dict(parse_fields(row["header"])), row["block"])
        for row in collect_rows(derived_df)
    ]


NESTED_ARCHIVE = serialize_records([make_record(9, b"inner")])
EDGE_CASE_BLOCKS = [
    b"",
    b"\r\n",
    b"x\r\n\r\n",
    b"\r\n\r\n\r\ny\r",
    bytes(range(256)) * 9000,
    NESTED_ARCHIVE,
]
EDGE_CASE_RECORDS = [
    make_record(record_id, block)
    for record_id, block in enumerate([*EDGE_CASE_BLOCKS, b"end\r\n"])
]


def test_derived_records_are_linked_and_preserve_source_fields_and_digests(spark):
    body = PAGE.encode("latin-1")
    block = make_http_response(
        body, "Content-Type: text/html; charset=ISO-8859-1", "Via: a", "Via: b"
    )
    digests = (
        f"WARC-Block-Digest: {sha1_digest(block)}",
        f"WARC-Payload-Digest: {sha1_digest(b'something else')}",
    )
    source = make_record(1, block, "WARC-Target-URI: http://a.test/", *digests)
    (metadata_header, metadata), (conversion_header, text) = derived = (
        collect_derived_records(spark, [source])
    )

    assert text.decode() == "Café\nUn thé\nnoir ici"
    assert (metadata_header["WARC-Type"], conversion_header["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_header["WARC-Concurrent-To"]
        == conversion_header["WARC-Record-ID"]
        != metadata_header["WARC-Record-ID"]
    )
    for fields, derived_block in derived:
        assert (fields["WARC-Refers-To"], fields["WARC-Target-URI"]) == (
            "<urn:test:1>",
            "http://a.test/",
        )
        assert (fields["WARC-Block-Digest"], fields["Content-Length"]) == (
            sha1_digest(derived_block),
            str(len(derived_block)),
        )
    metadata = json.loads(metadata)
    assert [": ".join(field) for field in metadata["warc_fields"]] == source[0].split(
        "\r\n"
    )[1:]
    assert metadata["http_fields"][1:] == [["Via", "a"], ["Via", "b"]]
    assert metadata["digests"]["block"]["matches"]
    payload_digest = metadata["digests"]["payload"]
    assert payload_digest == {
        "stated": sha1_digest(b"something else"),
        "actual": sha1_digest(body),
        "matches": False,
    }
    assert (metadata["status"], metadata["title"], metadata["links"]) == (
        200,
        "Café",
        ["/a?b&c"],
    )


@pytest.mark.parametrize(
    ("body", "fields"),
    [
        (b"3\r\nth\xc3\r\n1;x\r\n\xa9\r\n0\r\n\r\n", ["Transfer-Encoding: chunked"]),
        (gzip.compress("thé".encode(), mtime=0), ["content-encoding: GZIP"]),
        (zlib.compress("thé".encode())[2:-4], ["Content-Encoding: deflate"]),
        ("thé".encode("utf-8-sig"), ["Transfer-Encoding: chunked"]),
    ],
    ids=["chunked", "gzip", "bare deflate", "already joined"],
)
def test_decodes_transfer_and_content_encodings(body, fields):
    assert (
        Response.parse(
            make_http_response(
                body, "Content-Type: text/plain;\r\n charset=no-such", *fields
            )
        ).text()
        == "thé"
    )


def test_edge_case_rows(spark):
    long_text = corpus.prose(0, 100_000).encode()
    records = [
        (None, None),
        make_record(1, b"GET /", kind="request"),
        (make_record(2, b"")[0], None),
        make_record(3, make_http_response(b"\x89PNG", "Content-Type: image/png")),
        make_record(
            4,
            make_http_response(
                b"\xff not gzip", "Content-Type: text/html", "Content-Encoding: gzip"
            ),
        ),
        make_record(
            5,
            make_http_response(
                b"<a " * 50_000 + b"&#" + b"9" * 5000, "Content-Type: text/html"
            ),
        ),
        make_record(
            6, make_http_response(b"&#" + b"9" * 5000, "Content-Type: text/html")
        ),
        *[make_record(7, make_http_response(long_text, "Content-Type: text/plain"))]
        * 2,
    ]
    derived = collect_derived_records(spark, records)
    counts_by_source = Counter(
        int(fields["WARC-Refers-To"][-2]) for fields, _ in derived
    )
    assert counts_by_source == {2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 4}
    assert json.loads(derived[2][1])["fault"] == "the payload is not valid gzip"
    assert derived[-2:] == derived[-4:-2] and derived[-1][1] == long_text
    assert collect_derived_records(spark, []) == []


def test_written_files_are_valid_warc_and_round_trip(spark, tmp_path):
    records = [*EDGE_CASE_RECORDS, make_record(20, b"z" * 2**24)]
    write_warc(
        table(spark, RECORDS_SCHEMA, [*records, (None, b"no header")]).coalesce(1),
        tmp_path / "out",
    )
    (file,) = (tmp_path / "out").glob("*.warc.gz")
    assert gzip.decompress(file.read_bytes()) == serialize_records(records)
    assert zlib.decompressobj(31).decompress(file.read_bytes()) == serialize_records(
        records[:1]
    )
    rows = collect_rows(read_warc(spark, tmp_path / "out"))
    assert [(row["header"], row["block"], row["fault"]) for row in rows] == [
        (*record, None) for record in records
    ]


def test_flags_malformed_and_truncated_records(spark, tmp_path):
    (tmp_path / "whole.warc").write_bytes(serialize_records(EDGE_CASE_RECORDS))
    # This file is deliberately corrupt: it has a malformed prefix and a truncated last record.
    truncated = serialize_records(
        [make_record(1, b"sound"), make_record(2, b"x" * 50)]
    )[:-6]
    (tmp_path / "damaged.warc").write_bytes(b"junk\r\n\r\n" + truncated)
    rows = collect_rows(read_warc(spark, tmp_path))
    assert [
        (row["header"], row["block"]) for row in rows if "whole" in row["file"]
    ] == EDGE_CASE_RECORDS
    corrupt_file_records = [
        (row["block"], row["fault"])
        for row in rows
        if row["file"].endswith("damaged.warc")
    ]
    assert corrupt_file_records == [
        (b"junk", "malformed"),
        (b"sound", None),
        (b"x" * 48, "truncated"),
    ]


def test_empty_table_writes_empty_archive(spark, tmp_path):
    write_warc(table(spark, RECORDS_SCHEMA, []), tmp_path / "out")
    assert read_warc(spark, tmp_path / "out").collect() == []
