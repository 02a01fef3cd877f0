"""Derive a metadata record and a plain-text conversion record from each WARC response."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from portledger.llm.http_response import Response
from portledger.llm.page_outline import BLOCK_TAGS, replace_oversized_char_refs
from portledger.llm.texts import decode_texts, to_utf8_bytes
from portledger.llm.warc import header_field, to_record_batches, parse_fields

_RECORD_SCHEMA = pa.schema({"header": pa.string(), "block": pa.binary()})
_DEFAULT_DATE = "1970-01-01T00:00:00Z"

# If a closing delimiter is missing, match to the end of the page so that malformed HTML still parses in linear time.
_INVISIBLE_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1[^>]*>?|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(r"<(?:/?([a-zA-Z][^\s/>]*)|[!?])[^>]*>?")
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*=\s*(?:"([^"<>]*)|'([^'<>]*)|([^\s<>]*))""",
    re.IGNORECASE,
)
_LINE_BREAK_MARKERS = dict.fromkeys(BLOCK_TAGS | {"br", "title"}, "\0")


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return the `header` and `block` of the records derived from each response, without a shuffle.

    - A `metadata` record contains JSON with all WARC and HTTP fields of the source, its stated and actual digests,
      its title and links, and a `fault` if the payload could not be decoded.
    - A `conversion` record contains all visible text of an HTML or text payload, in UTF-8. It is omitted for other
      payloads.

    Both reference the response in `WARC-Refers-To` and have their own digest, and the metadata record references the
    conversion in `WARC-Concurrent-To`. Record IDs are deterministic, so task retries and duplicate rows produce
    identical records. Non-response rows and rows without a header are skipped, and a null block is treated as empty.
    Other columns are ignored.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            pair
            for batch in batches
            for pair in zip(decode_texts(batch["header"]), batch["block"])
        )
        return to_record_batches(
            (
                record
                for header, block in responses
                for record in _derive_from_response(header, block.as_py())
            ),
            _RECORD_SCHEMA,
        )

    responses_df = records_df.filter(lower(header_field("WARC-Type")) == "response")
    responses_df = responses_df.select(
        *(to_utf8_bytes(col(name)).alias(name) for name in _RECORD_SCHEMA.names)
    )
    return responses_df.mapInArrow(derive_partition, "header string, block binary")


def _derive_from_response(header: str, block: bytes) -> Iterator[tuple[str, bytes]]:
    fields = parse_fields(header)
    source_fields = {name.lower(): value for name, value in reversed(fields)}
    response = Response.parse(block)
    digests = {
        "block": _check_digest(source_fields.get("warc-block-digest"), block),
        "payload": _check_digest(
            source_fields.get("warc-payload-digest"), response.body
        ),
    }
    metadata = {
        "warc_fields": fields,
        "status": response.status,
        "http_fields": response.fields,
        "digests": digests,
    }
    try:
        text = response.text()
    except ValueError as exc:
        text, metadata["fault"] = None, str(exc)
    if text is not None and "html" in response.media_type:
        text, metadata["title"], metadata["links"] = _parse_html(text)

    source_key = header + digests["block"]["actual"]
    common_fields = {
        "WARC-Date": source_fields.get("warc-date", _DEFAULT_DATE),
        "WARC-Target-URI": source_fields.get("warc-target-uri"),
        "WARC-Refers-To": source_fields.get("warc-record-id"),
    }
    conversion_id = None if text is None else _make_record_id("conversion", source_key)
    metadata_fields = {
        "WARC-Concurrent-To": conversion_id,
        "Content-Type": "application/json",
    }
    yield _build_record(
        "metadata",
        _make_record_id("metadata", source_key),
        common_fields | metadata_fields,
        json.dumps(metadata).encode(),
    )
    if text is not None:
        yield _build_record(
            "conversion",
            conversion_id,
            common_fields | {"Content-Type": "text/plain; charset=utf-8"},
            text.encode(),
        )


def _make_record_id(record_type: str, source_key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, record_type + source_key)}>"


def _build_record(
    record_type: str, record_id: str, fields: dict[str, str | None], block: bytes
) -> tuple[str, bytes]:
    id_fields = {"WARC-Type": record_type, "WARC-Record-ID": record_id}
    fields = (
        id_fields
        | fields
        | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    )
    return (
        "\r\n".join(
            [
                "WARC/1.1",
                *(f"{name}: {value}" for name, value in fields.items() if value),
            ]
        ),
        block,
    )


def digest(data: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def _check_digest(stated: str | None, data: bytes) -> dict:
    """Compare a stated base32 or hex digest with the actual one. `matches` is None if it cannot be verified."""
    algorithm, _, value = (stated or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return {"stated": stated, "actual": digest(data), "matches": None}
    actual = digest(data, algorithm)
    matches_base32 = actual.lower().rstrip("=") == f"{algorithm}:{value}".rstrip("=")
    matches = matches_base32 or value == hashlib.new(algorithm, data).hexdigest()
    return {"stated": stated, "actual": actual, "matches": matches}


def _parse_html(page: str) -> tuple[str, str | None, list[str]]:
    """Return the visible text (one line per block), the title and the unresolved link targets."""
    page = _INVISIBLE_CONTENT.sub(
        "", replace_oversized_char_refs(page).replace("\0", "")
    )
    title_match = _TITLE.search(page)
    links = [html.unescape("".join(groups)) for groups in _LINK.findall(page)]
    parts = _TAG.split(page)
    parts[1::2] = [
        _LINE_BREAK_MARKERS.get(tag.lower(), "") if tag else "" for tag in parts[1::2]
    ]
    lines = (_collapse_whitespace(line) for line in "".join(parts).split("\0") if line)
    return (
        "\n".join(filter(None, lines)),
        title_match and _collapse_whitespace(title_match[1]),
        links,
    )


def _collapse_whitespace(text: str) -> str:
    text = html.unescape(text)
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )
