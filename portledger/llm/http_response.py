"""Parse archived HTTP responses and decode their payloads to text."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

from portledger.llm.warc import parse_fields

# Guard against decompression bombs: a small record can expand to gigabytes, so larger payloads are reported as errors.
MAX_DECOMPRESSED_BYTES = 2**28

_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
# Browsers scan only this many bytes for an in-page charset declaration.
_CHARSET_SNIFF_BYTES = 1024


@dataclass(frozen=True)
class Response:
    status: int | None
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        """Parse a record block. Without a status line, as with non-HTTP protocols, the whole block is the body."""
        if not (status_match := _STATUS.match(block)):
            return cls(None, [], block)
        header_end = _HEADER_END.search(block)
        return cls(
            int(status_match[1]),
            parse_fields(block[: header_end.start()].decode("latin-1")),
            block[header_end.end() :],
        )

    def field(self, name: str) -> str:
        return next(
            (
                value.lower()
                for field_name, value in self.fields
                if field_name.lower() == name
            ),
            "",
        )

    @property
    def media_type(self) -> str:
        return self.field("content-type").partition(";")[0].strip()

    def text(self) -> str | None:
        """Return the decoded payload, or None if it is not text. Raises ValueError if it cannot be decompressed."""
        if not self.media_type.startswith(("text/", "application/xhtml")):
            return None
        payload = (
            _decode_chunked(self.body)
            if "chunked" in self.field("transfer-encoding")
            else self.body
        )
        payload = _decompress(payload, self.field("content-encoding"))
        charset_match = _CHARSET.search(
            f"{self.field('content-type')} {payload[:_CHARSET_SNIFF_BYTES].decode('latin-1')}"
        )
        try:
            text = payload.decode(
                charset_match[1] if charset_match else "utf-8", errors="replace"
            )
            # Some codecs yield lone surrogates, which cannot be written to a record as UTF-8.
            text.encode()
        except (LookupError, UnicodeError):
            text = payload.decode(errors="replace")
        return text.removeprefix("\ufeff")


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body. Some crawlers de-chunk the body but keep the header; such bodies are returned as is."""
    chunks, position = [], 0
    while (size_match := _CHUNK_SIZE.match(body, position)) and (
        length := int(size_match[1], 16)
    ):
        chunks.append(body[size_match.end() : size_match.end() + length])
        position = size_match.end() + len(chunks[-1])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding: {encoding}")
    # Try gzip and zlib streams first, then raw deflate.
    for wbits in (zlib.MAX_WBITS + 32, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                payload, MAX_DECOMPRESSED_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_DECOMPRESSED_BYTES:
            raise ValueError(
                f"the payload inflates to more than {MAX_DECOMPRESSED_BYTES} bytes"
            )
        return decompressed
    raise ValueError(f"the payload is not valid {encoding}")
