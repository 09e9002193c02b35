"""Format and parse individual WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_AHEAD_BYTES = 1 << 18
_INITIAL_READ_BYTES = 1 << 12
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        return quote(self.url or "about:blank", _URI_CHARACTERS)

    def record_id(self, digest: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url} {digest}').urn}>"


def format_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Serialize a response record, or a revisit (HTTP header, no payload) if `original` is given."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_header += f"Content-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_int(text: str | None) -> int | None:
    is_valid = (
        text and re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def _hex_digest(labelled_digest: str) -> str | None:
    value = labelled_digest.partition(":")[2]
    return (
        base64.b32decode(value).hex()
        if re.fullmatch("[A-Z2-7]{32}", value)
        else value or None
    )


def parse_record(record: bytes) -> dict | None:
    """Parse a record into column values, or return None if the bytes are not exactly one record."""
    header, _, rest = record.partition(BLANK_LINE)
    warc_fields = _parse_header_fields(header)
    payload = rest[: -len(BLANK_LINE)]
    http_fields = {}
    if _parse_int(warc_fields.get("content-length")) != len(payload):
        return None
    if warc_fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(BLANK_LINE)
        http_fields = _parse_header_fields(http_header)
    return {
        "record_type": warc_fields.get("warc-type"),
        "record_id": warc_fields.get("warc-record-id"),
        "refers_to_record": warc_fields.get("warc-refers-to"),
        "url": warc_fields.get("warc-target-uri"),
        "page_id": _parse_int(warc_fields.get("page-id")),
        "refers_to": _parse_int(warc_fields.get("refers-to-page-id")),
        "declared_bytes": _parse_int(http_fields.get("content-length")),
        "declared_digest": _hex_digest(warc_fields.get("warc-payload-digest", "")),
        "payload": None if warc_fields.get("warc-type") == "revisit" else payload,
    }


class Split:
    """A buffered byte range of an archive. Records that start in the range may extend past its end."""

    def __init__(self, source: pa.NativeFile, start: int, end: int):
        self._source = source
        self._size = source.size()
        self._start = start
        self._end = end
        self._is_gzip = source.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held_from = max(start - len(BLANK_LINE), 0)
        self._held = source.read_at(
            end + _READ_AHEAD_BYTES - self._held_from, self._held_from
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = max(min(size, self._size - offset), 0)
        buffer_pos = offset - self._held_from
        if not size or buffer_pos + size <= len(self._held):
            return self._held[buffer_pos : buffer_pos + size]
        return self._source.read_at(size, offset)

    def magic_offsets(self) -> Iterator[int]:
        """Yield candidate record offsets, which may include false positives inside payloads."""
        delimiter, magic = (b"", _GZIP_MAGIC) if self._is_gzip else (BLANK_LINE, _MAGIC)
        if delimiter and self._start == 0:
            yield 0
        for match in re.finditer(re.escape(delimiter + magic), self._held):
            if (
                self._start
                <= (offset := self._held_from + match.start() + len(delimiter))
                < self._end
            ):
                yield offset

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or None if no well-formed record starts at `offset`."""
        return self._inflate(offset, None) if self._is_gzip else self._plain_end(offset)

    def record(self, offset: int) -> tuple[bytes, int | None]:
        """Return the record at `offset` and the offset of its successor."""
        if self._is_gzip:
            output_chunks = []
            end = self._inflate(offset, output_chunks)
            return b"".join(output_chunks), end
        end = self._plain_end(offset)
        return self._read(offset, end - offset) if end else b"", end

    def _plain_end(self, offset: int) -> int | None:
        if self._read(offset, len(_MAGIC)) != _MAGIC:
            return None
        size = _INITIAL_READ_BYTES
        while (
            BLANK_LINE not in (prefix := self._read(offset, size))
            and len(prefix) == size
        ):
            size *= 2
        header = prefix.partition(BLANK_LINE)[0]
        length = _parse_int(_parse_header_fields(header).get("content-length"))
        if length is None or length < 0:
            return None
        block_end = offset + len(header) + len(BLANK_LINE) + length
        is_terminated = self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
        return block_end + len(BLANK_LINE) if is_terminated else None

    def _inflate(self, offset: int, output_chunks: list[bytes] | None) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not (chunk := self._read(offset, _INITIAL_READ_BYTES)):
                return None
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            if output_chunks is not None:
                output_chunks.append(decompressed)
            offset += len(chunk)
        return offset - len(decompressor.unused_data)
