"""Read and write WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16
_MAX_HEAD_BYTES = 1 << 26


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid record."""


@dataclass(frozen=True)
class Record:
    """The record at byte ``offset``, with header ``fields`` keyed by lowercase name and a ``payload`` or ``error``."""

    offset: int
    fields: Mapping[str, str]
    payload: bytes | None = None
    error: str | None = None


def compute_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC format ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def build_gzip_member(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record, omitting None-valued ``fields`` and adding the digest and length of ``block``."""
    headers = {
        **fields,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return zlib.compress(
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE,
        level,
        _GZIP_WBITS,
    )


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, in chunks of bounded size."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self._unread = stream, b""

    def start(self) -> int | None:
        """Start reading the next member and return its offset, or None at the end of the stream."""
        self._inflater, self._inflated = zlib.decompressobj(_GZIP_WBITS), bytearray()
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return self._stream.tell() - len(self._unread) if self._unread else None

    def read_head(self) -> bytes:
        """Read the record header, which ends at the first blank line."""
        search_start = 0
        while (end := self._inflated.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(0, len(self._inflated) - len(_BLANK_LINE))
            if search_start > _MAX_HEAD_BYTES or not self._inflate():
                raise CorruptRecordError("the header does not end")
        return self.read(end + len(_BLANK_LINE))[:end]

    def read(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the current member. At the end of the member, zlib verifies its length and CRC."""
        while len(self._inflated) < n_bytes and self._inflate():
            pass
        data = bytes(memoryview(self._inflated)[:n_bytes])
        del self._inflated[:n_bytes]
        return data

    def skip_damage(self, offset: int) -> None:
        """Skip corrupt data by scanning for the next gzip magic number after ``offset``."""
        self._stream.seek(offset + 1)
        self._unread = b""
        while (magic_pos := self._unread.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._unread = self._unread[1 - len(_GZIP_MAGIC) :] + chunk
        self._unread = self._unread[magic_pos:] if magic_pos >= 0 else b""

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        compressed = self._unread or self._stream.read(_READ_BYTES)
        decompressed = self._inflater.decompress(compressed, _INFLATE_BYTES)
        if not compressed and not decompressed and not self._inflater.eof:
            raise CorruptRecordError("the archive ends inside a record")
        self._inflated += decompressed
        self._unread = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _parse_head(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(data: bytes, fields: Mapping[str, str], name: str) -> None:
    """Verify a base32 or hex digest field. Missing fields and unknown algorithms are skipped."""
    algorithm, _, expected = fields.get(name, "").upper().partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        actual = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise CorruptRecordError(f"{name} does not match")


def _read_payload(reader: _GzipMemberReader, fields: Mapping[str, str]) -> bytes:
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        raise CorruptRecordError("content-length is missing")
    block = reader.read(int(length))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("content-length does not frame the member")
    _verify_digest(block, fields, "warc-block-digest")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    # Revisit and truncated records do not contain the full payload that their digest refers to.
    if fields.get("warc-type") != "revisit" and "warc-truncated" not in fields:
        _verify_digest(payload, fields, "warc-payload-digest")
    return payload


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable stream in order, one in memory at a time. A corrupt member does not affect others."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.start()) is not None:
        fields = {}
        try:
            fields = _parse_head(reader.read_head())
            yield Record(offset, fields, _read_payload(reader, fields))
        except (CorruptRecordError, zlib.error) as exc:
            yield Record(offset, fields, error=str(exc))
            reader.skip_damage(offset)
