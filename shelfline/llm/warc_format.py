"""Encode and parse compressed web archives (ISO 28500, WARC 1.1), one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**15
_DIGEST_ALGORITHMS = ("sha1", "sha256", "sha512", "md5")


class CorruptRecordError(ValueError):
    """Raised when a record's framing, length or digest is invalid."""


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode one gzipped record, omitting null headers and escaping line breaks in values."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value is not None
    ]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _decompress_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress one gzip member from ``buffer``, then ``stream``; return it and unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    remaining_bytes = max_bytes
    while not decompressor.eof:
        data = buffer or stream.read(_READ_BYTES)
        buffer = b""
        if not data:
            raise CorruptRecordError("the file ends inside a gzip member")
        try:
            parts.append(decompressor.decompress(data, remaining_bytes + 1))
        except zlib.error as error:
            raise CorruptRecordError(f"broken gzip member: {error}") from error
        remaining_bytes -= len(parts[-1])
        if remaining_bytes < 0:
            raise CorruptRecordError(
                f"a gzip member inflates to more than {max_bytes} bytes"
            )
    return b"".join(parts), decompressor.unused_data


def _seek_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip signature; return the buffered bytes starting at it."""
    stream.seek(offset)
    window = b""
    while data := stream.read(_READ_BYTES):
        window = window[1 - len(_GZIP_MAGIC) :] + data
        if (magic_idx := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_idx:]
    return b""


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    text = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = text.split("\r\n")
    if not version.startswith("WARC/1."):
        raise CorruptRecordError("a gzip member does not start with a WARC version")
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _parse_digest(header_value: str | None) -> tuple[str, bytes] | None:
    """Parse a Base32 or hex digest into (algorithm, bytes), or None for an unknown algorithm."""
    algorithm, _, value = (header_value or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {header_value}") from error


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    expected = _parse_digest(headers.get(header_name))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise CorruptRecordError(f"{header_name} does not match the content")


def _parse_record(member: bytes) -> dict:
    header_bytes, _, body = member.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise CorruptRecordError(
            "content-length does not frame exactly one record in its gzip member"
        )
    block = payload = body[: int(length)]
    _verify_digest(headers, "warc-block-digest", block)

    http_headers = None
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        algorithm, digest = _parse_digest(headers.get("warc-payload-digest")) or (
            None,
            None,
        )
        payload = None
        sha1 = digest.hex() if algorithm == "sha1" else None
    else:
        _verify_digest(headers, "warc-payload-digest", payload)
        sha1 = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "http_headers": (
            None if http_headers is None else http_headers.decode("latin-1")
        ),
        "payload": payload,
        "payload_digest": sha1,
    }


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record with its file ``offset`` and ``length``, keeping only one in memory.

    A corrupt byte range yields a row with a ``problem``; reading resumes at the next gzip member.
    """
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset, member = stream.tell() - len(buffer), None
        try:
            member, buffer = _decompress_member(stream, buffer, max_record_bytes)
            record = _parse_record(member)
        except CorruptRecordError as error:
            record = {"problem": str(error)}
            if member is None:
                buffer = _seek_member(stream, offset + 1)
        yield record | {
            "offset": offset,
            "length": stream.tell() - len(buffer) - offset,
        }
