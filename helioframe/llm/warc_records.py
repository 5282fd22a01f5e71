"""The bytes of WARC records (ISO 28500), as written and read inside a task."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping

RECORD_START = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"

Fields = list[tuple[str, str]]

_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


def labelled_digest(content: bytes) -> str:
    """A SHA-1 digest in the form that archives declare it."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def serialize_fields(fields: Mapping[str, object]) -> bytes:
    """A line per field. Those that are None are left out."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        serialize_fields(fields),
        len(block),
        block,
    )


def _parse_header(header: bytes) -> tuple[Fields, int]:
    """The fields, with their names in lower case, and the length of the block."""
    version, *lines = _FOLDED_LINE.sub(
        " ", header.decode(errors="replace").lstrip()
    ).split("\r\n")
    fields = [
        (name.strip().lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    length = dict(fields).get("content-length", "")
    if not version.startswith("WARC/") or not length.isdecimal():
        raise ValueError(f"no record header at {header[:40]!r}")
    return fields, int(length)


def parse_records(chunks: Iterable[bytes]) -> Iterator[tuple[Fields, bytes]]:
    """The fields and block of each record in an archive that arrives in chunks of any size.

    Blocks are taken by their declared length, so one may hold anything, another archive included.
    """
    pending, header = bytearray(), None
    for chunk in chunks:
        pending += chunk
        while True:
            if header is None:
                if (end := pending.find(BLANK_LINE)) < 0:
                    break
                header = _parse_header(bytes(pending[:end])) if end else None
                del pending[: end + len(BLANK_LINE)]
                continue
            fields, length = header
            if len(pending) < length:
                break
            yield fields, bytes(pending[:length])
            del pending[:length]
            header = None
    if header is not None or pending.strip():
        raise ValueError("the last record is cut off")
