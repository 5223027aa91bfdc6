"""Bounded-memory file reading: compute content hashes and split text into line-aligned chunks."""

import codecs
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import NativeFile

from shelfmark.functions.hashing import BLOCK_BYTES
from shelfmark.functions.text import IDENTIFIER_KEY, STUDY_TYPE_KEY

# Placeholder for lines that are neither email addresses nor study metadata.
PLACEHOLDER_LINE = b"-"

_LINE_BREAK_PATTERN = re.compile(rb"[\r\n]")
# Matches an ASCII character that cannot appear in an email address or its surrounding whitespace.
_NON_EMAIL_CHAR_PATTERN = re.compile(rb"[^\w.+@\s\x80-\xff-]")


@dataclass(frozen=True)
class FileDigest:
    """Result of scanning a file. Only ``notable`` text files can be access lists or metadata."""

    size_bytes: int
    actual_hash: str
    is_text: bool
    notable: bool


def digest(
    source: NativeFile, sink: NativeFile | None = None, first_block: bytes = b""
) -> FileDigest:
    """Hash and classify a file block by block, copying each block to ``sink`` if provided.

    Pass ``first_block`` if the first block has already been read from ``source``.
    """
    hasher = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    size = 0
    is_text = True
    is_blank = True
    has_marker = False
    tail = b""
    key = STUDY_TYPE_KEY.encode()
    while block := first_block or source.read(BLOCK_BYTES):
        first_block = b""
        hasher.update(hashlib.sha256(block).digest())
        size += len(block)
        if sink is not None:
            sink.write(block)
        if is_text := is_text and _can_decode(decoder, block):
            is_blank = is_blank and not block.strip(b"\r\n")
            has_marker = has_marker or b"@" in block or key in tail + block
            tail = block[-len(key) :]
    is_text = is_text and _can_decode(decoder, b"", final=True)
    return FileDigest(
        size, hasher.hexdigest(), is_text, is_text and (is_blank or has_marker)
    )


def iter_line_chunks(source: NativeFile, abridged: bool = False) -> Iterator[bytes]:
    """Yield line-aligned chunks of about one block each. An empty file yields one empty chunk.

    A line longer than a block gets its own chunk. If ``abridged``, it is replaced by a short line
    that preserves the file's classification, unless it may be an email address or holds the study
    identifier.
    """
    start, size = 0, source.size()
    while size - start > BLOCK_BYTES:
        block = source.read_at(BLOCK_BYTES, start)
        if length := max(block.rfind(b"\n"), block.rfind(b"\r")) + 1:
            yield block[:length]
        else:
            length, may_be_email = _measure_line(source, start)
            if not length:
                raise EOFError("The file was cut short while it was being read.")
            if (
                not abridged
                or may_be_email
                or block.startswith(f"{IDENTIFIER_KEY}:".encode())
            ):
                yield source.read_at(length, start)
            elif block.startswith(key := f"{STUDY_TYPE_KEY}:".encode()):
                yield key
            else:
                yield PLACEHOLDER_LINE
        start += length
    yield source.read_at(size - start, start) if start < size else b""


def _measure_line(source: NativeFile, start: int) -> tuple[int, bool]:
    """Return the length of the line at offset ``start`` and whether it may be an email address."""
    length = 0
    at_sign_count = 0
    has_valid_chars = True
    while block := source.read_at(BLOCK_BYTES, start + length):
        segment = _LINE_BREAK_PATTERN.split(block, maxsplit=1)[0]
        length = length + len(segment)
        at_sign_count = at_sign_count + segment.count(b"@")
        has_valid_chars = has_valid_chars and not _NON_EMAIL_CHAR_PATTERN.search(
            segment
        )
        if len(segment) < BLOCK_BYTES:
            break
    return length, has_valid_chars and at_sign_count == 1


def _can_decode(
    decoder: codecs.IncrementalDecoder, block: bytes, final: bool = False
) -> bool:
    try:
        decoder.decode(block, final)
    except UnicodeDecodeError:
        return False
    return True
