"""Content hashing: SHA-256 over the raw SHA-256 digests of a file's consecutive blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    substr,
    substring,
    to_binary,
    transform,
    try_to_binary,
    unhex,
    when,
)

# Must match the block size used by the file share in order to verify its hashes.
BLOCK_BYTES = 4 * 1024 * 1024

_PACKED_PREFIX = b"\xff"


def block_digest_list(body: Column | str, block_bytes: int = BLOCK_BYTES) -> Column:
    """Return the hex SHA-256 digest of each block in order, or an empty array for an empty body."""
    size = octet_length(body)
    step = lit(block_bytes)
    digests = transform(
        sequence(lit(1), size, step),
        lambda start: sha2(substring(body, start, step), 256),
    )
    return when(size == 0, array().cast("array<string>")).otherwise(digests)


def hash_of_digests(digests: Column | str) -> Column:
    """Compute the content hash from an array of hex block digests."""
    return sha2(unhex(array_join(digests, "")), 256)


def content_hash(body: Column | str, block_bytes: int = BLOCK_BYTES) -> Column:
    """Return the content hash as lowercase hex, or null if the body is null."""
    return hash_of_digests(block_digest_list(body, block_bytes))


def pack_hash(text: Column | str) -> Column:
    """Pack lowercase hex into binary to halve its shuffle size. Other strings are kept as UTF-8.

    Packed hex is prefixed with a byte that is invalid in UTF-8, so the two encodings never collide.
    """
    hash_bytes = try_to_binary(text, lit("hex"))
    utf8_bytes = to_binary(text, lit("utf-8"))
    is_hex = lower(F.hex(hash_bytes)).cast("binary") == utf8_bytes
    return when(is_hex, concat(lit(_PACKED_PREFIX), hash_bytes)).otherwise(utf8_bytes)


def unpack_hash(packed: Column) -> Column:
    """Restore the original string from the output of ``pack_hash``."""
    as_hex = lower(F.hex(substr(packed, lit(2))))
    is_hex = substring(packed, 1, 1) == lit(_PACKED_PREFIX)
    return when(is_hex, as_hex).otherwise(packed.cast("string"))
