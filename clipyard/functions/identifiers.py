"""UUID helpers: validation, binary packing, version 1 timestamps and name-based version 3 IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
_LOWER_CASE_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)

_UUID_BYTES = 16
# 1-based start position and length, in bytes, of each hyphen-separated UUID group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))

# Microseconds from the version 1 UUID epoch (1582-10-15) to the Unix epoch (1970-01-01).
_UUID_EPOCH_OFFSET_MICROS = 12_219_292_800_000_000


def is_uuid(text: Column) -> Column:
    """Check whether the string matches the 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def parse_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase; null if the string is not a UUID."""
    return F.when(is_uuid(text), F.lower(text))


def packed_id(text: Column) -> Column:
    """Losslessly encode an ID as binary: 16 bytes for a lowercase UUID, raw bytes otherwise. Null stays null.

    Other strings of 16 bytes or more get a one-byte prefix so they cannot collide with a packed UUID.
    """
    raw_bytes = text.cast("binary")
    return (
        F.when(
            text.rlike(_LOWER_CASE_UUID_PATTERN), F.unhex(F.replace(text, F.lit("-")))
        )
        .when(F.octet_length(text) < _UUID_BYTES, raw_bytes)
        .otherwise(F.concat(F.lit(b"\0"), raw_bytes))
    )


def unpacked_id(packed: Column) -> Column:
    """Decode the output of `packed_id` back to the original string."""
    num_bytes = F.length(packed)
    uuid = F.lower(
        F.concat_ws("-", *[F.hex(packed.substr(*group)) for group in _UUID_GROUPS])
    )
    raw_bytes = F.when(num_bytes < _UUID_BYTES, packed).otherwise(
        F.substr(packed, F.lit(2))
    )
    return F.when(num_bytes == _UUID_BYTES, uuid).otherwise(raw_bytes.cast("string"))


def timeuuid_time(uuid: Column) -> Column:
    """Extract the timestamp of a version 1 UUID, truncated to microseconds; null for any other string.

    The UUID starts with the low-order timestamp bits, so lexicographic order is not chronological.
    """
    timestamp_hex = F.concat(uuid.substr(16, 3), uuid.substr(10, 4), uuid.substr(1, 8))
    micros = F.call_function(
        "div", F.conv(timestamp_hex, 16, 10).try_cast("bigint"), F.lit(10)
    )
    return F.when(
        is_uuid(uuid) & (uuid.substr(15, 1) == "1"),
        F.timestamp_micros(micros - _UUID_EPOCH_OFFSET_MICROS),
    )


def min_timeuuid(moment: Column) -> Column:
    """Return the smallest version 1 UUID in the timestamp's microsecond, for use as a range lower bound."""
    return _build_timeuuid(moment, tick=0, tail="8000-000000000000")


def max_timeuuid(moment: Column) -> Column:
    """Return the largest version 1 UUID in the timestamp's microsecond, for use as a range upper bound."""
    return _build_timeuuid(moment, tick=9, tail="bfff-ffffffffffff")


def name_uuid(name: Column) -> Column:
    """Generate a deterministic version 3 UUID from a name's UTF-8 bytes, without a namespace."""
    digest = F.md5(name)
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = F.overlay(F.overlay(digest, F.lit("3"), 13), variant, 17)
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def _build_timeuuid(moment: Column, tick: int, tail: str) -> Column:
    timestamp_hex = F.lpad(
        F.lower(F.hex((F.unix_micros(moment) + _UUID_EPOCH_OFFSET_MICROS) * 10 + tick)),
        15,
        "0",
    )
    return F.regexp_replace(timestamp_hex, "(.{3})(.{4})(.{8})", f"$3-$2-1$1-{tail}")
