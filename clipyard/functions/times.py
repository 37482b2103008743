"""Instants, days and periods in UTC, whatever time zone the session has."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from clipyard.functions.numbers import floor_div

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# Jobs never read the clock, so that a rerun gives the same rows. This is their "now" unless given another.
DEFAULT_AS_OF = "2025-01-01T00:00:00Z"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_FIRST_MONDAY_OFFSET = 4 * DAY
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_RFC_3339_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def timestamp_literal(moment: str | datetime) -> Column:
    """A timestamp literal."""
    return F.timestamp_micros(F.lit(to_epoch_micros(moment)))


def to_epoch_micros(moment: str | datetime) -> int:
    """Microseconds since 1970. A moment without an offset is in UTC, and a bare date is its midnight."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def utc_day(moment: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(moment), DAY * MICROS_PER_SECOND).cast("int")
    )


def utc_hour(moment: Column) -> Column:
    """The UTC hour of an instant, from 0 to 23."""
    return F.pmod(
        floor_div(F.unix_micros(moment), HOUR * MICROS_PER_SECOND), F.lit(24)
    ).cast("int")


def period_start(moment: Column, seconds: int) -> Column:
    """Start of the period of the given length that holds an instant; periods count from a Monday, 00:00."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(
        micros
        - F.pmod(
            micros - _FIRST_MONDAY_OFFSET * MICROS_PER_SECOND,
            F.lit(seconds * MICROS_PER_SECOND),
        )
    )


def add_seconds(moment: Column, seconds: Column | int) -> Column:
    """The instant that many elapsed seconds later."""
    return F.timestamp_micros(
        F.unix_micros(moment) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end`, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def parse_time(text: Column) -> Column:
    """An RFC 3339 time, cut to microseconds; null for any other text and for dates that don't exist.

    The offset is subtracted here because a cast refuses those beyond 18 hours, which the format allows.
    """
    local = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast("timestamp")
    offset = (
        F.substring(text, -5, 2).try_cast("int") * HOUR
        + F.substring(text, -2, 2).try_cast("int") * 60
    )
    shifted = add_seconds(
        local, F.when(F.substring(text, -6, 1) == "-", offset).otherwise(-offset)
    )
    parsed = F.when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(shifted)
    return F.when(text.rlike(_RFC_3339_PATTERN), parsed)


def format_time(moment: Column) -> Column:
    """An instant like 2024-05-01T08:00:00.000Z. Unlike `date_format`, `to_csv` can be told the time zone."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}
    return F.when(moment.isNotNull(), F.to_csv(F.struct(moment), options))


def parse_date(text: Column) -> Column:
    """A real date written yyyy-mm-dd, else null."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """A real date written yyyymmdd, else null."""
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(F.length(text) == 8, parse_date(dashed))
