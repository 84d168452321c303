"""Date and time expressions. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET_PATTERN = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = rf"^ *({_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}|(?= *\z)))(?:Z|({_OFFSET_PATTERN}))? *\z"
# Nearly all values use this format, which can be cast directly in a UTC session.
_FAST_PATH_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?\z"
_IS_UTC_SESSION = "current_timezone() IN ('UTC', 'Etc/UTC', 'GMT')"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_timestamp(column: str) -> Column:
    """Parse ``YYYY-MM-DD[( |T)HH:MM:SS[.fraction][Z|(+|-)HH:MM]]``; return null for anything else.

    Leading and trailing spaces are ignored. The time defaults to midnight and the offset to UTC. A plain
    cast is not enough: it also accepts strings such as ``2024`` or ``10:30`` and uses the session time zone.
    """
    local_ts = f"try_cast(regexp_extract({column}, r'{_TIMESTAMP_PATTERN}', 1) AS timestamp_ntz)"
    offset = f"nullif(regexp_extract({column}, r'{_TIMESTAMP_PATTERN}', 2), '')"
    offset_minutes = f"int(cast(coalesce({offset}, '0:0') AS interval hour to minute))"
    utc_ts = f"timestamp_seconds(cast({local_ts} - {_EPOCH} AS decimal(18, 6)) - {offset_minutes} * 60)"
    return F.expr(
        f"CASE WHEN {_IS_UTC_SESSION} AND {column} RLIKE r'{_FAST_PATH_PATTERN}' THEN try_cast({column} AS timestamp)"
        f" WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {utc_ts} END"
    )


def utc_date(column: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def utc_hour(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(f"timestamp_seconds(floor(unix_seconds({column}) / 3600) * 3600)")


def utc_month(column: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return F.substring(utc_date(column).cast("string"), 1, 7)


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, dropping fractional seconds."""
    return F.expr(f"string(timestampadd(SECOND, unix_seconds({column}), {_EPOCH}))")


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def shift_timestamp(column: str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.expr(
        f"timestamp_micros(unix_micros({column}) + {to_microseconds(duration)})"
    )


def current_timestamp_literal() -> Column:
    """Return the current time as a literal so it stays the same across actions and task retries."""
    return F.lit(datetime.now(UTC))
