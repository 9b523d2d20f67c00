"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

Spark's `date_trunc`, `unix_timestamp`, `date_format` and `timestampdiff` convert these values through the session
time zone, which shifts times that fall in a DST gap. These helpers use intervals instead, so results do not depend
on the session time zone. Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# Regexes for ISO 8601 timestamps with seconds. They only match valid dates, times and offsets.
_DAY_OF_ANY_YEAR = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
ISO_DATE = rf"(?!0000)(?:\d{{4}}-(?:{_DAY_OF_ANY_YEAR})|(?:{_LEAP_YEAR})-02-29)"
ISO_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
ISO_OFFSET = r"(?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
PLAIN_DATE_TIME = rf"\A{ISO_DATE}T{ISO_TIME}\z"
ZONED_DATE_TIME = rf"\A{ISO_DATE}T{ISO_TIME}(?:Z|[+-]{ISO_OFFSET})\z"

# A midnight earlier than all data, so offsets from it are non-negative and truncation is equivalent to flooring.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval_seconds(seconds: int) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def seconds_between(start: str, end: str) -> Column:
    """Return whole seconds from `start` to `end`, truncated towards zero, or null if either is null."""
    return F.expr(f"CAST(({end}) - ({start}) AS BIGINT)")


def milliseconds_between(start: str, end: str) -> Column:
    """Return whole milliseconds from `start` to `end`, truncated towards zero."""
    return F.expr(f"CAST(CAST(({end}) - ({start}) AS DECIMAL(19, 6)) * 1000 AS BIGINT)")


def period_index(timestamp: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains `timestamp`."""
    return F.expr(f"CAST(({timestamp}) - {_ORIGIN} AS BIGINT) DIV {period_seconds}")


def period_start_from_index(index: Column | int, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return F.expr(_ORIGIN) + interval_seconds(period_seconds) * index


def period_start(timestamp: str, period_seconds: int) -> Column:
    """Floor `timestamp` to the start of its fixed-length period. Periods are aligned to midnight."""
    return period_start_from_index(
        period_index(timestamp, period_seconds), period_seconds
    )


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 MICROSECOND * unix_micros({timestamp})"
    )


def format_iso(timestamp: str, *, zero_fraction: bool = True) -> Column:
    """Format as ISO 8601 with six fractional digits. With `zero_fraction=False`, omit them for whole seconds."""
    text = f"replace(CAST({timestamp} AS STRING), ' ', 'T')"
    fraction = ".000000" if zero_fraction else ""
    return F.expr(
        f"IF(contains({text}, '.'), rpad({text}, 26, '0'), concat({text}, '{fraction}'))"
    )
