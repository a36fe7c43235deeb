"""Date and ``timestamp_ntz`` expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOAD_TIME_PATTERN = (
    rf"\A{_ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?\z"
)
_SECONDS_LENGTH = len("2024-01-31 23:59:59")
_MILLIS_LENGTH = len("2024-01-31 23:59:59.999")


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def parse_iso_date(date_str: Column) -> Column:
    """Parse ``yyyy-MM-dd``, returning null unless it is a valid date in exactly that format."""
    return F.when(
        date_str.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), date_str.try_cast("date")
    )


def date_parts(date_col: Column | str) -> tuple[Column, Column, Column]:
    """Return the year, month and day of month as bigints."""
    return tuple(
        part_fn(date_col).cast("bigint") for part_fn in (F.year, F.month, F.dayofmonth)
    )


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS``. ``date_format`` would shift times in a DST gap."""
    text = timestamp.cast("string")
    with_dot = F.when(
        F.length(text) == _SECONDS_LENGTH, F.concat(text, F.lit("."))
    ).otherwise(text)
    return F.rpad(with_dot, _MILLIS_LENGTH, "0")


def load_time(dir_name: Column) -> Column:
    """Parse a directory name like ``2024-03-29 14:00:59.9997``, rounding half up to milliseconds.

    Returns null if the name is not a valid timestamp in that format.
    """
    seconds = F.substring(dir_name, 1, _SECONDS_LENGTH).try_cast("timestamp_ntz")
    fraction = F.concat(F.lit("0"), F.substring(dir_name, _SECONDS_LENGTH + 1, 7))
    millis = F.make_dt_interval(secs=fraction.try_cast("decimal(4,3)"))
    return F.when(dir_name.rlike(_LOAD_TIME_PATTERN), seconds + millis)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate to the hour. ``date_trunc`` would return a time-zone-aware timestamp."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def lookback_days(today: Column, days: int) -> Column:
    """Return an array of dates from ``days`` days before ``today`` through yesterday."""
    if days < 0:
        raise ValueError(f"the lookback cannot be negative: {days}")
    return F.slice(F.sequence(F.date_sub(today, days), today), 1, days)


def in_lookback(date_col: Column | str, today: Column | str, days: int) -> Column:
    """Check whether ``date_col`` falls within the :func:`lookback_days` window."""
    return F.datediff(today, date_col).between(1, days)
