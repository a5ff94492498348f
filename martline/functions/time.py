"""Day, hour and age expressions.

Days and hours are computed arithmetically from epoch milliseconds, so they
are UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000

# Text layout of database date-times in the change feed.
DATETIME_TEXT = "yyyy-MM-dd HH:mm:ss"
DATE_TEXT = "yyyy-MM-dd"


def utc_day(ts_ms: Column) -> Column:
    """UTC date of an epoch-millisecond time; null if it is too far off for a date."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(DAY_MS)).try_cast("int"))


def utc_hour(ts_ms: Column) -> Column:
    """UTC hour of an epoch-millisecond time as two digits, "00" to "23"."""
    return F.lpad(F.floor(F.pmod(ts_ms, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("string"), 2, "0")


def timestamp_hour(ts: Column) -> Column:
    """UTC hour of a timestamp as two digits."""
    return utc_hour(F.unix_millis(ts))


def timestamp_day(ts: Column) -> Column:
    """UTC date of a timestamp."""
    return utc_day(F.unix_millis(ts))


def as_utc(local: Column) -> Column:
    """Reinterpret a timestamp parsed in the session zone as the same wall time in UTC.

    Text times in the feed are UTC; this keeps them UTC whatever zone the
    session uses (and changes nothing when the session zone is UTC).
    """
    return F.from_utc_timestamp(local, F.current_timezone())


def datetime_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a UTC timestamp; anything else is null."""
    return as_utc(F.try_to_timestamp(text, F.lit(DATETIME_TEXT)))


def timestamp_text(text: Column) -> Column:
    """Read any timestamp text Spark accepts as UTC; unreadable text is null."""
    return as_utc(text.try_cast("timestamp"))


def utc_midnight(day: str) -> Column:
    """The instant a UTC day begins."""
    return as_utc(F.to_timestamp(F.lit(check_day(day))))


def date_text(text: Column) -> Column:
    """Read ``yyyy-MM-dd`` text as a date; anything else is null."""
    return F.try_to_date(text, DATE_TEXT)


def completed_years(birthday: Column, on: Column) -> Column:
    """Whole years from ``birthday`` to the date ``on``.

    A year completes on the birthday's month and day; a 29 February birthday
    completes it on 1 March in common years.
    """
    before_birthday = (F.month(on) * 100 + F.dayofmonth(on)) < (F.month(birthday) * 100 + F.dayofmonth(birthday))
    return (F.year(on) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def day_range(as_of: str, days: int) -> tuple[Column, Column]:
    """The report range ``[as_of - days, as_of - 1]`` as two date columns."""
    if days not in (1, 7, 30):
        raise ValueError(f"days must be 1, 7 or 30, not {days!r}")
    end = F.date_sub(F.to_date(F.lit(as_of)), 1)
    start = F.date_sub(F.to_date(F.lit(as_of)), days)
    return start, end


def check_day(day: str) -> str:
    """Validate a ``yyyy-MM-dd`` day parameter; a malformed day is an error."""
    import datetime

    try:
        return datetime.date.fromisoformat(day).isoformat()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"malformed day {day!r}; expected yyyy-MM-dd") from exc
