"""Epoch-millisecond conversions and calendar parts.

Every function reads time in the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ts))


def epoch_to_second(ts: Column | str) -> Column:
    """Epoch milliseconds to a whole-second timestamp; the remainder is dropped."""
    c = _col(ts)
    # ``%`` keeps the sign of the dividend, so this truncates toward zero.
    return F.timestamp_seconds(((c - c % 1000) / 1000).cast("bigint"))


def epoch_seconds_text(ts: Column | str) -> Column:
    """Floor of epoch milliseconds / 1000 as plain decimal text."""
    c = _col(ts)
    return ((c - F.pmod(c, F.lit(1000))) / 1000).cast("bigint").cast("string")


def epoch_datetime_text(ts: Column | str, zone: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text, plus ``.mmm000`` when not on a whole second."""
    c = _col(ts)
    local = F.from_utc_timestamp(F.timestamp_millis(c), zone)
    base = F.date_format(local, "yyyy-MM-dd HH:mm:ss")
    millis = F.pmod(c, F.lit(1000))
    return F.when(millis == 0, base).otherwise(
        F.concat(base, F.lit("."), F.lpad(millis.cast("string"), 3, "0"), F.lit("000")))


def calendar_parts(start_time: Column | str, weekday_origin: str | None = "monday") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday.

    ``weekday_origin`` is ``"monday"`` (Monday 0 .. Sunday 6), ``"sunday"``
    (Sunday 0 .. Saturday 6) or ``None`` for no weekday.
    """
    t = _col(start_time)
    parts = {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
    }
    if weekday_origin == "monday":
        parts["weekday"] = F.weekday(t).cast("int")
    elif weekday_origin == "sunday":
        parts["weekday"] = (F.dayofweek(t) - 1).cast("int")
    elif weekday_origin is not None:
        raise ValueError(f"unknown weekday origin {weekday_origin!r}")
    return parts
