"""Arrival-record date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day 0 of the day counts in arrival records.
SAS_EPOCH = "1960-01-01"


def sas_date(days: Column | str) -> Column:
    """Days after 1960-01-01 (possibly fractional) as ``yyyy-MM-dd`` text; null stays null."""
    d = F.col(days) if isinstance(days, str) else days
    return F.date_format(F.date_add(F.lit(SAS_EPOCH).cast("date"), d.try_cast("int")), "yyyy-MM-dd")


def split_date(text: Column | str) -> list[Column]:
    """Year, month and day parts of ``yyyy-MM-dd`` text, as text."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, "-")
    return [F.get(parts, i) for i in range(3)]


def region_code(region: Column | str) -> Column:
    """Two characters from the fourth, so ``US-CA`` gives ``CA``."""
    r = F.col(region) if isinstance(region, str) else region
    return F.substring(r, 4, 2)
