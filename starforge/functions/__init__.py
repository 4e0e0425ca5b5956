"""Scalar column functions, all built from native Spark expressions."""

from starforge.functions.dates import region_code, sas_date, split_date
from starforge.functions.lengths import text_length
from starforge.functions.text import code_text, decimal_number, normalise_name, title_case, trimmed, whole_number
from starforge.functions.timefmt import (
    calendar_parts,
    epoch_datetime_text,
    epoch_seconds_text,
    epoch_to_second,
    epoch_to_timestamp,
)

__all__ = [
    "calendar_parts",
    "code_text",
    "decimal_number",
    "epoch_datetime_text",
    "epoch_seconds_text",
    "epoch_to_second",
    "epoch_to_timestamp",
    "normalise_name",
    "region_code",
    "sas_date",
    "split_date",
    "text_length",
    "title_case",
    "trimmed",
    "whole_number",
]
