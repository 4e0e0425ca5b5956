"""Readers for the raw inputs: Parquet, JSON, CSV and headerless files."""

from starforge.sources.readers import (
    convert_to_parquet,
    read_input,
    read_parquet,
    scan_csv,
    scan_csv_headerless,
    scan_json,
    scan_json_nested,
    scan_json_recursive,
    stage_json_auto,
    stage_json_paths,
)

__all__ = [
    "convert_to_parquet",
    "read_input",
    "read_parquet",
    "scan_csv",
    "scan_csv_headerless",
    "scan_json",
    "scan_json_nested",
    "scan_json_recursive",
    "stage_json_auto",
    "stage_json_paths",
]
