"""Readers, writers and warehouse targets."""

from starforge.sources.files import (
    path_exists,
    read_table,
    read_user_records,
    scan_nested_json,
    scan_parquet,
    stage_raw_json,
    write_json_lines,
    write_parquet,
)

__all__ = [
    "path_exists",
    "read_table",
    "read_user_records",
    "scan_nested_json",
    "scan_parquet",
    "stage_raw_json",
    "write_json_lines",
    "write_parquet",
]
