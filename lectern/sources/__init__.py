"""Readers for the platform's tables, delimited files and streams."""

from lectern.sources.files import (inline_table, scan_csv_glob, scan_csv_header, scan_csv_infer,
                                   scan_csv_typed, scan_parquet_glob, scan_text, write_table)
from lectern.sources.tables import read_table, table_path

__all__ = [
    "inline_table", "read_table", "scan_csv_glob", "scan_csv_header",
    "scan_csv_infer", "scan_csv_typed", "scan_parquet_glob", "scan_text", "table_path",
    "write_table",
]
