"""Readers for raw inputs and writers for results."""
from quarry.sources.tables import read_table, table_path
from quarry.sources.text import (
    list_files,
    scan_csv,
    scan_text_lines,
    scan_tsv,
    scan_whole_files,
    select_glob,
)

__all__ = [
    "list_files",
    "read_table",
    "scan_csv",
    "scan_text_lines",
    "scan_tsv",
    "scan_whole_files",
    "select_glob",
    "table_path",
]
