"""Readers for the export and master-data tables, and the cleaning load."""

from fieldsales.sources.export import read_export_csv, read_table, require_columns
from fieldsales.sources.load import LoadedLines, clean_export_rows, load_order_lines, parse_order_dates, write_loaded_lines

__all__ = [
    "LoadedLines",
    "clean_export_rows",
    "load_order_lines",
    "parse_order_dates",
    "read_export_csv",
    "read_table",
    "require_columns",
    "write_loaded_lines",
]
