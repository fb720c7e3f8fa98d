"""The cleaning load: raw export rows in, typed clean lines and a quarantine out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.columns import LINE_COLUMNS, RAW_COLUMNS
from fieldsales.functions.amounts import amount_is_acceptable, parse_amount
from fieldsales.functions.dates import parse_order_date
from fieldsales.functions.text import clean_text
from fieldsales.sources.export import require_columns


@dataclass(frozen=True)
class LoadedLines:
    """Result of a cleaning load: accepted typed lines and quarantined raw rows."""

    lines: DataFrame
    quarantine: DataFrame


def clean_export_rows(raw: DataFrame) -> DataFrame:
    """Type every raw export row, keeping an ``accepted`` flag per row.

    Missing-value tokens become null in every text column; names are kept
    byte for byte otherwise.  Dates are parsed as day-month-year; amounts
    must be plain numbers and are rounded to cents.  A row whose amount text
    is present but not a plain number is not accepted.
    """
    require_columns(raw, RAW_COLUMNS, "order-line export")
    return raw.select(
        "line_id",
        "source_file",
        "row_no",
        clean_text("employee_name").alias("employee"),
        clean_text("shop_name").alias("shop"),
        parse_order_date("order_date").alias("order_date"),
        parse_amount("order_value").alias("order_value"),
        clean_text("order_ref").alias("order_ref"),
        "loaded_at",
        amount_is_acceptable("order_value").alias("accepted"),
    )


def load_order_lines(raw: DataFrame) -> LoadedLines:
    """Split raw export rows into clean typed lines and quarantined rows.

    Repeated rows stay repeated here; merging versions is a later step.
    Quarantined rows are the raw rows unchanged (with source_file and row_no),
    so they can be sent back to whoever produced the file.
    """
    typed = clean_export_rows(raw)
    lines = typed.where(F.col("accepted")).select(*LINE_COLUMNS)
    quarantine = raw.where(~amount_is_acceptable("order_value")).select(*RAW_COLUMNS)
    return LoadedLines(lines=lines, quarantine=quarantine)


def write_loaded_lines(loaded: LoadedLines, lines_path: str, quarantine_path: str) -> None:
    """Write the clean-lines table and the quarantine as new Parquet tables."""
    loaded.lines.write.parquet(lines_path)
    loaded.quarantine.write.parquet(quarantine_path)


def parse_order_dates(raw: DataFrame) -> DataFrame:
    """One row per export row position with its raw date text and parsed date.

    Exact repeats of a row (same source_file and row_no) give one row.
    """
    require_columns(raw, ("source_file", "row_no", "order_date"), "order-line export")
    return (
        raw.select("source_file", "row_no", F.col("order_date").alias("order_date_text"))
        .dropDuplicates(["source_file", "row_no"])
        .withColumn("order_date", parse_order_date("order_date_text"))
    )
