"""Reading export rows and master tables."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.columns import RAW_COLUMNS
from fieldsales.plans.storage import is_folder

# Header names of the original single-file export, mapped to our raw columns.
EXPORT_HEADERS = {
    "Employee Name": "employee_name",
    "Shop Name": "shop_name",
    "Order Date": "order_date",
    "Order Value": "order_value",
}


def require_columns(df: DataFrame, columns: Iterable[str], what: str = "input") -> DataFrame:
    """Fail early, with the missing names, when a required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


FILE_SYSTEM = r"^[\w.+-]+:(//[^/]*)?"


def place(path: str) -> str:
    """A path without its file system."""
    return re.sub(FILE_SYSTEM, "", path).rstrip("/")


def file_place(path: str = "_metadata.file_path") -> Column:
    """The same for the file that each row of a scan comes from, or for a column of such paths."""
    bare = F.regexp_replace(path, FILE_SYSTEM, "")
    return F.url_decode(F.replace(bare, F.lit("+"), F.lit("%2B")))


def read_export_csv(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str] | None = None,
    multi_line: bool = False,
    landing: str | None = None,
) -> DataFrame:
    """Read CSV export files into raw export rows (all text, as exported).

    Every column is read as text and selected by header name, so reordered or
    extra columns change nothing and a missing required column is an error.
    All files of one read must have the same header; ``csv_exports`` loads
    files with different ones.
    Doubled quotes inside quoted fields are unescaped.  ``source_file`` is the
    file's path below the ``landing`` folder (by default ``path`` or the folder it is in)
    and ``row_no`` the 1-based row position within its file;
    ``loaded_at`` is the file's modification time unless a column carries it.
    Files without a ``line_id`` column get ids made from ``source_file`` and row
    position: a row keeps its id in every load, and rows of different files differ.

    ``multi_line`` allows line breaks inside quoted fields, at the cost of
    reading each file in one task.
    """
    headers = dict(EXPORT_HEADERS if headers is None else headers)
    landing = landing or (path if is_folder(spark, path) else os.path.dirname(path))
    below = len(os.path.abspath(place(landing))) + 2
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    renamed = raw.select(*(F.col(f"`{c}`").alias(headers.get(c, c)) for c in raw.columns))
    require_columns(renamed, ("employee_name", "shop_name", "order_date", "order_value"), "CSV export")
    with_meta = renamed.select(
        "*",
        F.substr(file_place(), F.lit(below)).alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    positioned = _with_row_positions(with_meta)
    cols = {
        "line_id": F.col("line_id").cast("bigint") if "line_id" in renamed.columns else F.xxhash64("_file", "_row_no"),
        "source_file": F.col("_file"),
        "row_no": F.col("_row_no").cast("int"),
        "employee_name": F.col("employee_name"),
        "shop_name": F.col("shop_name"),
        "order_date": F.col("order_date"),
        "order_value": F.col("order_value"),
        "order_ref": F.col("order_ref") if "order_ref" in renamed.columns else F.lit(None).cast("string"),
        "loaded_at": (
            F.col("loaded_at").cast("timestamp_ntz")
            if "loaded_at" in renamed.columns
            else F.col("_modified").cast("timestamp_ntz")
        ),
    }
    return positioned.select(*(cols[c].alias(c) for c in RAW_COLUMNS))


def _with_row_positions(df: DataFrame) -> DataFrame:
    """Number rows 1.. within each file, in file order, without a per-file window.

    A file may be read in several splits.  Rows are numbered within their split
    (bounded by the split size), and each split is offset by the row counts of
    the file's earlier splits, taken from a table with one row per split.
    """
    in_split = F.row_number().over(Window.partitionBy("_file", "_block").orderBy("_seq"))
    numbered = df.withColumn("_in_split", in_split)
    splits = numbered.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["_file", "_block"]).withColumn("_row_no", F.col("_offset") + F.col("_in_split"))
