"""Keep derived tables current as export rows land, recomputing only what changed.

A store folder holds the line versions and each derived table, as batches
that are only ever added to.  Applying a batch of raw export rows:

1. cleans them and adds each line_id's latest version within the batch;
2. finds the affected keys of each derived table: those of all versions of
   the lines that came in (a correction moving a line from one employee or
   day to another touches both);
3. recomputes the derived rows of those keys and adds them as a batch.

So what a batch writes grows with the batch and its keys, not with the store.
Readers take each key's rows from the last batch that touched it.  Applying a
batch again after a failure does only what is missing, and applying batch by
batch equals a rebuild from all rows.  ``compact`` keeps reads short.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldsales.columns import FILE_ORDER, LINE_COLUMNS
from fieldsales.functions.amounts import sum0
from fieldsales.functions.dates import month_text
from fieldsales.operators.current import current_order_lines
from fieldsales.operators.monthly import monthly_report
from fieldsales.plans import storage
from fieldsales.profiles import REPORT
from fieldsales.session import by_key, stored
from fieldsales.sources.load import load_order_lines

LINES = "line_versions"
PRESENT = "_present"


@dataclass(frozen=True)
class DerivedTable:
    """A table derived from current lines, recomputable per key."""

    name: str
    keys: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    events: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def daily_sales(lines: DataFrame) -> DataFrame:
    """Lines and value per employee and order date (named employees, dated lines)."""
    return (
        lines.where(F.col("employee").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("employee", "order_date")
        .agg(F.count(F.lit(1)).alias("lines"), sum0("order_value").alias("total_value"))
    )


def first_orders(lines: DataFrame) -> DataFrame:
    """Each dated pair's first order date and month, and the line that set it.

    The setting line is the first in file order among the pair's lines dated
    on the first order date.
    """
    named = lines.where(
        F.col("employee").isNotNull() & F.col("shop").isNotNull() & F.col("order_date").isNotNull()
    )
    first = named.groupBy("employee", "shop").agg(
        F.min(F.struct("order_date", *FILE_ORDER, "line_id")).alias("_first")
    )
    return first.select(
        "employee",
        "shop",
        F.col("_first.order_date").alias("first_order_date"),
        month_text(F.col("_first.order_date")).alias("first_month"),
        F.col("_first.line_id").alias("set_by_line_id"),
    )


def first_order_events(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Pairs that appeared, or whose first order date moved earlier, in this batch."""
    before = previous.select("employee", "shop", F.col("first_order_date").alias("_before"))
    joined = updated.join(before, ["employee", "shop"], "left")
    return joined.where(F.col("_before").isNull() | (F.col("first_order_date") < F.col("_before"))).select(
        "employee",
        "shop",
        "first_order_date",
        F.col("_before").alias("previous_first_order_date"),
        "set_by_line_id",
    )


MONTHLY_REPORT = DerivedTable("monthly_report", ["employee"], lambda lines: monthly_report(lines, REPORT))
DAILY_SALES = DerivedTable("daily_sales", ["employee", "order_date"], daily_sales)
FIRST_ORDERS = DerivedTable("first_orders", ["employee", "shop"], first_orders, first_order_events)


def apply_batch(
    spark: SparkSession,
    store: str,
    raw_rows: DataFrame,
    batch: int,
    tables: Sequence[DerivedTable] = (MONTHLY_REPORT,),
) -> None:
    """Apply raw export rows to the store as batch number ``batch``; batches are numbered in rising order."""
    lines_dir = f"{store}/{LINES}"
    if not storage.has_batch(spark, lines_dir, batch):
        storage.write_batch(current_order_lines(load_order_lines(raw_rows).lines).select(*LINE_COLUMNS), lines_dir, batch)
    for table in tables:
        if not storage.has_batch(spark, f"{store}/{table.name}", batch):
            _apply_to_table(spark, store, table, batch)


def _apply_to_table(spark: SparkSession, store: str, table: DerivedTable, batch: int) -> None:
    keys, table_dir = list(table.keys), f"{store}/{table.name}"
    versions = storage.read_batches(spark, f"{store}/{LINES}", batch)
    previous = _current(spark, table_dir, keys, batch - 1)
    came_in = versions.where(F.col(storage.BATCH) == batch).select("line_id")
    # A table that is new to the store starts from all lines.
    named = versions.select("line_id", *keys)
    changed = named if previous is None else by_key(named, "line_id").join(by_key(came_in, "line_id"), "line_id", "left_semi")
    touched = stored(changed.select(*keys).where(F.col(keys[0]).isNotNull()).distinct(), "touched-keys")

    # Versions are merged before lines are chosen by key, so that a line that moved away is not counted.
    # The store's first batch was merged when it was written.
    lines = versions.drop(storage.BATCH)
    if storage.read_batches(spark, f"{store}/{LINES}", batch - 1) is not None:
        lines = current_order_lines(lines)
    recomputed = table.compute(lines.join(touched, keys, "left_semi")).checkpoint()
    if table.events is not None:
        before = recomputed.limit(0) if previous is None else previous.join(touched, keys, "left_semi")
        storage.write_batch(table.events(before, recomputed), f"{table_dir}_events", batch)
    # Keys without rows are kept too: they take the place of rows that are gone.
    rows = touched.join(recomputed.withColumn(PRESENT, F.lit(True)), keys, "left")
    storage.write_batch(rows.select(*recomputed.columns, PRESENT), table_dir, batch)


def _current(spark: SparkSession, table_dir: str, keys: Sequence[str], last: int | None = None) -> DataFrame | None:
    rows = storage.read_batches(spark, table_dir, last)
    if rows is None:
        return None
    newest = F.max(storage.BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("_newest", newest).where((F.col(storage.BATCH) == F.col("_newest")) & F.col(PRESENT)).drop(
        storage.BATCH, "_newest", PRESENT
    )


def read_current(spark: SparkSession, store: str, table: DerivedTable) -> DataFrame:
    """A derived table as of the newest batch."""
    found = _current(spark, f"{store}/{table.name}", table.keys)
    if found is None:
        raise FileNotFoundError(f"no complete batch of {table.name} in {store}")
    return found


def read_events(spark: SparkSession, store: str, table: DerivedTable) -> DataFrame:
    """Every batch's events of a derived table, in one DataFrame."""
    return storage.read_batches(spark, f"{store}/{table.name}_events").withColumnRenamed(storage.BATCH, "batch")


def compact(spark: SparkSession, store: str, tables: Sequence[DerivedTable]) -> None:
    """Write the store's present state as one base, from which readers then start.

    Run it between batches, now and then.  The batches that the base stands
    for stay; delete them once no reader uses them any more.
    """
    last = storage.last_batch(spark, f"{store}/{LINES}")
    if last is None:
        return
    for table in tables:
        present = read_current(spark, store, table).withColumn(PRESENT, F.lit(True))
        storage.write_batch(present, f"{store}/{table.name}", last, "base")
    lines = storage.read_batches(spark, f"{store}/{LINES}", last).drop(storage.BATCH)
    storage.write_batch(current_order_lines(lines), f"{store}/{LINES}", last, "base")
