"""Structured Streaming over landed export rows.

Export rows land as Parquet (or CSV) files in a folder; a file stream picks
up new files in arrival order.  Each micro-batch is handed to
``foreachBatch`` with its batch id, and of each id one complete write counts,
so a batch redone after a restart adds nothing: the sinks are exactly-once.  Results do not depend on the
order in which rows arrive, because every merge takes the latest version in
file order, not in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldsales.columns import RAW_COLUMNS
from fieldsales.plans import refresh, storage
from fieldsales.sources.load import load_order_lines

RAW_SCHEMA = (
    "line_id bigint, source_file string, row_no int, employee_name string, shop_name string, "
    "order_date string, order_value string, order_ref string, loaded_at timestamp_ntz"
)


def read_export_stream(
    spark: SparkSession, landing_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw export rows from the Parquet files landing in a folder."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*RAW_COLUMNS)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_load(
    stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each batch's clean lines and quarantined rows to their tables.

    A redone batch never doubles rows; duplicates in the input stay, as in
    the batch load.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = load_order_lines(batch)
        for name, rows in (("lines", loaded.lines), ("quarantine", loaded.quarantine)):
            if not storage.has_batch(batch.sparkSession, f"{out_dir}/{name}", batch_id):
                storage.write_batch(rows, f"{out_dir}/{name}", batch_id)

    return _run(stream, handle, checkpoint, available_now)


def read_loaded_lines(spark: SparkSession, out_dir: str, table: str = "lines") -> DataFrame:
    return storage.read_batches(spark, f"{out_dir}/{table}").drop(storage.BATCH)


def start_maintained_tables(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    tables: Sequence[refresh.DerivedTable],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep derived tables current from the stream: one batch of the store per micro-batch."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh.apply_batch(spark, store, batch, batch_id, tables)

    return _run(stream, handle, checkpoint, available_now)
