"""Incremental loads, refreshes and streams end equal to a rebuild, across restarts."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fieldsales import jobs
from fieldsales.operators import current, monthly
from fieldsales.plans import refresh
from fieldsales.profiles import REPORT
from fieldsales.sources.load import load_order_lines
from fieldsales.streaming import export_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_in_parts(spark, tables_dir, landing, parts):
    """Write the export as ``parts`` Parquet files by landing day, as an export folder would fill."""
    raw = jobs.export_rows(spark, tables_dir)
    day = F.to_date("loaded_at")
    lo, hi = raw.agg(F.min(day), F.max(day)).first()
    span = (hi - lo).days + 1
    for i in range(parts):
        a = lo + dt.timedelta(days=span * i // parts)
        b = lo + dt.timedelta(days=span * (i + 1) // parts)
        raw.where((day >= F.lit(a)) & (day < F.lit(b))).coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))


def _move_in(src, dst, name):
    os.makedirs(dst, exist_ok=True)
    os.rename(os.path.join(src, name), os.path.join(dst, name))


def test_refresh_in_batches_equals_rebuild(spark, small_tables, tmp_dir):
    expected = _rows(jobs.monthly_report(spark, small_tables))
    assert _rows(jobs.refresh_monthly_report(spark, small_tables, batches=3)) == expected


def test_refresh_replayed_batch_changes_nothing(spark, small_tables, tmp_dir):
    raw = jobs.export_rows(spark, small_tables)
    store = os.path.join(tmp_dir, "store")
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    refresh.apply_batch(spark, store, first, 0)
    refresh.apply_batch(spark, store, second, 1)
    once = _rows(refresh.read_current(spark, store, refresh.MONTHLY_REPORT))
    refresh.apply_batch(spark, store, second, 1)
    assert _rows(refresh.read_current(spark, store, refresh.MONTHLY_REPORT)) == once
    assert once == _rows(jobs.monthly_report(spark, small_tables))


def test_stream_restart_resumes_without_loss_or_doubles(spark, small_tables, tmp_dir):
    staged = os.path.join(tmp_dir, "staged")
    landing = os.path.join(tmp_dir, "landing")
    _land_in_parts(spark, small_tables, staged, 4)
    out, cp = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "cp")
    store, cp2 = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "cp2")
    tables = [refresh.MONTHLY_REPORT, refresh.DAILY_SALES, refresh.FIRST_ORDERS]
    for batch in (["part0", "part1"], ["part2"], ["part3"]):
        for name in batch:
            _move_in(staged, landing, name)
        stream = export_stream.read_export_stream(spark, landing + "/*", max_files_per_trigger=1)
        export_stream.start_incremental_load(stream, out, cp).awaitTermination()
        stream = export_stream.read_export_stream(spark, landing + "/*", max_files_per_trigger=1)
        export_stream.start_maintained_tables(stream, store, cp2, tables).awaitTermination()

    assert _rows(export_stream.read_loaded_lines(spark, out)) == _rows(jobs.load_order_lines(spark, small_tables))
    lines = jobs.current_lines(spark, small_tables)
    assert _rows(refresh.read_current(spark, store, refresh.MONTHLY_REPORT)) == _rows(monthly.monthly_report(lines, REPORT))
    assert _rows(refresh.read_current(spark, store, refresh.DAILY_SALES)) == _rows(refresh.daily_sales(lines))
    assert _rows(refresh.read_current(spark, store, refresh.FIRST_ORDERS)) == _rows(refresh.first_orders(lines))
    events = refresh.read_events(spark, store, refresh.FIRST_ORDERS)
    assert events.select("batch").distinct().count() == 4
    firsts = refresh.read_current(spark, store, refresh.FIRST_ORDERS)
    # every pair in the final table was announced when it first appeared
    appeared = events.where(F.col("previous_first_order_date").isNull()).select("employee", "shop").distinct()
    assert firsts.join(appeared, ["employee", "shop"], "left_anti").isEmpty()
    # and every other event moved a first date earlier
    assert events.where(F.col("first_order_date") >= F.col("previous_first_order_date")).isEmpty()


def test_merge_law_batches_equal_rebuild(spark, small_tables):
    clean = load_order_lines(jobs.export_rows(spark, small_tables)).lines
    a, b, c = clean.randomSplit([0.3, 0.3, 0.4], seed=3)
    merged = current.merge_current_lines(current.merge_current_lines(current.current_order_lines(a), b), c)
    assert _rows(merged) == _rows(current.current_order_lines(clean))


def _export(spark, rows):
    """Export rows made up for the test: line id, employee, shop, date, value and landing day."""
    rows = [(i, f"orders_2024010{day}_001.csv", i, e, s, d, v, "r", dt.datetime(2024, 1, day)) for i, e, s, d, v, day in rows]
    return spark.createDataFrame(rows, export_stream.RAW_SCHEMA)


def test_an_employees_report_writes_every_table(spark, small_tables, tmp_dir):
    found = jobs.employee_sales_dashboard(spark, small_tables, out_dir=f"{tmp_dir}/one")
    name = found.first()["employee"]
    lines = jobs.current_lines(spark, small_tables)
    for table, job in (("new_shop_breakdown", monthly.new_shop_breakdown(lines)), ("monthly_report", monthly.monthly_report(lines, "dashboard"))):
        assert _rows(spark.read.parquet(f"{tmp_dir}/one/{table}")) == _rows(job.where(F.col("employee") == name))


def test_a_stored_report_takes_in_only_rows_landed_since(spark, small_tables, tmp_dir):
    rows = jobs.export_rows(spark, small_tables)
    early = F.col("loaded_at") < F.lit("2025-06-01").cast("timestamp_ntz")
    rows.where(early).write.parquet(f"{tmp_dir}/before/order_lines.parquet")
    jobs.refresh_monthly_report(spark, f"{tmp_dir}/before", 1, f"{tmp_dir}/store")
    # Only new rows are at hand now, so nothing can be computed from scratch.
    rows.where(~early).write.parquet(f"{tmp_dir}/after/order_lines.parquet")
    for _ in range(2):
        found = jobs.refresh_monthly_report(spark, f"{tmp_dir}/after", 2, f"{tmp_dir}/store")
    want = jobs.monthly_report(spark, small_tables)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
