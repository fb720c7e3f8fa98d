"""Loads, streams and models must not lose, mix up or be misled by rows.  All rows here are made up."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldsales import jobs
from fieldsales.functions import parse_order_date
from fieldsales.operators import graph, models
from fieldsales.sources import read_export_csv

LINES = "line_id bigint, source_file string, row_no int, employee string, shop string, order_date date, order_value decimal(18,2), order_ref string, loaded_at timestamp_ntz"


def lines(spark, rows):
    """Current lines from ``(employee, shop, date, value)``; each lands on 1 January 2024 at the latest."""
    landed = dt.datetime(2024, 1, 1)
    full = [(i, "f", i, e, s, d, Decimal(v), None, min(landed, dt.datetime(d.year, d.month, d.day)) if d else landed) for i, (e, s, d, v) in enumerate(rows)]
    return spark.createDataFrame(full, LINES)


def test_exports_without_ids_add_up(spark, tmp_dir):
    for name, shop in (("a.csv", "One"), ("b.csv", "Two")):
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(f"Employee Name,Shop Name,Order Date,Order Value\nAda,{shop},1-1-2024,5\nAda,{shop},2-1-2024,5\n")
    one_by_one = [r["line_id"] for n in ("b.csv", "a.csv") for r in read_export_csv(spark, f"{tmp_dir}/{n}").collect()]
    together = [r["line_id"] for r in read_export_csv(spark, tmp_dir).collect()]
    assert sorted(one_by_one) == sorted(together) and len(set(together)) == 4


def test_mixed_headers_are_refused(spark, tmp_dir):
    for name, header in (("a.csv", "Employee Name,Shop Name"), ("b.csv", "Shop Name,Employee Name")):
        with open(os.path.join(tmp_dir, name), "w") as f:
            f.write(f"{header},Order Date,Order Value\nx,y,1-1-2024,5\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_export_csv(spark, tmp_dir).collect()


def test_typed_dates_pass_through(spark):
    day = dt.date(2024, 2, 3)
    df = spark.createDataFrame([(day, dt.datetime(2024, 2, 3, 4)), (dt.date(3024, 1, 1), None)], "d date, t timestamp_ntz")
    assert [tuple(r) for r in df.select(parse_order_date("d"), parse_order_date("t")).collect()] == [(day, day), (None, None)]


def test_streams_read_a_table_of_part_files(spark, small_tables, tmp_dir):
    jobs.export_rows(spark, small_tables).repartition(3).write.parquet(f"{tmp_dir}/order_lines.parquet")
    assert jobs.incremental_order_load(spark, tmp_dir).count() == jobs.load_order_lines(spark, small_tables).count()


def test_a_load_writes_clean_and_quarantined_rows(spark, small_tables, tmp_dir):
    found = jobs.load_order_lines(spark, small_tables, f"{tmp_dir}/out")
    quarantined = spark.read.parquet(f"{tmp_dir}/out/quarantine")
    assert quarantined.count() > 0
    assert found.count() + quarantined.count() == jobs.export_rows(spark, small_tables).count()


def test_a_long_chain_of_employees_is_one_cluster(spark):
    rows = [(f"e{i:04d}", f"s{j}", dt.date(2023, 1, 1), 1) for i in range(1000) for j in (i, i + 1)]
    found = graph.employee_shop_components(lines(spark, [*rows, ("alone", None, None, 1)])).collect()
    assert {(r["component_id"], r["component_employees"], r["component_shops"]) for r in found} == {("e0000", 1000, 1001), ("alone", 1, 0)}


def seasonal(rng, months):
    """Two employees with a summer season and noise."""
    days = [dt.date(2019 + m // 12, m % 12 + 1, 15) for m in range(months)]
    return [(e, f"s{rng.randrange(9)}", d, round(size * (3 if d.month in (6, 7, 8) else 1) * rng.uniform(0.8, 1.2))) for d in days for e, size in (("Ada", 900), ("Bo", 300))]


def test_forecast_knows_the_season_and_ignores_a_mistyped_year(spark):
    rows = seasonal(random.Random(1), 60)
    typo = ("Ada", "s1", dt.date(2204, 1, 1), 9999)
    known = [r for r in rows if r[2] < dt.date(2023, 6, 1)]
    table = lines(spark, [*known, typo]).withColumn("loaded_at", F.least("loaded_at", F.lit(dt.datetime(2023, 5, 31)).cast("timestamp_ntz")))
    found = {(r["employee"], r["year_month"]): float(r["forecast_sales"]) for r in models.monthly_sales_forecast(table).collect()}
    truth = {(e, f"{d:%Y-%m}"): v for e, _, d, v in rows if dt.date(2023, 6, 1) <= d < dt.date(2023, 9, 1)}
    last = {e: v for e, _, d, v in known if d == dt.date(2023, 5, 15)}
    assert set(found) == set(truth)
    error = sum(abs(found[k] - v) for k, v in truth.items())
    assert error < 0.5 * sum(abs(last[e] - v) for (e, _), v in truth.items())


def test_models_on_a_short_history(spark):
    rows = lines(spark, seasonal(random.Random(2), 8))
    scored = models.repeat_purchase_model(rows)
    assert scored.test_auc is None and scored.scores.count() > 0
    shops = spark.createDataFrame([(1, "s1", "a new channel")], "shop_id bigint, shop_name string, channel string")
    assert models.shop_churn_model(rows, shops).scores.count() > 0
