"""Plans that keep the rows of one task few."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from fieldsales.columns import LINE_COLUMNS
from fieldsales import session
from fieldsales.operators import current, models, monthly
from fieldsales.operators.monthly import monthly_report
from fieldsales.plans import refresh
from fieldsales.sources.order_database import typed_order_lines
from fieldsales.streaming.export_stream import RAW_SCHEMA as RAW

LINES = "line_id bigint, source_file string, row_no int, employee string, shop string, order_date date, order_value decimal(18,2), order_ref string, loaded_at timestamp_ntz"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_dealt_out_before_they_are_sorted(spark):
    merged = plan(current.current_order_lines(spark.createDataFrame([], LINES).select(*LINE_COLUMNS)))
    assert len(re.findall("Exchange hashpartitioning", merged)) == 1
    assert "Sort [" in merged.split("Exchange ")[0] and "Sort [" not in merged.split("Exchange ")[1]


def test_one_employees_lines_are_sorted_after_the_shuffle_only(spark):
    rows = spark.createDataFrame([], RAW)
    own = plan(current.employee_order_lines(current.current_lines_from_export(rows), "Ada"))
    assert "Sort [" in own and "Sort [" not in own.split("Exchange ")[1]


def test_the_monthly_report_deals_lines_out_by_pair_once(spark):
    report = plan(monthly_report(spark.createDataFrame([], LINES), "report"))
    assert [len(keys.split(", ")) - 1 for keys in re.findall(r"hashpartitioning\((.*?)\), ", report)] == [2, 2]


def test_reports_that_are_compared_deal_lines_out_by_pair_once(spark, tmp_dir, monkeypatch):
    seen, stored = {}, monthly.stored

    def noted(df, name):
        seen[name] = df
        return stored(df, name)

    monkeypatch.setattr(monthly, "stored", noted)
    row = (1, "a.csv", 1, "Ada", "Shop", dt.date(2024, 2, 1), Decimal(5), None, dt.datetime(2024, 3, 1))
    spark.createDataFrame([row], LINES).write.parquet(f"{tmp_dir}/lines")
    monthly.shop_months_and_report(spark.read.parquet(f"{tmp_dir}/lines"), "report", "dashboard")
    seen["shop-months"].collect()
    final = plan(seen["shop-months"]).split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange .*REPARTITION_BY_NUM", final)) == 1 and "ReusedExchange" in final


def test_typed_items_are_dealt_out_by_order(spark):
    tables = ("order_id int, seller_id int, amount double", "order_id int, shop_id int, ordered_at date", "shop_id int, shop string", "seller_id int, team_id int", "team_id int, employee string")
    assert re.search(r"hashpartitioning\(order_id#\d+, \d+\), REPARTITION_BY_NUM", plan(typed_order_lines(*(spark.createDataFrame([], t) for t in tables))))


def test_a_refresh_merges_lines_without_joining_their_versions(spark, tmp_dir):
    seen = []
    table = refresh.DerivedTable("noted", ["employee"], lambda lines: seen.append(plan(lines)) or monthly_report(lines, "report"))
    row = (1, "a.csv", 1, "Ada", "Shop", "01-02-2024", "5", None, dt.datetime(2024, 2, 1))
    refresh.apply_batch(spark, tmp_dir, spark.createDataFrame([row], RAW), 0, [table])
    assert len(re.findall(r"(?:HashJoin|MergeJoin)", seen[0])) == 1


def test_a_refresh_merges_a_first_batch_only_once(spark, tmp_dir):
    merged = []
    table = refresh.DerivedTable("noted", ["employee"], lambda lines: merged.append(plan(lines)) or monthly_report(lines, "report"))
    for batch, value in enumerate(("5", "7")):
        row = (1, "a.csv", 1, "Ada", "Shop", "01-02-2024", value, None, dt.datetime(2024, 2, 1 + batch))
        refresh.apply_batch(spark, tmp_dir, spark.createDataFrame([row, row], RAW), batch, [table])
        assert [int(r["total_sales"]) for r in refresh.read_current(spark, tmp_dir, table).collect()] == [int(value)]
    assert ["hashpartitioning(line_id" in p for p in merged] == [False, True]


@pytest.mark.parametrize("model", ["repeat purchase", "churn"])
def test_models_deal_lines_out_once_and_then_read_months(spark, monkeypatch, model):
    seen, stored = {}, models.stored
    monkeypatch.setattr(models, "stored", lambda df, name: seen.update({name: plan(df)}) or stored(df, name))
    day = dt.date(2024, 2, 1)
    rows = [(i, "a.csv", i, "Ada", f"Shop {i}", day, Decimal(5), None, dt.datetime(2024, 3, 1)) for i in range(3)]
    lines = spark.createDataFrame(rows, LINES)
    if model == "churn":
        models.shop_churn_model(lines, spark.createDataFrame([("Shop 1", "new")], "shop_name string, channel string"))
    else:
        models.repeat_purchase_model(lines)
    assert len(seen) > 1 and [name for name, p in seen.items() if "order_value" in p] == ["pair-months"]
    assert len(re.findall("Exchange hashpartitioning", seen["pair-months"])) == 1


def test_new_pairs_are_dealt_out_by_shop_once_and_not_joined(spark, monkeypatch):
    seen, stored = {}, models.stored
    monkeypatch.setattr(models, "stored", lambda df, name: seen.update({name: plan(df)}) or stored(df, name))
    row = (1, "a.csv", 1, "Ada", "Shop", dt.date(2024, 2, 1), Decimal(5), None, dt.datetime(2024, 3, 1))
    models.repeat_purchase_model(spark.createDataFrame([row], LINES))
    assert list(seen) == ["pair-months", "repeat-features"]
    assert len(re.findall("Exchange hashpartitioning", seen["repeat-features"])) == 1 and "Join" not in seen["repeat-features"]


def test_rows_are_dealt_to_more_tasks_as_their_files_grow(spark, tmp_dir, monkeypatch):
    spark.range(100_000).write.parquet(f"{tmp_dir}/a table")
    table = spark.read.parquet(f"{tmp_dir}/a table")
    assert session.by_key(table, "id").rdd.getNumPartitions() == 8
    monkeypatch.setattr(session, "TASK_BYTES", 10_000)
    assert session.by_key(table.where("id > 5"), "id").rdd.getNumPartitions() > 30
