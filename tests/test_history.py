"""Restated reports, reconciled exports, due orders and forecasts on rows worked out by hand.  All rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fieldsales import jobs
from fieldsales.operators import history, models, relationships
from fieldsales.sources.order_database import typed_order_lines
from tests.test_data_safety import lines

RAW = "line_id bigint, source_file string, row_no int, employee_name string, shop_name string, order_date string, order_value string, order_ref string, loaded_at timestamp_ntz"


def export(spark, rows):
    """Export rows from ``(line, employee, shop, date, value, landed)``; each landing day is a file."""
    return spark.createDataFrame([(i, f"f{t:%m%d}", n, e, s, d, v, "r", t) for n, (i, e, s, d, v, t) in enumerate(rows)], RAW)


def test_a_late_line_restates_the_month_it_takes_the_first_order_from(spark):
    close = dt.datetime(2024, 3, 6)
    rows = [
        (1, "Ada", "One", "10-02-2024", "100", dt.datetime(2024, 2, 10)),
        (2, "Ada", "One", "20-01-2024", "7", close),  # lands as February closes: too late for it
        (3, "Ada", "Two", "11-02-2024", "5", close - dt.timedelta(microseconds=1000)),
        (4, "Ada", "Two", "12-03-2024", "9", dt.datetime(2024, 3, 12)),
        (3, "Ada", "Two", "11-02-2024", "6", dt.datetime(2024, 5, 1)),  # a correction
        (5, "Bo", "One", "01-04-2024", "3", dt.datetime(2024, 4, 1)),
        (5, "Cy", "One", "01-04-2024", "3", dt.datetime(2024, 6, 1)),  # another employee's after all
    ]
    table = export(spark, rows)
    found = {(r[0], r[1]): [int(v) for v in r[2:8]] + [r[8]] for r in history.report_restatements(table.union(table.limit(3))).collect()}
    assert found == {
        ("Ada", "2024-01"): [0, 7, 0, 7, 0, 0, True],
        ("Ada", "2024-02"): [105, 106, 105, 6, 0, 100, True],
        ("Ada", "2024-03"): [9, 9, 0, 0, 9, 9, False],
        ("Bo", "2024-04"): [3, 0, 3, 0, 0, 0, True],
        ("Cy", "2024-04"): [0, 3, 0, 3, 0, 0, True],
    }
    assert history.report_restatements(export(spark, [])).count() == 0


def test_every_row_has_one_fate(spark):
    day = dt.datetime(2024, 2, 1)
    rows = [(1, "Ada", "One", "1-2-2024", "5", day), (1, "Ada", "One", "1-2-2024", "Rs 6", day), (1, "Ada", "One", "2-2-2024", "7", day)]
    rows += [(2, "NA", "One", "bad", "8", day), (3, "Ada", None, "bad", None, day)]
    table = export(spark, rows)
    found = {r["fate"]: (r["row_count"], int(r["total_value"])) for r in history.export_reconciliation(table.union(table.where("row_no in (0, 2)"))).collect()}
    assert found == {"copy": (2, 12), "quarantined": (1, 0), "superseded": (1, 5), "no_employee": (1, 8), "undated": (1, 0), "reported": (1, 7)}


def test_due_dates_follow_the_usual_gap_and_no_typo(spark):
    start = dt.date(2023, 1, 1)
    days = [0, 0, 10, 20, 50, 90]
    rows = [("Ada", "One", start + dt.timedelta(d), 1) for d in days] + [("Ada", "Two", start, 1), ("Ada", "Two", dt.date(2204, 1, 1), 1)]
    table = lines(spark, rows)
    as_of = relationships.last_sure_order_date(table)
    assert as_of == start + dt.timedelta(90)
    found = [tuple(r) for r in relationships.next_order_due(table, as_of + dt.timedelta(15)).collect()]
    assert found == [("Ada", "One", 5, as_of, 10, as_of + dt.timedelta(10), 5)]
    assert relationships.next_order_due(table, None).count() == 0


def test_the_forecast_beats_repeating_the_last_month(spark, small_tables):
    found = jobs.forecast_backtest(spark, small_tables)
    forecast, naive = models.total_errors(found)
    assert 0 < forecast < naive
    assert {r[0] for r in found.select("year_month").distinct().collect()} == {"2025-10", "2025-11", "2025-12"}
    ahead = jobs.monthly_sales_forecast(spark, small_tables)
    recent = found.where("year_month = '2025-12'").agg(F.sum("actual_sales")).first()[0]
    assert 0.5 < ahead.where("year_month = '2026-01'").agg(F.sum("forecast_sales")).first()[0] / recent < 2


def test_a_mistyped_year_leaves_churn_scores_alone(spark):
    rows = [(f"e{k % 7}", f"s{k}", dt.date(2022 + m // 12, m % 12 + 1, 3), 1 + k) for k in range(60) for m in range(22) if (k * 7 + m) % 5 or k < m]
    shops = spark.createDataFrame([(1, "s1", "grocery")], "shop_id bigint, shop_name string, channel string")

    def scores(own):
        return {r[:3]: round(r[3], 6) for r in map(tuple, models.shop_churn_model(lines(spark, own), shops).scores.collect())}

    assert scores([*rows, ("e1", "s1", dt.date(2204, 5, 1), 5)]) == scores(rows)


def test_typed_tables_keep_every_item(spark):
    day = dt.datetime(2024, 2, 3, 23)
    tables = [
        ([(1, 1, 2.345), (1, 1, 2.345), (None, 9, float("nan")), (7, None, 1e17)], "order_id bigint, seller_id bigint, amount double"),
        ([(1, 5, day), (None, 5, day)], "order_id bigint, shop_id bigint, ordered_at timestamp_ntz"),
        ([(5, "NA")], "shop_id bigint, shop string"),
        ([(1, 3), (9, 8)], "seller_id bigint, team_id bigint"),
        ([(3, "Ada")], "team_id bigint, employee string"),
    ]
    found = [tuple(r) for r in typed_order_lines(*(spark.createDataFrame(*t) for t in tables)).collect()]
    assert sorted(found, key=str) == sorted([("Ada", "NA", day.date(), Decimal("2.35"))] * 2 + [(None, None, None, None)] * 2, key=str)
