"""Month series on a few hand-worked rows."""

from decimal import Decimal

import pytest

from fieldsales import jobs
from fieldsales.operators import series


def test_leaderboard_ranks_ties_alike_and_months_apart(spark):
    rows = [
        ("2024-01", "Ada", 50, 0),
        ("2024-01", "Bo", 70, 0),
        ("2024-01", "Cy", 50, 9),
        ("2024-01", "Di", -5, 0),
        ("2024-02", "Ada", 1, 1),
    ]
    monthly = spark.createDataFrame(
        [(m, e, Decimal(t), Decimal(n)) for m, e, t, n in rows],
        "year_month string, employee string, total_sales decimal(28,2), new_order_value decimal(28,2)",
    )
    found = {(r["year_month"], r["employee"]): (r["sales_rank"], r["new_rank"]) for r in series.employee_leaderboard(monthly).collect()}
    assert found == {
        ("2024-01", "Bo"): (1, 2),
        ("2024-01", "Ada"): (2, 2),
        ("2024-01", "Cy"): (2, 1),
        ("2024-01", "Di"): (4, 2),
        ("2024-02", "Ada"): (1, 1),
    }


def test_idle_months_are_zero_and_a_year_ago_is_found(spark):
    columns = "employee string, year_month string, total_shops bigint, total_sales decimal(28,2), repeated_shops bigint, "
    columns += "new_shops bigint, repeated_order_value decimal(28,2), new_order_value decimal(28,2)"
    months = [("Ada", "2023-12", 7), ("Ada", "2024-03", 5), ("Ada", "2024-12", 9), ("Ada", "NaT", 4), ("Bo", "2024-01", 3)]
    monthly = spark.createDataFrame([(e, m, 1, Decimal(v), 0, 1, Decimal(0), Decimal(v)) for e, m, v in months], columns)
    dense = {(r["employee"], r["year_month"]): (int(r["total_sales"]), r["total_shops"], r["idle"]) for r in series.dense_monthly_report(monthly).collect()}
    known = {("Ada", "2023-12"): 7, ("Ada", "2024-03"): 5, ("Ada", "2024-12"): 9, ("Bo", "2024-01"): 3}
    span = [("Ada", "2023-12"), ("Bo", "2024-01")] + [("Ada", f"2024-{m:02}") for m in range(1, 13)]
    assert dense == {k: (known[k], 1, False) if k in known else (0, 0, True) for k in span}
    year_ago = {r["last_year_sales"] for r in series.year_over_year_sales(monthly).where("year_month = '2024-12'").collect()}
    assert year_ago == {Decimal(7)}


@pytest.mark.parametrize(
    "job",
    [
        jobs.dense_monthly_report,
        jobs.month_over_month_growth,
        jobs.rolling_three_month_sales,
        jobs.year_over_year_sales,
        jobs.name_variant_groups,
    ],
)
def test_the_export_is_read_once(spark, small_tables, job):
    plan = job(spark, small_tables)._jdf.queryExecution().optimizedPlan().collectLeaves()
    assert plan.size() == 1
