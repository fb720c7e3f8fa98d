"""Month series built on the monthly report: gap-free months, growth, rolling and yearly views.

All of these work on monthly rows, at most one per employee and calendar
month, so windows partitioned by employee hold a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import SUM_TYPE, UNDATED_LABEL
from fieldsales.operators.monthly import _MONTHLY_BASE as _BASE
from fieldsales.operators.ranking import running_totals
from fieldsales.session import stored


def _month_start(label: str = "year_month") -> F.Column:
    return F.to_date(F.concat(F.col(label), F.lit("-01")), "yyyy-MM-dd")


def _month_index(label: str = "year_month") -> F.Column:
    d = _month_start(label)
    return F.year(d) * 12 + F.month(d) - 1


def dense_monthly_report(monthly: DataFrame) -> DataFrame:
    """Each employee's months from first to last, idle months filled with zeros.

    Each month also gives the idle months up to the employee's next one, so the report is computed once.
    """
    dated = monthly.where(F.col("year_month") != UNDATED_LABEL).withColumn("_month", _month_start())
    following = F.lead("_month").over(Window.partitionBy("employee").orderBy("_month"))
    until = F.coalesce(F.add_months(following, -1), F.col("_month"))
    spans = dated.withColumn("_until", until).select(
        "*", F.posexplode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_at")
    )
    idle = F.col("_gap") > 0
    measures = {"total_shops": "bigint", "total_sales": SUM_TYPE, "repeated_shops": "bigint", "new_shops": "bigint"}
    measures |= {"repeated_order_value": SUM_TYPE, "new_order_value": SUM_TYPE}
    return spans.select(
        "employee",
        F.date_format("_at", "yyyy-MM").alias("year_month"),
        *(F.when(idle, 0).otherwise(F.col(name)).cast(kind).alias(name) for name, kind in measures.items()),
        idle.alias("idle"),
    )


def month_over_month_growth(dense: DataFrame) -> DataFrame:
    """Change in sales from the employee's previous calendar month (idle months are 0)."""
    prev = F.lag("total_sales").over(Window.partitionBy("employee").orderBy("year_month"))
    with_prev = dense.select("employee", "year_month", "total_sales", prev.alias("previous_sales"))
    change = F.col("total_sales") - F.col("previous_sales")
    growth = F.when(F.col("previous_sales") != 0, change.cast("double") / F.col("previous_sales").cast("double"))
    return with_prev.select(
        "employee", "year_month", "total_sales", "previous_sales", change.alias("change"), growth.alias("growth")
    )


def rolling_three_month_sales(dense: DataFrame) -> DataFrame:
    """Sales and new-business value over this month and the two before it."""
    w = Window.partitionBy("employee").orderBy(_month_index()).rangeBetween(-2, 0)
    months = F.count(F.lit(1)).over(w).cast("int")
    sales = F.sum("total_sales").over(w).cast(SUM_TYPE)
    new_value = F.sum("new_order_value").over(w).cast(SUM_TYPE)
    return dense.select(
        "employee",
        "year_month",
        months.alias("months_in_window"),
        sales.alias("rolling_sales"),
        new_value.alias("rolling_new_value"),
        (sales.cast("double") / months).alias("rolling_avg_sales"),
    )


def year_over_year_sales(monthly: DataFrame) -> DataFrame:
    """Sales and new value next to the same employee's month a year earlier."""
    dated = monthly.where(F.col("year_month") != UNDATED_LABEL)
    year_ago = Window.partitionBy("employee").orderBy(_month_index()).rangeBetween(-12, -12)
    joined = dated.withColumns(
        {"last_year_sales": F.max("total_sales").over(year_ago), "last_year_new_value": F.max("new_order_value").over(year_ago)}
    )
    growth = F.when(
        F.col("last_year_sales") != 0,
        (F.col("total_sales") - F.col("last_year_sales")).cast("double") / F.col("last_year_sales").cast("double"),
    )
    return joined.select(
        "employee",
        "year_month",
        "total_sales",
        "last_year_sales",
        "new_order_value",
        "last_year_new_value",
        growth.alias("yoy_growth"),
    )


def new_business_share(monthly: DataFrame) -> DataFrame:
    """Shares of monthly sales from new shops and from repeat shops."""
    total = F.col("total_sales").cast("double")
    return monthly.select(
        "employee",
        "year_month",
        F.when(F.col("total_sales") != 0, F.col("new_order_value").cast("double") / total).alias("new_share"),
        F.when(F.col("total_sales") != 0, F.col("repeated_order_value").cast("double") / total).alias(
            "repeat_share"
        ),
    )


def _ranks(monthly: DataFrame, value: str, name: str) -> DataFrame:
    """The rank of each value within its month, highest first; equal values share one.

    Ranks come from range-partitioned running counts, so a month's employees are spread over many tasks.
    """
    counted = monthly.groupBy("year_month", value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_falling", -F.col(value))
    ranked = running_totals(counted, ["year_month"], ["_falling"], F.col("_n"))
    return ranked.select("year_month", value, (F.col("_cum") - F.col("_n") + 1).cast("int").alias(name))


def employee_leaderboard(monthly: DataFrame) -> DataFrame:
    """Employees ranked within each month by sales and by new-business value (ties share)."""
    rows = stored(monthly.select("year_month", "employee", "total_sales", "new_order_value"), "monthly-values")
    ranked = rows.join(_ranks(rows, "total_sales", "sales_rank"), ["year_month", "total_sales"]).join(
        _ranks(rows, "new_order_value", "new_rank"), ["year_month", "new_order_value"]
    )
    return ranked.select("year_month", "employee", "total_sales", "sales_rank", "new_order_value", "new_rank")


# DuckDB SQL stating the same results from the SQL monthly report, used in tests.

_DENSE_CTE = """,
spans AS (
    SELECT employee, strptime(min(year_month) || '-01', '%Y-%m-%d') AS lo,
           strptime(max(year_month) || '-01', '%Y-%m-%d') AS hi
    FROM report GROUP BY employee
),
grid AS (
    SELECT employee, strftime(m, '%Y-%m') AS year_month
    FROM (SELECT employee, unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM spans)
),
dense AS (
    SELECT g.employee, g.year_month,
           coalesce(r.total_shops, 0)::BIGINT AS total_shops, coalesce(r.total_sales, 0) AS total_sales,
           coalesce(r.repeated_shops, 0)::BIGINT AS repeated_shops, coalesce(r.new_shops, 0)::BIGINT AS new_shops,
           coalesce(r.repeated_order_value, 0) AS repeated_order_value,
           coalesce(r.new_order_value, 0) AS new_order_value,
           r.employee IS NULL AS idle,
           year(strptime(g.year_month || '-01', '%Y-%m-%d')) * 12
             + month(strptime(g.year_month || '-01', '%Y-%m-%d')) AS idx
    FROM grid g LEFT JOIN report r USING (employee, year_month)
),
indexed AS (
    SELECT *, year(strptime(year_month || '-01', '%Y-%m-%d')) * 12
              + month(strptime(year_month || '-01', '%Y-%m-%d')) AS idx
    FROM report
)
"""

DENSE_MONTHLY_REPORT_SQL = _BASE + _DENSE_CTE + """
SELECT employee, year_month, total_shops, total_sales, repeated_shops, new_shops,
       repeated_order_value, new_order_value, idle FROM dense
"""

MONTH_OVER_MONTH_GROWTH_SQL = _BASE + _DENSE_CTE + """
SELECT d.employee, d.year_month, d.total_sales, p.total_sales AS previous_sales,
       d.total_sales - p.total_sales AS change,
       CASE WHEN p.total_sales <> 0 THEN (d.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE END AS growth
FROM dense d LEFT JOIN dense p ON p.employee = d.employee AND p.idx = d.idx - 1
"""

ROLLING_THREE_MONTH_SALES_SQL = _BASE + _DENSE_CTE + """
SELECT d.employee, d.year_month, count(*)::INTEGER AS months_in_window,
       sum(w.total_sales) AS rolling_sales, sum(w.new_order_value) AS rolling_new_value,
       sum(w.total_sales)::DOUBLE / count(*) AS rolling_avg_sales
FROM dense d JOIN dense w ON w.employee = d.employee AND w.idx BETWEEN d.idx - 2 AND d.idx
GROUP BY d.employee, d.year_month
"""

YEAR_OVER_YEAR_SALES_SQL = _BASE + _DENSE_CTE + """
SELECT r.employee, r.year_month, r.total_sales, p.total_sales AS last_year_sales,
       r.new_order_value, p.new_order_value AS last_year_new_value,
       CASE WHEN p.total_sales <> 0 THEN (r.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE END AS yoy_growth
FROM indexed r LEFT JOIN indexed p ON p.employee = r.employee AND p.idx = r.idx - 12
"""

NEW_BUSINESS_SHARE_SQL = _BASE + """
SELECT employee, year_month,
       CASE WHEN total_sales <> 0 THEN new_order_value::DOUBLE / total_sales::DOUBLE END AS new_share,
       CASE WHEN total_sales <> 0 THEN repeated_order_value::DOUBLE / total_sales::DOUBLE END AS repeat_share
FROM report
"""

EMPLOYEE_LEADERBOARD_SQL = _BASE + """
SELECT r.year_month, r.employee, r.total_sales,
       (1 + (SELECT count(*) FROM report o WHERE o.year_month = r.year_month AND o.total_sales > r.total_sales))::INTEGER
         AS sales_rank,
       r.new_order_value,
       (1 + (SELECT count(*) FROM report o
             WHERE o.year_month = r.year_month AND o.new_order_value > r.new_order_value))::INTEGER AS new_rank
FROM report r
"""
