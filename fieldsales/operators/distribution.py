"""Distributions of line values and order sizes, yearly roll-ups and load delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.columns import SUM_TYPE
from fieldsales.functions.amounts import sum0
from fieldsales.functions.dates import month_text
from fieldsales.operators.classify import FIRST_DATES_CTE as _FIRST
from fieldsales.operators.classify import PAIR
from fieldsales.operators.current import CURRENT_LINES_SQL as _CUR
from fieldsales.operators.ranking import nearest_rank_percentiles
from fieldsales.session import stored

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_value_percentiles(lines: DataFrame) -> DataFrame:
    """Exact nearest-rank distribution of line values per employee, dated or not."""
    src = lines.where(F.col("employee").isNotNull() & F.col("order_value").isNotNull())
    pct = nearest_rank_percentiles(src, ["employee"], "order_value", PERCENTILES)
    return pct.select("employee", "n", "min_value", "p50", "p90", "p99", "max_value")


def order_value_outliers(lines: DataFrame, min_lines: int = 5, factor: int = 10) -> DataFrame:
    """Lines worth more than ``factor`` times their pair's median line value.

    Only pairs with at least ``min_lines`` valued lines and a positive median
    are judged; the median is the exact nearest-rank one.
    """
    src = lines.where(F.col("employee").isNotNull() & F.col("shop").isNotNull() & F.col("order_value").isNotNull())
    medians = nearest_rank_percentiles(src, list(PAIR), "order_value", {"pair_median": 0.5}).where(
        (F.col("n") >= min_lines) & (F.col("pair_median") > 0)
    )
    # Stored, so that the join can split pairs with very many lines over tasks.
    joined = src.join(stored(medians.select(*PAIR, "pair_median"), "pair-medians"), list(PAIR))
    return joined.where(F.col("order_value") > F.col("pair_median") * factor).select(
        "line_id",
        "employee",
        "shop",
        "order_value",
        "pair_median",
        (F.col("order_value").cast("double") / F.col("pair_median").cast("double")).alias("ratio"),
    )


def basket_stats(lines: DataFrame) -> DataFrame:
    """Orders, lines per order and value per order per employee and month."""
    src = lines.where(
        F.col("employee").isNotNull() & F.col("order_date").isNotNull() & F.col("order_ref").isNotNull()
    )
    per_order = src.groupBy("employee", month_text("order_date").alias("year_month"), "order_ref").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("order_value").alias("_value")
    )
    per_month = per_order.groupBy("employee", "year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("lines"),
        sum0("_value").alias("order_value"),
    )
    return per_month.select(
        "employee",
        "year_month",
        "orders",
        "lines",
        (F.col("lines") / F.col("orders")).cast("double").alias("lines_per_order"),
        "order_value",
        (F.col("order_value").cast("double") / F.col("orders")).alias("value_per_order"),
    )


def yearly_rollup(lines: DataFrame) -> DataFrame:
    """Sales, lines, active shops and new pairs by employee and year, with subtotals and a total.

    Built as three explicit levels over one stored (employee, year, shop) aggregate,
    so the lines are read once and distinct shop counts need no Expand of them.
    """
    src = lines.where(F.col("employee").isNotNull() & F.col("order_date").isNotNull())
    sums = src.groupBy("employee", F.year("order_date").alias("year"), "shop").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("order_value").alias("_value")
    )
    base = stored(sums, "shop-years")
    firsts = base.where(F.col("shop").isNotNull()).groupBy(*PAIR).agg(F.min("year").alias("year"))
    new_ey = firsts.groupBy("employee", "year").agg(F.count(F.lit(1)).alias("new_pairs"))
    new_e = firsts.groupBy("employee").agg(F.count(F.lit(1)).alias("new_pairs"))
    new_all = firsts.agg(F.count(F.lit(1)).alias("new_pairs")).withColumn("_k", F.lit(1))

    ey = base.groupBy("employee", "year").agg(
        sum0("_value").alias("total_sales"), F.sum("_lines").alias("line_count"), F.count("shop").alias("active_shops")
    )
    ey = ey.join(new_ey, ["employee", "year"], "left").select(
        F.lit("employee_year").alias("level"), "employee", F.col("year").cast("int").alias("year"),
        "total_sales", "line_count", "active_shops", "new_pairs",
    )
    per_emp_shop = base.groupBy("employee", "shop").agg(F.sum("_lines").alias("_lines"), F.sum("_value").alias("_value"))
    e = per_emp_shop.groupBy("employee").agg(
        sum0("_value").alias("total_sales"), F.sum("_lines").alias("line_count"), F.count("shop").alias("active_shops")
    )
    e = e.join(new_e, "employee", "left").select(
        F.lit("employee").alias("level"), "employee", F.lit(None).cast("int").alias("year"),
        "total_sales", "line_count", "active_shops", "new_pairs",
    )
    per_shop = base.groupBy("shop").agg(F.sum("_lines").alias("_lines"), F.sum("_value").alias("_value"))
    a = per_shop.agg(
        sum0("_value").alias("total_sales"), F.sum("_lines").alias("line_count"), F.count("shop").alias("active_shops")
    ).withColumn("_k", F.lit(1))
    a = a.join(new_all, "_k", "left").select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("employee"), F.lit(None).cast("int").alias("year"),
        "total_sales", "line_count", "active_shops", "new_pairs",
    )
    out = ey.unionByName(e).unionByName(a)
    return out.select(
        "level",
        "employee",
        "year",
        F.col("total_sales").cast(SUM_TYPE).alias("total_sales"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("active_shops", F.lit(0)).cast("bigint").alias("active_shops"),
        F.coalesce("new_pairs", F.lit(0)).cast("bigint").alias("new_pairs"),
    )


def late_arrivals(lines: DataFrame, late_days: int = 7, very_late_days: int = 35) -> DataFrame:
    """How late lines land after their order date, per order month."""
    src = lines.where(F.col("order_date").isNotNull()).withColumn(
        "_delay", F.datediff(F.to_date("loaded_at"), F.col("order_date"))
    )
    late = F.col("_delay") > late_days
    return src.groupBy(month_text("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.count_if(F.col("_delay") > very_late_days).cast("bigint").alias("very_late_lines"),
        sum0(F.when(late, F.col("order_value"))).alias("late_value"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


# DuckDB SQL stating the same results, used in tests.
_NEAREST_RANK_CTE = """,
valued AS (SELECT * FROM current_lines WHERE employee IS NOT NULL AND order_value IS NOT NULL),
ordered AS (
    SELECT employee, order_value,
           row_number() OVER (PARTITION BY employee ORDER BY order_value) AS pos,
           count(*) OVER (PARTITION BY employee) AS n
    FROM valued
)
"""

ORDER_VALUE_PERCENTILES_SQL = _CUR + _NEAREST_RANK_CTE + """
SELECT employee, max(n) AS n, min(order_value) AS min_value,
       min(CASE WHEN pos = ceil(n * 0.5) THEN order_value END) AS p50,
       min(CASE WHEN pos = ceil(n * 0.9) THEN order_value END) AS p90,
       min(CASE WHEN pos = ceil(n * 0.99) THEN order_value END) AS p99,
       max(order_value) AS max_value
FROM ordered GROUP BY employee
"""

ORDER_VALUE_OUTLIERS_SQL = _CUR + """,
valued AS (
    SELECT * FROM current_lines WHERE employee IS NOT NULL AND shop IS NOT NULL AND order_value IS NOT NULL
),
ordered AS (
    SELECT employee, shop, order_value,
           row_number() OVER (PARTITION BY employee, shop ORDER BY order_value) AS pos,
           count(*) OVER (PARTITION BY employee, shop) AS n
    FROM valued
),
medians AS (
    SELECT employee, shop, min(order_value) AS pair_median FROM ordered
    WHERE n >= 5 AND pos = ceil(n / 2) GROUP BY ALL
)
SELECT v.line_id, v.employee, v.shop, v.order_value, m.pair_median,
       v.order_value::DOUBLE / m.pair_median::DOUBLE AS ratio
FROM valued v JOIN medians m USING (employee, shop)
WHERE m.pair_median > 0 AND v.order_value > 10 * m.pair_median
"""

BASKET_STATS_SQL = _CUR + """
SELECT employee, strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT order_ref) AS orders,
       count(*) AS lines, count(*)::DOUBLE / count(DISTINCT order_ref) AS lines_per_order,
       coalesce(sum(order_value), 0) AS order_value,
       coalesce(sum(order_value), 0)::DOUBLE / count(DISTINCT order_ref) AS value_per_order
FROM current_lines
WHERE employee IS NOT NULL AND order_date IS NOT NULL AND order_ref IS NOT NULL
GROUP BY ALL
"""

YEARLY_ROLLUP_SQL = _CUR + _FIRST + """,
dated AS (SELECT * FROM current_lines WHERE employee IS NOT NULL AND order_date IS NOT NULL),
pair_firsts AS (
    SELECT employee, shop, min(order_date) AS first_date FROM dated WHERE shop IS NOT NULL GROUP BY ALL
),
facts AS (
    SELECT d.employee, year(d.order_date) AS year, d.shop, d.order_value,
           (d.shop IS NOT NULL AND d.order_date = p.first_date
            AND d.line_id = (SELECT min(x.line_id) FROM dated x
                             WHERE x.employee = d.employee AND x.shop = d.shop AND x.order_date = p.first_date))
             AS first_line
    FROM dated d LEFT JOIN pair_firsts p ON p.employee = d.employee AND p.shop = d.shop
)
SELECT CASE WHEN grouping(employee) = 1 THEN 'all' WHEN grouping(year) = 1 THEN 'employee' ELSE 'employee_year' END
         AS level,
       employee, year::INTEGER AS year, coalesce(sum(order_value), 0) AS total_sales, count(*) AS line_count,
       count(DISTINCT shop) AS active_shops, count(*) FILTER (WHERE first_line) AS new_pairs
FROM facts GROUP BY GROUPING SETS ((employee, year), (employee), ())
"""

LATE_ARRIVALS_SQL = _CUR + """,
delays AS (
    SELECT *, (CAST(loaded_at AS DATE) - order_date) AS delay FROM current_lines WHERE order_date IS NOT NULL
)
SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE delay > 7) AS late_lines, count(*) FILTER (WHERE delay > 35) AS very_late_lines,
       coalesce(sum(order_value) FILTER (WHERE delay > 7), 0) AS late_value, max(delay)::INTEGER AS max_delay_days
FROM delays GROUP BY ALL
"""
