"""Employee-and-shop relationships over time: lifetimes, gaps, episodes, cohorts.

Most of these start from the shop-day aggregate (one row per employee, shop
and day), whose size per pair is bounded by the calendar; windows over it are
safe even for the busiest shop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import SUM_TYPE
from fieldsales.functions.amounts import sum0
from fieldsales.functions.dates import month_text
from fieldsales.operators.classify import PAIR, first_order_dates, shop_days
from fieldsales.operators.classify import FIRST_DATES_CTE as _FIRST
from fieldsales.operators.current import CURRENT_LINES_SQL as _CUR
from fieldsales.session import stored


def _named_days(lines: DataFrame, dated_only: bool = True) -> DataFrame:
    return shop_days(lines, dated_only=dated_only).where(F.col("shop").isNotNull())


def shop_lifetime_summary(lines: DataFrame) -> DataFrame:
    """First and last order, active and repeat months, order days, lines and value per pair."""
    days = _named_days(lines, dated_only=False)
    months = days.groupBy(*PAIR, F.trunc("order_date", "month").alias("_month")).agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.count("order_date").alias("_days"),
        F.sum("lines").alias("_lines"),
        F.sum("day_value").alias("_value"),
    )
    active = F.count("_month")
    return months.groupBy(*PAIR).agg(
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
        active.alias("active_months"),
        F.greatest(active - 1, F.lit(0)).cast("bigint").alias("repeat_months"),
        F.sum("_days").cast("bigint").alias("order_days"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        sum0("_value").alias("total_value"),
    )


def days_to_second_order(lines: DataFrame) -> DataFrame:
    """Days from a pair's first order day to its next order day."""
    days = _named_days(lines).select(*PAIR, "order_date")
    in_order = Window.partitionBy(*PAIR).orderBy("order_date")
    firsts_two = days.withColumn("_n", F.row_number().over(in_order)).where(F.col("_n") <= 2)
    pairs = firsts_two.groupBy(*PAIR).agg(
        F.min(F.when(F.col("_n") == 1, F.col("order_date"))).alias("first_order_date"),
        F.min(F.when(F.col("_n") == 2, F.col("order_date"))).alias("second_order_date"),
    )
    return pairs.select(
        *PAIR,
        "first_order_date",
        "second_order_date",
        F.datediff("second_order_date", "first_order_date").alias("days_between"),
        F.when(
            F.col("second_order_date").isNotNull(),
            F.trunc("second_order_date", "month") == F.trunc("first_order_date", "month"),
        ).alias("same_month"),
    )


def shop_buying_episodes(lines: DataFrame, gap_days: int = 30) -> DataFrame:
    """Split each pair's order days into episodes separated by more than ``gap_days`` idle days."""
    days = _named_days(lines)
    in_order = Window.partitionBy(*PAIR).orderBy("order_date")
    starts = days.withColumn(
        "_start",
        F.coalesce((F.datediff("order_date", F.lag("order_date").over(in_order)) > gap_days), F.lit(True)).cast("int"),
    )
    numbered = starts.withColumn(
        "episode_no", F.sum("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy(*PAIR, "episode_no").agg(
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        F.count(F.lit(1)).alias("order_days"),
        sum0("day_value").alias("total_value"),
    )


def pair_months(lines: DataFrame) -> DataFrame:
    """One row per pair and dated calendar month with the month's value."""
    return (
        _named_days(lines)
        .groupBy(*PAIR, F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("day_value").alias("month_value"))
    )


def reactivated_shops(lines: DataFrame, min_gap_months: int = 3) -> DataFrame:
    """Pairs returning after at least ``min_gap_months`` whole idle calendar months."""
    pm = pair_months(lines)
    prev = F.lag("month").over(Window.partitionBy(*PAIR).orderBy("month"))
    gaps = pm.withColumn("_prev", prev).withColumn(
        "gap_months", (F.months_between("month", "_prev").cast("int") - 1)
    )
    return gaps.where(F.col("gap_months") >= min_gap_months).select(
        *PAIR,
        month_text("month").alias("year_month"),
        month_text("_prev").alias("previous_month"),
        F.col("gap_months").cast("int").alias("gap_months"),
        F.coalesce("month_value", F.lit(0)).cast(SUM_TYPE).alias("month_value"),
    )


def sure_order_date() -> Column:
    """The latest order date among the lines that landed no earlier than they are dated, as an aggregate.

    A line dated after its own landing day is mistyped, so a wrong year cannot move this date.
    """
    return F.max(F.when(F.col("order_date") <= F.to_date("loaded_at"), F.col("order_date")))


def last_sure_order_date(lines: DataFrame) -> dt.date | None:
    """``sure_order_date`` of some lines."""
    return lines.agg(sure_order_date()).first()[0]


def lapsed_shops(lines: DataFrame, as_of: dt.date, min_idle_days: int = 90) -> DataFrame:
    """Pairs whose latest order on or before ``as_of`` is more than ``min_idle_days`` before it."""
    as_of_col = F.lit(as_of).cast("date")
    src = lines.where(
        F.col("employee").isNotNull() & F.col("shop").isNotNull() & (F.col("order_date") <= as_of_col)
    )
    pairs = src.groupBy(*PAIR).agg(F.max("order_date").alias("last_order_date"), sum0("order_value").alias("lifetime_value"))
    days = F.datediff(as_of_col, F.col("last_order_date"))
    return pairs.where(days > min_idle_days).select(
        *PAIR, "last_order_date", days.cast("int").alias("days_since"), "lifetime_value"
    )


def next_order_due(lines: DataFrame, as_of: dt.date | None) -> DataFrame:
    """When each pair is due to order again, by the median gap between its order days up to ``as_of``.

    The median is the smallest gap that at least half of the gaps do not exceed.  Pairs with a single order day have
    no rhythm and no row.
    """
    as_of_col = F.lit(as_of).cast("date")
    days = _named_days(lines).where(F.col("order_date") <= as_of_col).select(*PAIR, "order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy(*PAIR).orderBy("order_date")))
    pairs = days.withColumn("_gap", gap).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("order_days"),
        F.max("order_date").alias("last_order_date"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)").cast("int").alias("usual_gap_days"),
    )
    due = F.date_add("last_order_date", F.col("usual_gap_days"))
    return pairs.where(F.col("order_days") >= 2).select(
        *PAIR, "order_days", "last_order_date", "usual_gap_days", due.alias("due_date"), F.datediff(as_of_col, due).alias("days_overdue")
    )


def cohort_retention(lines: DataFrame, last_month: dt.date | None = None) -> DataFrame:
    """For each first-order month, how many pairs order again k months later."""
    months = stored(lines.select(*PAIR, F.trunc("order_date", "month").alias("month")).distinct(), "active-months")
    if last_month is None:
        last_month = months.agg(F.max("month")).first()[0]
    pm = months.dropna()
    cohort = F.min("month").over(Window.partitionBy(*PAIR))
    with_cohort = pm.withColumn("cohort", cohort).withColumn(
        "months_after", F.months_between("month", "cohort").cast("int")
    )
    active = with_cohort.groupBy("cohort", "months_after").agg(F.count(F.lit(1)).alias("active_pairs"))
    sizes = active.where(F.col("months_after") == 0).select("cohort", F.col("active_pairs").alias("cohort_pairs"))
    last = F.lit(last_month).cast("date")
    grid = sizes.select(
        "cohort",
        "cohort_pairs",
        F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))).alias("months_after"),
    )
    out = grid.join(active, ["cohort", "months_after"], "left")
    return out.select(
        month_text("cohort").alias("cohort_month"),
        F.col("months_after").cast("int").alias("months_after"),
        F.col("cohort_pairs").cast("bigint").alias("cohort_pairs"),
        F.coalesce("active_pairs", F.lit(0)).cast("bigint").alias("active_pairs"),
        (F.coalesce("active_pairs", F.lit(0)) / F.col("cohort_pairs")).cast("double").alias("retention"),
    )


def shared_shops(lines: DataFrame) -> DataFrame:
    """Shops served by two or more employees, each of whom counts them as new once."""
    named = lines.where(F.col("employee").isNotNull() & F.col("shop").isNotNull())
    per_pair = named.groupBy("shop", "employee").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("order_value").alias("_value"), F.min("order_date").alias("_first")
    )
    shops = per_pair.groupBy("shop").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.count("_first").alias("new_count"),
        F.sum("_lines").cast("bigint").alias("line_count"),
        sum0("_value").alias("total_value"),
        F.min("_first").alias("first_order_date"),
    )
    return shops.where(F.col("employee_count") >= 2)


def company_new_shops(lines: DataFrame) -> DataFrame:
    """New shops for the whole company per month, next to the per-employee count."""
    days = stored(_named_days(lines).select(*PAIR, "order_date", "day_value"), "shop-days")
    pairs = first_order_dates(days)
    per_employee = pairs.groupBy(F.col("first_month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("employee_new_shops")
    )
    company_first = pairs.groupBy("shop").agg(F.min("first_order_date").alias("order_date"))
    shop_day_value = days.groupBy("shop", "order_date").agg(F.sum("day_value").alias("_value"))
    firsts = company_first.join(shop_day_value, ["shop", "order_date"], "left")
    company = firsts.groupBy(month_text("order_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("new_shops"), sum0("_value").alias("new_order_value")
    )
    out = company.join(per_employee, "year_month", "full")
    return out.select(
        "year_month",
        F.coalesce("new_shops", F.lit(0)).cast("bigint").alias("new_shops"),
        F.coalesce("new_order_value", F.lit(0)).cast(SUM_TYPE).alias("new_order_value"),
        F.coalesce("employee_new_shops", F.lit(0)).cast("bigint").alias("employee_new_shops"),
    )


def top_shops_per_employee(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each employee's top ``k`` shops by value over all time (ties at the boundary kept)."""
    named = lines.where(F.col("employee").isNotNull() & F.col("shop").isNotNull())
    pairs = named.groupBy(*PAIR).agg(sum0("order_value").alias("total_value"), F.count(F.lit(1)).alias("line_count"))
    rank = F.rank().over(Window.partitionBy("employee").orderBy(F.desc("total_value")))
    return (
        pairs.withColumn("shop_rank", rank.cast("int"))
        .where(F.col("shop_rank") <= k)
        .select("employee", "shop", "total_value", "line_count", "shop_rank")
    )


# DuckDB SQL stating the same results, used in tests.

_NAMED_CTE = """,
named AS (SELECT * FROM current_lines WHERE employee IS NOT NULL AND shop IS NOT NULL),
pair_days AS (SELECT DISTINCT employee, shop, order_date FROM named WHERE order_date IS NOT NULL),
pair_month_values AS (
    SELECT employee, shop, date_trunc('month', order_date) AS month, coalesce(sum(order_value), 0) AS month_value
    FROM named WHERE order_date IS NOT NULL GROUP BY ALL
)
"""

SHOP_LIFETIME_SUMMARY_SQL = _CUR + _FIRST + _NAMED_CTE + """
SELECT n.employee, n.shop, min(n.order_date) AS first_order_date, max(n.order_date) AS last_order_date,
       count(DISTINCT date_trunc('month', n.order_date)) AS active_months,
       count(DISTINCT CASE WHEN date_trunc('month', n.order_date) > date_trunc('month', f.first_order_date)
                           THEN date_trunc('month', n.order_date) END) AS repeat_months,
       count(DISTINCT n.order_date) AS order_days, count(*) AS line_count,
       coalesce(sum(n.order_value), 0) AS total_value
FROM named n JOIN first_dates f USING (employee, shop)
GROUP BY n.employee, n.shop
"""

DAYS_TO_SECOND_ORDER_SQL = _CUR + _FIRST + _NAMED_CTE + """
SELECT f.employee, f.shop, f.first_order_date, s.second_order_date,
       (s.second_order_date - f.first_order_date)::INTEGER AS days_between,
       CASE WHEN s.second_order_date IS NOT NULL
            THEN date_trunc('month', s.second_order_date) = date_trunc('month', f.first_order_date) END AS same_month
FROM first_dates f
LEFT JOIN (
    SELECT d.employee, d.shop, min(d.order_date) AS second_order_date
    FROM pair_days d JOIN first_dates f2 USING (employee, shop)
    WHERE d.order_date > f2.first_order_date GROUP BY ALL
) s USING (employee, shop)
WHERE f.first_order_date IS NOT NULL
"""

SHOP_BUYING_EPISODES_SQL = _CUR + _FIRST + _NAMED_CTE + """,
marked AS (
    SELECT *, CASE WHEN lag(order_date) OVER w IS NULL OR order_date - lag(order_date) OVER w > 30
                   THEN 1 ELSE 0 END AS start
    FROM pair_days WINDOW w AS (PARTITION BY employee, shop ORDER BY order_date)
),
numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY employee, shop ORDER BY order_date)::INTEGER AS episode_no FROM marked
)
SELECT e.employee, e.shop, e.episode_no, min(e.order_date) AS start_date, max(e.order_date) AS end_date,
       count(*) AS order_days, sum(v.day_value) AS total_value
FROM numbered e JOIN (
    SELECT employee, shop, order_date, coalesce(sum(order_value), 0) AS day_value
    FROM named WHERE order_date IS NOT NULL GROUP BY ALL
) v USING (employee, shop, order_date)
GROUP BY e.employee, e.shop, e.episode_no
"""

REACTIVATED_SHOPS_SQL = _CUR + _FIRST + _NAMED_CTE + """,
gaps AS (
    SELECT *, lag(month) OVER (PARTITION BY employee, shop ORDER BY month) AS prev FROM pair_month_values
)
SELECT employee, shop, strftime(month, '%Y-%m') AS year_month, strftime(prev, '%Y-%m') AS previous_month,
       (date_diff('month', prev, month) - 1)::INTEGER AS gap_months, month_value
FROM gaps WHERE prev IS NOT NULL AND date_diff('month', prev, month) - 1 >= 3
"""

LAPSED_SHOPS_SQL = _CUR + _FIRST + _NAMED_CTE + """,
as_of AS (SELECT max(order_date) AS d FROM current_lines WHERE order_date <= CAST(loaded_at AS DATE))
SELECT employee, shop, max(order_date) AS last_order_date,
       ((SELECT d FROM as_of) - max(order_date))::INTEGER AS days_since,
       coalesce(sum(order_value), 0) AS lifetime_value
FROM named WHERE order_date <= (SELECT d FROM as_of)
GROUP BY employee, shop
HAVING (SELECT d FROM as_of) - max(order_date) > 90
"""

NEXT_ORDER_DUE_SQL = _CUR + _FIRST + _NAMED_CTE + """,
as_of AS (SELECT max(order_date) AS d FROM current_lines WHERE order_date <= CAST(loaded_at AS DATE)),
gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY employee, shop ORDER BY order_date) AS gap
    FROM pair_days WHERE order_date <= (SELECT d FROM as_of)
),
ranked AS (
    SELECT employee, shop, gap, row_number() OVER w AS place, count(*) OVER (PARTITION BY employee, shop) AS n
    FROM gaps WHERE gap IS NOT NULL WINDOW w AS (PARTITION BY employee, shop ORDER BY gap)
),
usual AS (SELECT employee, shop, min(gap)::INTEGER AS gap FROM ranked WHERE 2 * place >= n GROUP BY ALL)
SELECT g.employee, g.shop, count(*) AS order_days, max(g.order_date) AS last_order_date, u.gap AS usual_gap_days,
       max(g.order_date) + u.gap AS due_date, ((SELECT d FROM as_of) - (max(g.order_date) + u.gap))::INTEGER AS days_overdue
FROM gaps g JOIN usual u USING (employee, shop) GROUP BY g.employee, g.shop, u.gap
"""

COHORT_RETENTION_SQL = _CUR + _FIRST + _NAMED_CTE + """,
cohorts AS (
    SELECT employee, shop, date_trunc('month', first_order_date) AS cohort FROM first_dates
    WHERE first_order_date IS NOT NULL
),
last AS (SELECT date_trunc('month', max(order_date)) AS m FROM current_lines),
sizes AS (SELECT cohort, count(*) AS cohort_pairs FROM cohorts GROUP BY cohort),
grid AS (
    SELECT cohort, cohort_pairs, unnest(generate_series(0, date_diff('month', cohort, (SELECT m FROM last)))) AS k
    FROM sizes
),
active AS (
    SELECT c.cohort, date_diff('month', c.cohort, p.month) AS k, count(*) AS active_pairs
    FROM cohorts c JOIN pair_month_values p USING (employee, shop) GROUP BY ALL
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, g.k::INTEGER AS months_after, g.cohort_pairs,
       coalesce(a.active_pairs, 0) AS active_pairs, coalesce(a.active_pairs, 0)::DOUBLE / g.cohort_pairs AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND a.k = g.k
"""

SHARED_SHOPS_SQL = _CUR + _FIRST + _NAMED_CTE + """
SELECT shop, count(DISTINCT employee) AS employee_count,
       count(DISTINCT CASE WHEN order_date IS NOT NULL THEN employee END) AS new_count,
       count(*) AS line_count, coalesce(sum(order_value), 0) AS total_value, min(order_date) AS first_order_date
FROM named GROUP BY shop HAVING count(DISTINCT employee) >= 2
"""

COMPANY_NEW_SHOPS_SQL = _CUR + _FIRST + _NAMED_CTE + """,
company_first AS (SELECT shop, min(order_date) AS d FROM named GROUP BY shop HAVING min(order_date) IS NOT NULL),
company AS (
    SELECT strftime(c.d, '%Y-%m') AS year_month, count(DISTINCT c.shop) AS new_shops,
           coalesce(sum(n.order_value), 0) AS new_order_value
    FROM company_first c LEFT JOIN named n ON n.shop = c.shop AND n.order_date = c.d GROUP BY ALL
),
per_employee AS (
    SELECT strftime(first_order_date, '%Y-%m') AS year_month, count(*) AS employee_new_shops
    FROM first_dates WHERE first_order_date IS NOT NULL GROUP BY ALL
)
SELECT year_month, coalesce(c.new_shops, 0) AS new_shops, coalesce(c.new_order_value, 0) AS new_order_value,
       coalesce(p.employee_new_shops, 0) AS employee_new_shops
FROM company c FULL JOIN per_employee p USING (year_month)
"""

TOP_SHOPS_PER_EMPLOYEE_SQL = _CUR + _FIRST + _NAMED_CTE + """,
pairs AS (
    SELECT employee, shop, coalesce(sum(order_value), 0) AS total_value, count(*) AS line_count
    FROM named GROUP BY ALL
),
ranked AS (
    SELECT p.*, (1 + (SELECT count(*) FROM pairs o WHERE o.employee = p.employee AND o.total_value > p.total_value))
                ::INTEGER AS shop_rank
    FROM pairs p
)
SELECT employee, shop, total_value, line_count, shop_rank FROM ranked WHERE shop_rank <= 10
"""
