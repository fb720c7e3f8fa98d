"""First orders and the new / repeat / neither classification of lines.

A shop's first order date is the earliest valid date among its lines with an
employee, over all history, per employee and shop.  A line is *new* when it is
dated on that day, *repeat* when its calendar month is after the first order's
month, and *neither* otherwise (a later day in the first month, an undated line,
or a line without a shop).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import FILE_ORDER
from fieldsales.functions.dates import month_label, month_text
from fieldsales.operators.current import CURRENT_LINES_SQL as _CUR
from fieldsales.session import by_key, stored

PAIR = ("employee", "shop")


def _named(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("employee").isNotNull() & F.col("shop").isNotNull())


def is_new(order_date: Column, first_order_date: Column) -> Column:
    return F.coalesce(order_date == first_order_date, F.lit(False))


def is_repeat(order_date: Column, first_order_date: Column) -> Column:
    later_month = F.trunc(order_date, "month") > F.trunc(first_order_date, "month")
    return F.coalesce(later_month, F.lit(False))


def line_class(order_date: Column, first_order_date: Column) -> Column:
    return (
        F.when(is_new(order_date, first_order_date), F.lit("new"))
        .when(is_repeat(order_date, first_order_date), F.lit("repeat"))
        .otherwise(F.lit("neither"))
    )


def first_order_dates(lines: DataFrame) -> DataFrame:
    """Each employee-and-shop pair's earliest valid order date and its month.

    Pairs with no dated line keep a null date.  Aggregated with map-side
    partial minimums, so a shop with a huge share of lines is no hot spot.
    """
    return (
        _named(lines)
        .groupBy(*PAIR)
        .agg(F.min("order_date").alias("first_order_date"))
        .withColumn("first_month", month_text("first_order_date"))
    )


def _stored_firsts(lines: DataFrame) -> DataFrame:
    """First dates as a table of their own: a join with one splits pairs with very many lines over tasks."""
    return stored(first_order_dates(lines).select(*PAIR, "first_order_date"), "first-orders")


def lines_with_first_order(lines: DataFrame) -> DataFrame:
    """Every line with an employee and a shop, its pair's first date and its class."""
    firsts = _stored_firsts(lines)
    return (
        _named(lines)
        .join(firsts, list(PAIR))
        .select(
            "line_id",
            "employee",
            "shop",
            "order_date",
            "order_value",
            month_label("order_date").alias("year_month"),
            "first_order_date",
            line_class(F.col("order_date"), F.col("first_order_date")).alias("line_class"),
        )
    )


_LINE_OUT = ("line_id", "employee", "shop", "order_date", "order_value", "year_month")


def new_order_lines(lines: DataFrame) -> DataFrame:
    """Lines on their shop's first order day with that employee."""
    return lines_with_first_order(lines).where(F.col("line_class") == "new").select(*_LINE_OUT)


def repeat_order_lines(lines: DataFrame) -> DataFrame:
    """Lines from a calendar month after their shop's first order month."""
    return lines_with_first_order(lines).where(F.col("line_class") == "repeat").select(*_LINE_OUT)


def first_line_per_shop_day(lines: DataFrame) -> DataFrame:
    """One line per employee, shop and order date: the first in file order.

    Null shops and null dates group together.  The first line is kept even if
    its value is null.  The ``row_number() = 1`` filter becomes a map-side
    group limit, so a busy shop-day is cut down before the shuffle.
    """
    first_in_file = Window.partitionBy("employee", "shop", "order_date").orderBy(*FILE_ORDER)
    return (
        lines.where(F.col("employee").isNotNull())
        .withColumn("_pos", F.row_number().over(first_in_file))
        .where(F.col("_pos") == 1)
        .select("line_id", "employee", "shop", "order_date", "order_value")
    )


def unique_repeat_order_lines(lines: DataFrame) -> DataFrame:
    """The dashboards' repeat lines: first line per shop and day, in later months.

    First order dates come from all lines, not only the kept ones.
    """
    firsts = _stored_firsts(lines)
    kept = first_line_per_shop_day(lines).where(F.col("shop").isNotNull() & F.col("order_date").isNotNull())
    return (
        kept.join(firsts, list(PAIR))
        .where(is_repeat(F.col("order_date"), F.col("first_order_date")))
        .select(*_LINE_OUT[:-1], month_label("order_date").alias("year_month"))
    )


def shop_days(lines: DataFrame, with_first_line: bool = False, dated_only: bool = False) -> DataFrame:
    """Lines of named employees aggregated per employee, shop and order date.

    One row per (employee, shop, order_date) with the line count and the day's
    value (null if every value is null).  With ``with_first_line`` it also
    carries the value of the day's first line in file order.  This aggregate
    is bounded by the calendar per employee and shop, so windows over it never
    meet a hot key.  Lines are dealt out by employee and shop once; whatever is
    computed per pair from the days needs no further shuffle.
    """
    src = lines.where(F.col("employee").isNotNull())
    if dated_only:
        src = src.where(F.col("order_date").isNotNull())
    aggs = [F.count(F.lit(1)).alias("lines"), F.sum("order_value").alias("day_value")]
    if with_first_line:
        first = F.min(F.struct(*FILE_ORDER, "order_value")).alias("_first")
        aggs.append(first)
    days = by_key(src, *PAIR).groupBy("employee", "shop", "order_date").agg(*aggs)
    if with_first_line:
        days = days.withColumn("first_value", F.col("_first.order_value")).drop("_first")
    return days


def classified_shop_days(days: DataFrame) -> DataFrame:
    """Shop days with the pair's first order date and new / repeat flags."""
    pair = Window.partitionBy(*PAIR)
    first = F.when(F.col("shop").isNotNull(), F.min("order_date").over(pair))
    return (
        days.withColumn("first_order_date", first)
        .withColumn("is_new", is_new(F.col("order_date"), F.col("first_order_date")))
        .withColumn("is_repeat", is_repeat(F.col("order_date"), F.col("first_order_date")))
    )


# DuckDB SQL stating the same results as aggregate + join, used in tests.

FIRST_DATES_CTE = """,
first_dates AS (
    SELECT employee, shop, min(order_date) AS first_order_date
    FROM current_lines WHERE employee IS NOT NULL AND shop IS NOT NULL
    GROUP BY employee, shop
),
classified AS (
    SELECT l.line_id, l.employee, l.shop, l.order_date, l.order_value, l.source_file, l.row_no, l.loaded_at,
           coalesce(strftime(l.order_date, '%Y-%m'), 'NaT') AS year_month,
           f.first_order_date,
           CASE WHEN l.order_date = f.first_order_date THEN 'new'
                WHEN date_trunc('month', l.order_date) > date_trunc('month', f.first_order_date) THEN 'repeat'
                ELSE 'neither' END AS line_class
    FROM current_lines l JOIN first_dates f ON l.employee = f.employee AND l.shop = f.shop
)
"""

FIRST_ORDER_DATES_SQL = _CUR + FIRST_DATES_CTE + """
SELECT employee, shop, first_order_date, strftime(first_order_date, '%Y-%m') AS first_month FROM first_dates
"""

LINES_WITH_FIRST_ORDER_SQL = _CUR + FIRST_DATES_CTE + """
SELECT line_id, employee, shop, order_date, order_value, year_month, first_order_date, line_class FROM classified
"""

NEW_ORDER_LINES_SQL = _CUR + FIRST_DATES_CTE + """
SELECT line_id, employee, shop, order_date, order_value, year_month FROM classified WHERE line_class = 'new'
"""

REPEAT_ORDER_LINES_SQL = _CUR + FIRST_DATES_CTE + """
SELECT line_id, employee, shop, order_date, order_value, year_month FROM classified WHERE line_class = 'repeat'
"""

FIRST_LINE_PER_SHOP_DAY_SQL = _CUR + """
SELECT line_id, employee, shop, order_date, order_value FROM (
    SELECT *, row_number() OVER (
        PARTITION BY employee, shop, order_date ORDER BY loaded_at, source_file, row_no) AS pos
    FROM current_lines WHERE employee IS NOT NULL
) WHERE pos = 1
"""

UNIQUE_REPEAT_ORDER_LINES_SQL = _CUR + FIRST_DATES_CTE + """,
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY employee, shop, order_date ORDER BY loaded_at, source_file, row_no) AS pos
        FROM current_lines WHERE employee IS NOT NULL
    ) WHERE pos = 1 AND shop IS NOT NULL AND order_date IS NOT NULL
)
SELECT k.line_id, k.employee, k.shop, k.order_date, k.order_value, strftime(k.order_date, '%Y-%m') AS year_month
FROM kept k JOIN first_dates f ON k.employee = f.employee AND k.shop = f.shop
WHERE date_trunc('month', k.order_date) > date_trunc('month', f.first_order_date)
"""
