"""What the reports said before, and where every export row went.

A line's versions follow each other in file order: each holds from its landing until that of the
next accepted one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import FILE_ORDER, SUM_TYPE
from fieldsales.functions.amounts import sum0
from fieldsales.operators.classify import PAIR
from fieldsales.operators.current import CURRENT_LINES_SQL as _CUR
from fieldsales.operators.monthly import monthly_report
from fieldsales.profiles import REPORT
from fieldsales.session import stored
from fieldsales.sources.load import clean_export_rows

MEASURES = {"sales": "total_sales", "new_value": "new_order_value", "repeat_value": "repeated_order_value"}


def _month_number(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def line_versions(export_rows: DataFrame, close_day: int) -> DataFrame:
    """Clean lines in all their versions, with the months of the first report that knows each and of the first that knows its successor.

    The report for a month closes at the end of day ``close_day`` of the next month.
    """
    # A row that lands up to the close of a month's report counts as landed in the month after it at most.
    first_report = _month_number(F.date_sub(F.to_date("loaded_at"), close_day))
    lines = clean_export_rows(export_rows).where("accepted").withColumn("known", first_report)
    replaced = F.lead("known").over(Window.partitionBy("line_id").orderBy(*FILE_ORDER))
    return lines.withColumn("replaced", replaced)


def _published(versions: DataFrame) -> DataFrame:
    """The measures of each employee's months as their own reports had them when they closed."""
    dated = versions.where("employee is not null and order_date is not null").withColumn("month", _month_number(F.col("order_date")))
    in_report = (F.col("known") <= F.col("month")) & (F.col("replaced").isNull() | (F.col("replaced") > F.col("month")))
    days = dated.where(in_report).groupBy(*PAIR, "month", "order_date").agg(F.sum("order_value").alias("value"))

    # First dates as each month's report knew them.  A version that still holds counts in all later reports,
    # a replaced one in those between its landing and its successor's.
    begin = F.greatest("known", "month")
    ranges = dated.where("shop is not null").groupBy(*PAIR, begin.alias("month"), "replaced").agg(F.min("order_date").alias("date"))
    lasting = ranges.where("replaced is null").select(*PAIR, "month", F.col("date").alias("lasting"), F.lit(None).cast("date").alias("passing"))
    passing = ranges.where("replaced > month").select(
        *PAIR, F.explode(F.sequence("month", F.col("replaced") - 1)).alias("month"), F.lit(None).cast("date").alias("lasting"), F.col("date").alias("passing")
    )
    months = lasting.unionByName(passing).groupBy(*PAIR, "month").agg(F.min("lasting").alias("lasting"), F.min("passing").alias("passing"))
    so_far = F.min("lasting").over(Window.partitionBy(*PAIR).orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    firsts = months.select(*PAIR, "month", F.least(so_far, "passing").alias("first_date"))

    new, repeat = F.col("order_date") == F.col("first_date"), F.col("month") > _month_number(F.col("first_date"))
    measures = days.join(firsts, [*PAIR, "month"], "left").groupBy("employee", F.date_format("order_date", "yyyy-MM").alias("year_month"))
    return measures.agg(sum0("value").alias("total_sales"), sum0(F.when(new, F.col("value"))).alias("new_order_value"), sum0(F.when(repeat, F.col("value"))).alias("repeated_order_value"))


def report_restatements(export_rows: DataFrame, close_day: int = 5) -> DataFrame:
    """Each employee's months as first published and as they are now.

    A month is published at the end of day ``close_day`` of the next month, from the line versions that had landed
    by then.  A late or corrected line may restate other months than its own, by moving a shop's
    first order.  All versions are placed in time once; no report is computed again month by month.
    """
    versions = stored(line_versions(export_rows, close_day), "line-versions")
    now = monthly_report(versions.where("replaced is null"), REPORT)
    both = [
        table.select("employee", "year_month", *(F.col(c).alias(f"{when}_{name}") for name, c in MEASURES.items()))
        for when, table in (("published", _published(versions)), ("current", now))
    ]
    pairs = {name: [F.coalesce(f"{when}_{name}", F.lit(0)).cast(SUM_TYPE) for when in ("published", "current")] for name in MEASURES}
    changed = [published != current for published, current in pairs.values()]
    return both[0].join(both[1], ["employee", "year_month"], "full").select(
        "employee",
        "year_month",
        *(c.alias(f"{when}_{name}") for name, own in pairs.items() for when, c in zip(("published", "current"), own)),
        (changed[0] | changed[1] | changed[2]).alias("restated"),
    )


def row_fates(export_rows: DataFrame) -> DataFrame:
    """The clean export rows, each with the first thing that keeps it out of the monthly report, or ``reported``.

    ``copy``: the same row of the same file again; ``quarantined``: no plain amount; ``superseded``: a later version of
    the line; ``no_employee`` and ``undated``: the report has no place for it.
    """
    rows = clean_export_rows(export_rows)
    # Copies share their line id, so both windows need one shuffle only.
    copies = Window.partitionBy("line_id", "source_file", "row_no").orderBy("loaded_at")
    place = F.struct(*FILE_ORDER)
    latest = F.max(F.when(F.col("accepted"), place)).over(Window.partitionBy("line_id"))
    marked = rows.withColumns({"_copy": F.row_number().over(copies), "_latest": latest})
    fate = (
        F.when(F.col("_copy") > 1, "copy")
        .when(~F.col("accepted"), "quarantined")
        .when(place != F.col("_latest"), "superseded")
        .when(F.col("employee").isNull(), "no_employee")
        .when(F.col("order_date").isNull(), "undated")
        .otherwise("reported")
    )
    return marked.withColumn("fate", fate).drop("_copy", "_latest")


def export_reconciliation(export_rows: DataFrame) -> DataFrame:
    """Rows and value of each export file by fate (see ``row_fates``); a file's rows add up to all its rows."""
    return row_fates(export_rows).groupBy("source_file", "fate").agg(F.count(F.lit(1)).alias("row_count"), sum0("order_value").alias("total_value"))


# DuckDB SQL stating the same results, used in tests: every closed report is computed again from the rows known then.

REPORT_RESTATEMENTS_SQL = _CUR + """,
months AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM clean_lines WHERE order_date IS NOT NULL),
known AS (
    SELECT m, c.*, row_number() OVER (PARTITION BY m, line_id ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS version
    FROM months JOIN clean_lines c ON c.loaded_at < m + INTERVAL 1 MONTH + INTERVAL 5 DAY
),
now AS (SELECT m, c.*, 1 AS version FROM months CROSS JOIN current_lines c),
states AS (SELECT 'published' AS state, * FROM known WHERE version = 1 UNION ALL SELECT 'current', * FROM now),
firsts AS (
    SELECT state, m, employee, shop, min(order_date) AS first_date FROM states
    WHERE employee IS NOT NULL AND shop IS NOT NULL GROUP BY ALL
),
measures AS (
    SELECT b.state, b.employee, strftime(b.m, '%Y-%m') AS year_month, coalesce(sum(order_value), 0) AS sales,
           coalesce(sum(order_value) FILTER (order_date = first_date), 0) AS new_value,
           coalesce(sum(order_value) FILTER (date_trunc('month', first_date) < b.m), 0) AS repeat_value
    FROM states b LEFT JOIN firsts f ON f.state = b.state AND f.m = b.m AND f.employee = b.employee AND f.shop = b.shop
    WHERE b.employee IS NOT NULL AND date_trunc('month', order_date) = b.m GROUP BY ALL
)
SELECT employee, year_month,
       coalesce(p.sales, 0) AS published_sales, coalesce(c.sales, 0) AS current_sales,
       coalesce(p.new_value, 0) AS published_new_value, coalesce(c.new_value, 0) AS current_new_value,
       coalesce(p.repeat_value, 0) AS published_repeat_value, coalesce(c.repeat_value, 0) AS current_repeat_value,
       (coalesce(p.sales, 0), coalesce(p.new_value, 0), coalesce(p.repeat_value, 0))
           <> (coalesce(c.sales, 0), coalesce(c.new_value, 0), coalesce(c.repeat_value, 0)) AS restated
FROM (SELECT * FROM measures WHERE state = 'published') p
FULL JOIN (SELECT * FROM measures WHERE state = 'current') c USING (employee, year_month)
"""

EXPORT_RECONCILIATION_SQL = _CUR + """,
singles AS (SELECT DISTINCT * FROM typed),
fates AS (
    SELECT s.source_file, s.order_value,
           CASE WHEN NOT s.accepted THEN 'quarantined' WHEN c.line_id IS NULL THEN 'superseded'
                WHEN s.employee IS NULL THEN 'no_employee' WHEN s.order_date IS NULL THEN 'undated' ELSE 'reported' END AS fate
    FROM singles s LEFT JOIN current_lines c ON c.source_file = s.source_file AND c.row_no = s.row_no
    UNION ALL
    SELECT a.source_file, s.order_value, 'copy'
    FROM (SELECT source_file, row_no, count(*) - 1 AS n FROM typed GROUP BY ALL HAVING count(*) > 1) a
    JOIN singles s USING (source_file, row_no), generate_series(1, a.n)
)
SELECT source_file, fate, count(*) AS row_count, coalesce(sum(order_value), 0) AS total_value FROM fates GROUP BY ALL
"""
