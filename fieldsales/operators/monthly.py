"""Monthly new-versus-repeat measures and the monthly report.

Everything here derives from one *shop-month* aggregate: lines are summed per
employee, shop and day (after one shuffle by pair), each pair's first order
date is a window over those day rows (bounded by the calendar, so no hot key),
and the days are folded into employee-shop-month rows carrying new and repeat
flags and values.  Monthly rows are then a second aggregation over it; no
distinct aggregate, join or Expand is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.columns import SUM_TYPE, UNDATED_LABEL
from fieldsales.functions.amounts import sum0
from fieldsales.functions.dates import month_label
from fieldsales.operators.classify import FIRST_DATES_CTE as _FIRST
from fieldsales.operators.classify import classified_shop_days, shop_days
from fieldsales.operators.current import CURRENT_LINES_SQL as _CUR
from fieldsales.profiles import Profile, resolve
from fieldsales.session import stored

MONTH_KEY = ("employee", "year_month")

REPORT_COLUMNS = (
    "employee",
    "year_month",
    "total_shops",
    "total_sales",
    "repeated_shops",
    "new_shops",
    "repeated_order_value",
    "new_order_value",
)


def shop_months(
    lines: DataFrame,
    profile: Profile | str | None = None,
    keep_undated: bool | None = None,
    shop_month_table: DataFrame | None = None,
) -> DataFrame:
    """One row per employee, shop (null included) and month label.

    Columns: ``sales`` (all lines), ``is_new`` / ``is_repeat`` flags,
    ``new_value`` and ``repeat_value`` (null when no such line).  Repeat value
    follows the profile: every line, or the first line per shop and day.
    Undated lines form the 'NaT' month when ``keep_undated`` (default: the
    profile's choice); they never change first dates.

    ``shop_month_table`` is a stored result for the same lines and profile with
    undated lines kept; the rows are then taken from it, not computed again.
    """
    p = resolve(profile)
    if keep_undated is None:
        keep_undated = p.undated == "bucket"
    if shop_month_table is not None:
        return shop_month_table if keep_undated else shop_month_table.where(F.col("year_month") != UNDATED_LABEL)
    first_per_day = p.repeat_lines == "first_per_day"
    days = classified_shop_days(shop_days(lines, with_first_line=first_per_day, dated_only=not keep_undated))
    repeat_day_value = F.col("first_value") if first_per_day else F.col("day_value")
    return days.groupBy("employee", "shop", month_label("order_date").alias("year_month")).agg(
        F.sum("day_value").alias("sales"),
        F.sum("lines").alias("lines"),
        F.bool_or("is_new").alias("is_new"),
        F.bool_or("is_repeat").alias("is_repeat"),
        F.sum(F.when(F.col("is_new"), F.col("day_value"))).alias("new_value"),
        F.sum(F.when(F.col("is_repeat"), repeat_day_value)).alias("repeat_value"),
    )


def _monthly_from_shop_months(sm: DataFrame) -> DataFrame:
    return sm.groupBy(*MONTH_KEY).agg(
        F.count("shop").alias("total_shops"),
        sum0("sales").alias("total_sales"),
        F.count_if(F.col("is_repeat")).cast("bigint").alias("repeated_shops"),
        F.count_if(F.col("is_new")).cast("bigint").alias("new_shops"),
        sum0("repeat_value").alias("repeated_order_value"),
        sum0("new_value").alias("new_order_value"),
    )


def monthly_rows(
    lines: DataFrame,
    profile: Profile | str | None = None,
    keep_undated: bool | None = None,
    shop_month_table: DataFrame | None = None,
) -> DataFrame:
    """Monthly report rows, optionally with the 'NaT' row whatever the profile."""
    return _monthly_from_shop_months(shop_months(lines, profile, keep_undated, shop_month_table)).select(*REPORT_COLUMNS)


def monthly_report(
    lines: DataFrame, profile: Profile | str | None = None, shop_month_table: DataFrame | None = None
) -> DataFrame:
    """The flagship monthly report for every employee.

    One row per employee and month: distinct shops, sales, and the split into
    new-shop and repeat-shop business.  Under the report profile undated lines
    are left out and every repeat line counts; under the dashboard profile
    undated lines form a 'NaT' month and repeat value counts the first line
    per shop and day.
    """
    return monthly_rows(lines, profile, shop_month_table=shop_month_table)


def shop_months_and_report(
    lines: DataFrame, profile: Profile | str | None, compared: Profile | str
) -> tuple[DataFrame, DataFrame]:
    """Shop months of one profile with undated lines, and the monthly report of another without its repeat value.

    They are stored as one table, so one query computes both.  With the plain profile's shop months, lines are then
    dealt out by employee and shop only once; the dashboard's also need the lines' file order, for repeat value.
    """
    months = shop_months(lines, profile, keep_undated=True)
    report = monthly_report(lines, compared).drop("repeated_order_value")
    both = stored(months.unionByName(report, allowMissingColumns=True), "shop-months")
    of_report = F.col("total_shops").isNotNull()
    return both.where(~of_report).select(*months.columns), both.where(of_report).select(*report.columns)


def monthly_active_shops(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Distinct non-null shops per employee and month (exact, names compared exactly)."""
    p = resolve(profile)
    src = lines.where(F.col("employee").isNotNull())
    if p.undated == "drop":
        src = src.where(F.col("order_date").isNotNull())
    return src.groupBy("employee", month_label("order_date").alias("year_month")).agg(
        F.count_distinct("shop").alias("total_shops")
    )


def monthly_sales(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Value of all lines per employee and month, whatever their shop or class."""
    p = resolve(profile)
    src = lines.where(F.col("employee").isNotNull())
    if p.undated == "drop":
        src = src.where(F.col("order_date").isNotNull())
    return src.groupBy("employee", month_label("order_date").alias("year_month")).agg(
        sum0("order_value").alias("total_sales")
    )


def _dated_shop_months(
    lines: DataFrame, profile: Profile | str | None = None, shop_month_table: DataFrame | None = None
) -> DataFrame:
    return shop_months(lines, profile, keep_undated=False, shop_month_table=shop_month_table)


def monthly_new_shops(lines: DataFrame) -> DataFrame:
    """Shops placing their first order with the employee, per month."""
    sm = _dated_shop_months(lines).where(F.col("is_new"))
    return sm.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("new_shops"))


def monthly_repeat_shops(lines: DataFrame) -> DataFrame:
    """Returning shops per month: shops ordering after their first order month."""
    sm = _dated_shop_months(lines).where(F.col("is_repeat"))
    return sm.groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("repeated_shops"))


def monthly_new_value(lines: DataFrame) -> DataFrame:
    """Value of new-business lines per employee and month."""
    sm = _dated_shop_months(lines).where(F.col("is_new"))
    return sm.groupBy(*MONTH_KEY).agg(sum0("new_value").alias("new_order_value"))


def monthly_repeat_value(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Value of repeat-business lines per employee and month, per the profile."""
    sm = _dated_shop_months(lines, profile).where(F.col("is_repeat"))
    return sm.groupBy(*MONTH_KEY).agg(sum0("repeat_value").alias("repeated_order_value"))


def new_shop_breakdown(
    lines: DataFrame, profile: Profile | str | None = None, shop_month_table: DataFrame | None = None
) -> DataFrame:
    """New shops per employee and month with the value of their first-day lines."""
    sm = _dated_shop_months(lines, profile, shop_month_table).where(F.col("is_new"))
    return sm.select(
        "employee", "year_month", "shop", F.coalesce("new_value", F.lit(0)).cast(SUM_TYPE).alias("total_order_value")
    )


def repeat_shop_breakdown(
    lines: DataFrame, profile: Profile | str | None = None, shop_month_table: DataFrame | None = None
) -> DataFrame:
    """Returning shops per employee and month with their repeat value, per the profile."""
    sm = _dated_shop_months(lines, profile, shop_month_table).where(F.col("is_repeat"))
    return sm.select(
        "employee",
        "year_month",
        "shop",
        F.coalesce("repeat_value", F.lit(0)).cast(SUM_TYPE).alias("total_order_value"),
    )


def kpi_table(monthly_all: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Six KPIs per employee from monthly rows that include the 'NaT' row.

    Totals sum the report's months; averages divide by the number of report
    rows (the 'NaT' row counts only when the profile keeps it), in double
    precision, null when there are no rows.  Starting from rows that always
    include 'NaT' keeps employees whose lines are all undated.
    """
    p = resolve(profile)
    counted = F.lit(True) if p.undated == "bucket" else (F.col("year_month") != UNDATED_LABEL)

    def total(c: str) -> F.Column:
        return sum0(F.when(counted, F.col(c)))

    totals = monthly_all.groupBy("employee").agg(
        total("total_sales").alias("total_sales"),
        total("repeated_order_value").alias("total_repeated_order_value"),
        total("new_order_value").alias("total_new_order_value"),
        F.count_if(counted).cast("double").alias("_months"),
    )

    def avg(c: str) -> F.Column:
        return F.try_divide(F.col(c).cast("double"), F.col("_months"))

    return totals.select(
        "employee",
        "total_sales",
        avg("total_sales").alias("avg_monthly_sales"),
        "total_repeated_order_value",
        avg("total_repeated_order_value").alias("avg_repeated_order_value"),
        "total_new_order_value",
        avg("total_new_order_value").alias("avg_new_order_value"),
    )


def kpis(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Six KPIs per employee with any line: totals and monthly averages."""
    return kpi_table(monthly_rows(lines, profile, keep_undated=True), profile)


def kpi_totals(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Total sales, repeat value and new value per employee over the report's months."""
    return kpis(lines, profile).select(
        "employee", "total_sales", "total_repeated_order_value", "total_new_order_value"
    )


def kpi_averages(lines: DataFrame, profile: Profile | str | None = None) -> DataFrame:
    """Average monthly sales, repeat value and new value per employee."""
    return kpis(lines, profile).select(
        "employee", "avg_monthly_sales", "avg_repeated_order_value", "avg_new_order_value"
    )


KPI_NAMES = (
    "total_sales",
    "avg_monthly_sales",
    "total_repeated_order_value",
    "avg_repeated_order_value",
    "total_new_order_value",
    "avg_new_order_value",
)


def format_kpi_amounts(kpi_rows: DataFrame) -> DataFrame:
    """Each employee's six KPIs as text: plain two-decimal and with thousands separators."""
    from fieldsales.functions.amounts import format_amount

    long = kpi_rows.select(
        "employee",
        F.explode(
            F.array(
                *(F.struct(F.lit(k).alias("kpi"), F.col(k).cast("double").alias("figure")) for k in KPI_NAMES)
            )
        ).alias("k"),
    )
    return long.select(
        "employee",
        F.col("k.kpi").alias("kpi"),
        format_amount(F.col("k.figure")).alias("plain"),
        format_amount(F.col("k.figure"), grouping=True).alias("grouped"),
    )


def sales_series(monthly: DataFrame) -> DataFrame:
    """The dataset behind the monthly sales bar chart."""
    return monthly.select("employee", "year_month", "total_sales")


def new_vs_repeat_series(monthly: DataFrame) -> DataFrame:
    """Repeat and new value per month in long form, for a grouped bar chart."""
    return monthly.unpivot(
        ["employee", "year_month"],
        ["repeated_order_value", "new_order_value"],
        "measure",
        "order_value",
    )


# DuckDB SQL stating the same results as separate aggregates joined on the
# month (the way the original reports were computed), used in tests.

_MONTHLY_PARTS_CTE = """,
dated AS (
    SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM current_lines
    WHERE employee IS NOT NULL AND order_date IS NOT NULL
),
undated AS (
    SELECT *, 'NaT' AS year_month FROM current_lines WHERE employee IS NOT NULL AND order_date IS NULL
),
totals AS (
    SELECT employee, year_month, count(DISTINCT shop) AS total_shops,
           coalesce(sum(order_value), 0) AS total_sales
    FROM dated GROUP BY employee, year_month
),
new_part AS (
    SELECT employee, year_month, count(DISTINCT shop) AS new_shops, coalesce(sum(order_value), 0) AS new_value
    FROM classified WHERE line_class = 'new' GROUP BY employee, year_month
),
repeat_part AS (
    SELECT employee, year_month, count(DISTINCT shop) AS repeated_shops,
           coalesce(sum(order_value), 0) AS repeat_value
    FROM classified WHERE line_class = 'repeat' GROUP BY employee, year_month
),
first_of_day AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY employee, shop, order_date ORDER BY loaded_at, source_file, row_no) AS pos
        FROM classified
    ) WHERE pos = 1
),
repeat_first_part AS (
    SELECT employee, year_month, coalesce(sum(order_value), 0) AS repeat_value
    FROM first_of_day WHERE line_class = 'repeat' GROUP BY employee, year_month
),
report AS (
    SELECT t.employee, t.year_month, t.total_shops, t.total_sales,
           coalesce(r.repeated_shops, 0) AS repeated_shops, coalesce(n.new_shops, 0) AS new_shops,
           coalesce(r.repeat_value, 0) AS repeated_order_value, coalesce(n.new_value, 0) AS new_order_value
    FROM totals t
    LEFT JOIN repeat_part r USING (employee, year_month)
    LEFT JOIN new_part n USING (employee, year_month)
),
dashboard AS (
    SELECT t.employee, t.year_month, t.total_shops, t.total_sales,
           coalesce(r.repeated_shops, 0) AS repeated_shops, coalesce(n.new_shops, 0) AS new_shops,
           coalesce(rf.repeat_value, 0) AS repeated_order_value, coalesce(n.new_value, 0) AS new_order_value
    FROM totals t
    LEFT JOIN repeat_part r USING (employee, year_month)
    LEFT JOIN new_part n USING (employee, year_month)
    LEFT JOIN repeat_first_part rf USING (employee, year_month)
    UNION ALL
    SELECT employee, 'NaT', count(DISTINCT shop), coalesce(sum(order_value), 0), 0, 0, 0, 0
    FROM undated GROUP BY employee
),
employees_seen AS (
    SELECT DISTINCT employee FROM current_lines WHERE employee IS NOT NULL
),
kpi_report AS (
    SELECT e.employee,
           coalesce(sum(r.total_sales), 0) AS total_sales,
           sum(r.total_sales)::DOUBLE / nullif(count(r.year_month), 0) AS avg_monthly_sales,
           coalesce(sum(r.repeated_order_value), 0) AS total_repeated_order_value,
           sum(r.repeated_order_value)::DOUBLE / nullif(count(r.year_month), 0) AS avg_repeated_order_value,
           coalesce(sum(r.new_order_value), 0) AS total_new_order_value,
           sum(r.new_order_value)::DOUBLE / nullif(count(r.year_month), 0) AS avg_new_order_value
    FROM employees_seen e LEFT JOIN report r USING (employee) GROUP BY e.employee
),
kpi_dashboard AS (
    SELECT employee,
           sum(total_sales) AS total_sales,
           sum(total_sales)::DOUBLE / count(*) AS avg_monthly_sales,
           sum(repeated_order_value) AS total_repeated_order_value,
           sum(repeated_order_value)::DOUBLE / count(*) AS avg_repeated_order_value,
           sum(new_order_value) AS total_new_order_value,
           sum(new_order_value)::DOUBLE / count(*) AS avg_new_order_value
    FROM dashboard GROUP BY employee
)
"""

_MONTHLY_BASE = _CUR + _FIRST + _MONTHLY_PARTS_CTE

MONTHLY_REPORT_SQL = _MONTHLY_BASE + "SELECT * FROM report"
MONTHLY_REPORT_DASHBOARD_SQL = _MONTHLY_BASE + "SELECT * FROM dashboard"
MONTHLY_ACTIVE_SHOPS_SQL = _MONTHLY_BASE + "SELECT employee, year_month, total_shops FROM report"
MONTHLY_ACTIVE_SHOPS_DASHBOARD_SQL = _MONTHLY_BASE + "SELECT employee, year_month, total_shops FROM dashboard"
MONTHLY_SALES_SQL = _MONTHLY_BASE + "SELECT employee, year_month, total_sales FROM report"
MONTHLY_SALES_DASHBOARD_SQL = _MONTHLY_BASE + "SELECT employee, year_month, total_sales FROM dashboard"
MONTHLY_NEW_SHOPS_SQL = _MONTHLY_BASE + "SELECT employee, year_month, new_shops FROM new_part"
MONTHLY_REPEAT_SHOPS_SQL = _MONTHLY_BASE + "SELECT employee, year_month, repeated_shops FROM repeat_part"
MONTHLY_NEW_VALUE_SQL = _MONTHLY_BASE + "SELECT employee, year_month, new_value AS new_order_value FROM new_part"
MONTHLY_REPEAT_VALUE_SQL = _MONTHLY_BASE + (
    "SELECT employee, year_month, repeat_value AS repeated_order_value FROM repeat_part"
)
MONTHLY_REPEAT_VALUE_DASHBOARD_SQL = _MONTHLY_BASE + (
    "SELECT employee, year_month, repeat_value AS repeated_order_value FROM repeat_first_part"
)
NEW_SHOP_BREAKDOWN_SQL = _MONTHLY_BASE + """
SELECT employee, year_month, shop, coalesce(sum(order_value), 0) AS total_order_value
FROM classified WHERE line_class = 'new' GROUP BY employee, year_month, shop
"""
REPEAT_SHOP_BREAKDOWN_SQL = _MONTHLY_BASE + """
SELECT employee, year_month, shop, coalesce(sum(order_value), 0) AS total_order_value
FROM classified WHERE line_class = 'repeat' GROUP BY employee, year_month, shop
"""
REPEAT_SHOP_BREAKDOWN_DASHBOARD_SQL = _MONTHLY_BASE + """
SELECT employee, year_month, shop, coalesce(sum(order_value), 0) AS total_order_value
FROM first_of_day WHERE line_class = 'repeat' GROUP BY employee, year_month, shop
"""
KPI_TOTALS_SQL = _MONTHLY_BASE + (
    "SELECT employee, total_sales, total_repeated_order_value, total_new_order_value FROM kpi_report"
)
KPI_TOTALS_DASHBOARD_SQL = _MONTHLY_BASE + (
    "SELECT employee, total_sales, total_repeated_order_value, total_new_order_value FROM kpi_dashboard"
)
KPI_AVERAGES_SQL = _MONTHLY_BASE + (
    "SELECT employee, avg_monthly_sales, avg_repeated_order_value, avg_new_order_value FROM kpi_report"
)
KPI_AVERAGES_DASHBOARD_SQL = _MONTHLY_BASE + (
    "SELECT employee, avg_monthly_sales, avg_repeated_order_value, avg_new_order_value FROM kpi_dashboard"
)
SALES_SERIES_SQL = _MONTHLY_BASE + "SELECT employee, year_month, total_sales FROM dashboard"
NEW_VS_REPEAT_SERIES_SQL = _MONTHLY_BASE + """
SELECT employee, year_month, 'repeated_order_value' AS measure, repeated_order_value AS order_value FROM dashboard
UNION ALL
SELECT employee, year_month, 'new_order_value', new_order_value FROM dashboard
"""
FORMAT_KPI_AMOUNTS_SQL = _MONTHLY_BASE + """,
long AS (
    SELECT employee, k.kpi, k.figure FROM kpi_report,
    unnest([
        {'kpi': 'total_sales', 'figure': total_sales::DOUBLE},
        {'kpi': 'avg_monthly_sales', 'figure': avg_monthly_sales},
        {'kpi': 'total_repeated_order_value', 'figure': total_repeated_order_value::DOUBLE},
        {'kpi': 'avg_repeated_order_value', 'figure': avg_repeated_order_value},
        {'kpi': 'total_new_order_value', 'figure': total_new_order_value::DOUBLE},
        {'kpi': 'avg_new_order_value', 'figure': avg_new_order_value}
    ]) AS u(k)
)
SELECT employee, kpi,
       CASE WHEN figure IS NOT NULL THEN format('{:.2f}', figure) END AS plain,
       CASE WHEN figure IS NOT NULL THEN format('{:,.2f}', figure) END AS grouped
FROM long
"""
