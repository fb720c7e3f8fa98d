"""Jobs: each reads the tables in a folder and returns its result DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
``order_lines`` export table and, where needed, the ``shops``, ``employees``
and ``sales_targets`` master tables, each as ``<name>.parquet``.  Most
results are lazy DataFrames; jobs that write tables, iterate or train models run
Spark jobs when called.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.operators import (
    approx,
    classify,
    current,
    distribution,
    graph,
    history,
    models,
    monthly,
    quality,
    relationships,
    roster,
    series,
    territory,
)
from fieldsales.columns import FILE_ORDER
from fieldsales.functions.amounts import sum0
from fieldsales.plans import publish as publish_plan
from fieldsales.plans import refresh as refresh_plan
from fieldsales.plans import report as report_plan
from fieldsales.plans import storage
from fieldsales.profiles import DASHBOARD, REPORT, Profile
from fieldsales.session import scratch_path, stored, work_dir
from fieldsales.sources import master
from fieldsales.sources.export import read_table
from fieldsales.sources.load import load_order_lines as _load
from fieldsales.sources.load import parse_order_dates as _parse_dates
from fieldsales.sources.load import write_loaded_lines
from fieldsales.streaming import export_stream


def export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, merged current lines: the input of every report."""
    return current.current_lines_from_export(export_rows(spark, tables_dir))


#: What most jobs need of a line.
SOLD = ("line_id", "employee", "shop", "order_date", "order_value")


def _stored_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Current lines for jobs that need them twice: cleaned and merged once, then read from the shared folder."""
    return stored(current_lines(spark, tables_dir).select(*(columns or SOLD)), "current-lines")


def _say(text: str) -> None:
    """A job's findings beside its table, for whoever runs it."""
    print(text, file=sys.stderr)


# Loading and merging


def load_order_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean lines and the quarantined rows as tables in a new folder; return the clean lines."""
    loaded = _load(export_rows(spark, tables_dir))
    target = out_dir or scratch_path(spark, "loaded_lines")
    write_loaded_lines(loaded, f"{target}/lines", f"{target}/quarantine")
    return spark.read.schema(loaded.lines.schema).parquet(f"{target}/lines")


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_dates(export_rows(spark, tables_dir))


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_lines(spark, tables_dir)


def order_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current.order_month_labels(current_lines(spark, tables_dir))


# First orders and line classes


def first_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.first_order_dates(current_lines(spark, tables_dir))


def lines_with_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.lines_with_first_order(_stored_lines(spark, tables_dir))


def new_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.new_order_lines(_stored_lines(spark, tables_dir))


def repeat_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.repeat_order_lines(_stored_lines(spark, tables_dir))


def first_line_per_shop_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.first_line_per_shop_day(current_lines(spark, tables_dir))


def unique_repeat_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.unique_repeat_order_lines(_stored_lines(spark, tables_dir, *SOLD, *FILE_ORDER))


# Monthly measures


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_report(current_lines(spark, tables_dir), REPORT)


def monthly_report_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_report(current_lines(spark, tables_dir), DASHBOARD)


def monthly_active_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_active_shops(current_lines(spark, tables_dir), REPORT)


def monthly_active_shops_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_active_shops(current_lines(spark, tables_dir), DASHBOARD)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_sales(current_lines(spark, tables_dir), REPORT)


def monthly_sales_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_sales(current_lines(spark, tables_dir), DASHBOARD)


def monthly_new_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_new_shops(current_lines(spark, tables_dir))


def monthly_repeat_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_repeat_shops(current_lines(spark, tables_dir))


def monthly_new_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_new_value(current_lines(spark, tables_dir))


def monthly_repeat_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_repeat_value(current_lines(spark, tables_dir), REPORT)


def monthly_repeat_value_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_repeat_value(current_lines(spark, tables_dir), DASHBOARD)


def new_shop_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.new_shop_breakdown(current_lines(spark, tables_dir))


def repeat_shop_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.repeat_shop_breakdown(current_lines(spark, tables_dir), REPORT)


def repeat_shop_breakdown_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.repeat_shop_breakdown(current_lines(spark, tables_dir), DASHBOARD)


def kpi_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.kpi_totals(current_lines(spark, tables_dir), REPORT)


def kpi_totals_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.kpi_totals(current_lines(spark, tables_dir), DASHBOARD)


def kpi_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.kpi_averages(current_lines(spark, tables_dir), REPORT)


def kpi_averages_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.kpi_averages(current_lines(spark, tables_dir), DASHBOARD)


def format_kpi_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.format_kpi_amounts(monthly.kpis(current_lines(spark, tables_dir), REPORT))


def sales_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.sales_series(monthly.monthly_report(current_lines(spark, tables_dir), DASHBOARD))


def new_vs_repeat_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.new_vs_repeat_series(monthly.monthly_report(current_lines(spark, tables_dir), DASHBOARD))


# Month series


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly.monthly_report(current_lines(spark, tables_dir), REPORT)


def dense_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.dense_monthly_report(_monthly(spark, tables_dir))


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.month_over_month_growth(series.dense_monthly_report(_monthly(spark, tables_dir)))


def rolling_three_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rolling_three_month_sales(series.dense_monthly_report(_monthly(spark, tables_dir)))


def year_over_year_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.year_over_year_sales(_monthly(spark, tables_dir))


def new_business_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.new_business_share(_monthly(spark, tables_dir))


def employee_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.employee_leaderboard(_monthly(spark, tables_dir))


# Relationships


def shop_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.shop_lifetime_summary(current_lines(spark, tables_dir))


def days_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.days_to_second_order(current_lines(spark, tables_dir))


def shop_buying_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.shop_buying_episodes(current_lines(spark, tables_dir))


def reactivated_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.reactivated_shops(current_lines(spark, tables_dir))


def lapsed_shops(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Pairs idle for over 90 days before ``as_of`` (default: the latest date that is no typing error)."""
    lines = _stored_lines(spark, tables_dir, *SOLD, "loaded_at")
    if as_of is None:
        as_of = relationships.last_sure_order_date(lines)
    return relationships.lapsed_shops(lines, as_of)


def next_order_due(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """When each pair is due to order again, seen from ``as_of`` (default: the latest date that is no typing error)."""
    lines = _stored_lines(spark, tables_dir, *SOLD, "loaded_at")
    return relationships.next_order_due(lines, as_of or relationships.last_sure_order_date(lines))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.cohort_retention(current_lines(spark, tables_dir))


def shared_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.shared_shops(current_lines(spark, tables_dir))


def company_new_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.company_new_shops(current_lines(spark, tables_dir))


def top_shops_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships.top_shops_per_employee(current_lines(spark, tables_dir))


# Distributions


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_percentiles(current_lines(spark, tables_dir))


def order_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.order_value_outliers(_stored_lines(spark, tables_dir))


def basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.basket_stats(current_lines(spark, tables_dir))


def yearly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.yearly_rollup(current_lines(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distribution.late_arrivals(current_lines(spark, tables_dir))


# Roster, targets and master data


def employee_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.employee_roster(current_lines(spark, tables_dir))


def roster_has_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.roster_has_orders(master.read_employees(spark, tables_dir), current_lines(spark, tables_dir))


def unknown_employee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.unknown_employee_lines(current_lines(spark, tables_dir), master.read_employees(spark, tables_dir))


def territory_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.territory_monthly_report(_monthly(spark, tables_dir), master.read_employees(spark, tables_dir))


def current_sales_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.current_sales_targets(master.read_sales_targets(spark, tables_dir))


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    targets = roster.current_sales_targets(master.read_sales_targets(spark, tables_dir))
    return roster.target_attainment(targets, master.read_employees(spark, tables_dir), _monthly(spark, tables_dir))


def unordered_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster.unordered_shops(master.read_shops(spark, tables_dir), current_lines(spark, tables_dir))


def new_shops_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = monthly.new_shop_breakdown(current_lines(spark, tables_dir))
    return roster.new_shops_by_channel(new, master.read_shops(spark, tables_dir))


def manager_rollup_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    sales = monthly.kpi_totals(current_lines(spark, tables_dir), REPORT)
    return roster.manager_rollup_sales(master.read_employees(spark, tables_dir), sales)


def reassign_orphaned_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return territory.reassign_orphaned_shops(master.read_shops(spark, tables_dir), master.read_employees(spark, tables_dir))


# Quality


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_summary(export_rows(spark, tables_dir))


def duplicate_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_audit(export_rows(spark, tables_dir))


def name_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_variant_groups(current_lines(spark, tables_dir))


def report_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _stored_lines(spark, tables_dir, *SOLD, *FILE_ORDER)
    months, dashboard = monthly.shop_months_and_report(lines, REPORT, DASHBOARD)
    return quality.report_consistency_check(
        stored(monthly.monthly_report(lines, REPORT, months), "monthly-report"),
        dashboard,
        classify.first_order_dates(lines),
        monthly.new_shop_breakdown(lines, REPORT, months),
        monthly.repeat_shop_breakdown(lines, REPORT, months),
    )


def report_restatements(spark: SparkSession, tables_dir: str, close_day: int = 5) -> DataFrame:
    return history.report_restatements(export_rows(spark, tables_dir), close_day)


def export_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every export row went; tells the reported value, and any difference from the monthly report's total."""
    found = stored(history.export_reconciliation(export_rows(spark, tables_dir)), "export-reconciliation")
    accounted = found.where(F.col("fate") == "reported").agg(sum0("total_value")).first()[0]
    total = _monthly(spark, tables_dir).agg(sum0("total_sales")).first()[0]
    _say(f"export rows account for {accounted} of the monthly report's {total}" + (f": {total - accounted} apart" if total != accounted else ""))
    return found


# Estimates and samples


def approx_monthly_active_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_shops(current_lines(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(current_lines(spark, tables_dir))


def approx_top_shops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_shops(current_lines(spark, tables_dir))


def audit_sample_lines(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    return approx.audit_sample_lines(current_lines(spark, tables_dir), k=k, seed=seed)


# Graph


def employee_shop_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    work_dir(spark)
    return graph.employee_shop_components(current_lines(spark, tables_dir))


# One-employee report and dashboard


def _employee(lines: DataFrame, employee: str | None) -> str | None:
    return employee if employee is not None else report_plan.first_listed_employee(lines)


def employee_order_lines(spark: SparkSession, tables_dir: str, employee: str | None = None) -> DataFrame:
    """One employee's current lines (default: the first name the export lists)."""
    lines = current_lines(spark, tables_dir)
    return current.employee_order_lines(lines, _employee(lines, employee))


def _written_report(
    spark: SparkSession, tables_dir: str, employee: str | None, profile: Profile, out_dir: str | None
) -> dict[str, str]:
    lines = current_lines(spark, tables_dir)
    name = _employee(lines, employee)
    own = stored(current.employee_order_lines(lines, name), "employee-lines")
    return publish_plan.write_report(report_plan.employee_report(own, name, profile), out_dir or scratch_path(spark, "employee-report"))


def employee_sales_report(
    spark: SparkSession, tables_dir: str, employee: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write every table of one employee's plain report (default: the first listed) to a new folder; return the monthly one."""
    return spark.read.parquet(_written_report(spark, tables_dir, employee, REPORT, out_dir)["monthly_report"])


def employee_dashboard_series(spark: SparkSession, tables_dir: str, employee: str | None = None) -> DataFrame:
    """One employee's chart rows: monthly sales, repeat value and new value (default: the first listed)."""
    lines = current_lines(spark, tables_dir)
    report = report_plan.employee_report(lines, _employee(lines, employee), DASHBOARD)
    return report_plan.dashboard_series(report.monthly)


def employee_sales_dashboard(
    spark: SparkSession, tables_dir: str, employee: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write every table of one employee's dashboard (default: the first listed) to a new folder; return the KPI row."""
    return spark.read.parquet(_written_report(spark, tables_dir, employee, DASHBOARD, out_dir)["kpis"])


# Incremental loads, streams and publishing


def _export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = f"{tables_dir.rstrip('/')}/order_lines.parquet"
    if storage.is_folder(spark, table):
        return export_stream.read_export_stream(spark, table)
    return export_stream.read_export_stream(spark, tables_dir, file_glob="order_lines.parquet")


def incremental_order_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the export into the clean-lines table and return that table.

    With the ``store_dir`` of an earlier call, only files that landed since are loaded.
    """
    stream, base = _export_stream(spark, tables_dir), store_dir or scratch_path(spark, "incremental_order_load")
    export_stream.start_incremental_load(stream, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return export_stream.read_loaded_lines(spark, f"{base}/out")


def _maintained(spark: SparkSession, tables_dir: str, table: refresh_plan.DerivedTable, store_dir: str | None) -> DataFrame:
    """The derived table after all landed files; with an earlier call's ``store_dir``, only new files are read."""
    stream, base = _export_stream(spark, tables_dir), store_dir or scratch_path(spark, f"streaming_{table.name}")
    export_stream.start_maintained_tables(
        stream, f"{base}/store", f"{base}/checkpoint", [table]
    ).awaitTermination()
    return refresh_plan.read_current(spark, f"{base}/store", table)


def streaming_monthly_report(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return _maintained(spark, tables_dir, refresh_plan.MONTHLY_REPORT, store_dir)


def streaming_daily_sales(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return _maintained(spark, tables_dir, refresh_plan.DAILY_SALES, store_dir)


def streaming_first_orders(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    return _maintained(spark, tables_dir, refresh_plan.FIRST_ORDERS, store_dir)


def refresh_monthly_report(spark: SparkSession, tables_dir: str, batches: int = 4, store_dir: str | None = None) -> DataFrame:
    """Bring a stored report up to date with the export; return it.

    With the ``store_dir`` of an earlier call, only rows that landed since are applied, after whatever that call left
    undone.  They are applied in ``batches`` consecutive ranges of landing days, as they would arrive.
    """
    rows, store = export_rows(spark, tables_dir), store_dir or scratch_path(spark, "refresh_monthly_report")
    lines_dir = f"{store}/{refresh_plan.LINES}"
    last = storage.last_batch(spark, lines_dir)
    if last is not None:
        refresh_plan.apply_batch(spark, store, rows.limit(0), last)
        landed = storage.read_batches(spark, lines_dir).agg(F.max("loaded_at")).first()[0]
        # Rows of the same moment may have come later; applying a row again changes nothing.
        rows = rows.where(F.col("loaded_at") >= F.lit(landed).cast("timestamp_ntz")) if landed else rows
    day = F.to_date("loaded_at")
    bounds = rows.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds["lo"] is None:
        return monthly.monthly_report(current_lines(spark, tables_dir), REPORT) if last is None else refresh_plan.read_current(spark, store, refresh_plan.MONTHLY_REPORT)
    span, first = (bounds["hi"] - bounds["lo"]).days + 1, 0 if last is None else last + 1
    for i in range(batches):
        lo, hi = (bounds["lo"] + dt.timedelta(days=span * k // batches) for k in (i, i + 1))
        if lo < hi:
            refresh_plan.apply_batch(spark, store, rows.where((day >= F.lit(lo)) & (day < F.lit(hi))), first + i)
    return refresh_plan.read_current(spark, store, refresh_plan.MONTHLY_REPORT)


def publish_sales_reports(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, profile: str = "report"
) -> DataFrame:
    """Write every report table for all employees; return the published KPI table."""
    target = out_dir or scratch_path(spark, "published_reports")
    publish_plan.publish_sales_reports(current_lines(spark, tables_dir), target, profile)
    return spark.read.parquet(f"{storage.current_release(spark, target)}/kpis")


def shop_master_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each shop name on order lines matches the shop master, and the lines behind it."""
    return quality.shop_master_matches(current_lines(spark, tables_dir), master.read_shops(spark, tables_dir))


# Predictive views


def repeat_purchase_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat-order scores of newly won pairs; tells the area under the ROC curve on held-out pairs."""
    model = models.repeat_purchase_model(current_lines(spark, tables_dir))
    _say(f"repeat purchase model: area under the ROC curve on held-out pairs {model.test_auc}")
    return model.scores


def shop_churn_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn scores of pairs active in the latest months; tells the area under the ROC curve on held-out months."""
    model = models.shop_churn_model(current_lines(spark, tables_dir), master.read_shops(spark, tables_dir))
    _say(f"shop churn model: area under the ROC curve on held-out months {model.test_auc}")
    return model.scores


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales forecast on three held-out months; tells its total error and that of repeating the last month."""
    tested = stored(models.forecast_backtest(_stored_lines(spark, tables_dir, *SOLD, "loaded_at")), "forecast-backtest")
    forecast, naive = models.total_errors(tested)
    _say(f"sales forecast: total error {forecast:.2f}, of repeating the last month {naive:.2f}")
    return tested


def monthly_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.monthly_sales_forecast(_stored_lines(spark, tables_dir, *SOLD, "loaded_at"))
