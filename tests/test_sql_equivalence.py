"""Each job against DuckDB SQL over the same Parquet tables.

The SQL states each result independently of the Spark plan (aggregates joined
on keys, per-row windows), on the sample tables and on the odd-rows tables
with nulls, repeats and repeated keys.
"""

import pytest

from fieldsales import jobs
from fieldsales.operators import classify, current, monthly

from tests.support import assert_same_rows

CASES = {
    "load_order_lines": (jobs.load_order_lines, current.LOAD_ORDER_LINES_SQL),
    "current_order_lines": (jobs.current_order_lines, current.CURRENT_ORDER_LINES_SQL),
    "order_month_labels": (jobs.order_month_labels, current.ORDER_MONTH_LABELS_SQL),
    "parse_order_dates": (jobs.parse_order_dates, current.PARSE_ORDER_DATES_SQL),
    "first_order_dates": (jobs.first_order_dates, classify.FIRST_ORDER_DATES_SQL),
    "lines_with_first_order": (jobs.lines_with_first_order, classify.LINES_WITH_FIRST_ORDER_SQL),
    "new_order_lines": (jobs.new_order_lines, classify.NEW_ORDER_LINES_SQL),
    "repeat_order_lines": (jobs.repeat_order_lines, classify.REPEAT_ORDER_LINES_SQL),
    "first_line_per_shop_day": (jobs.first_line_per_shop_day, classify.FIRST_LINE_PER_SHOP_DAY_SQL),
    "unique_repeat_order_lines": (jobs.unique_repeat_order_lines, classify.UNIQUE_REPEAT_ORDER_LINES_SQL),
    "monthly_report": (jobs.monthly_report, monthly.MONTHLY_REPORT_SQL),
    "monthly_report_dashboard": (jobs.monthly_report_dashboard, monthly.MONTHLY_REPORT_DASHBOARD_SQL),
    "monthly_active_shops": (jobs.monthly_active_shops, monthly.MONTHLY_ACTIVE_SHOPS_SQL),
    "monthly_active_shops_dashboard": (
        jobs.monthly_active_shops_dashboard,
        monthly.MONTHLY_ACTIVE_SHOPS_DASHBOARD_SQL,
    ),
    "monthly_sales": (jobs.monthly_sales, monthly.MONTHLY_SALES_SQL),
    "monthly_sales_dashboard": (jobs.monthly_sales_dashboard, monthly.MONTHLY_SALES_DASHBOARD_SQL),
    "monthly_new_shops": (jobs.monthly_new_shops, monthly.MONTHLY_NEW_SHOPS_SQL),
    "monthly_repeat_shops": (jobs.monthly_repeat_shops, monthly.MONTHLY_REPEAT_SHOPS_SQL),
    "monthly_new_value": (jobs.monthly_new_value, monthly.MONTHLY_NEW_VALUE_SQL),
    "monthly_repeat_value": (jobs.monthly_repeat_value, monthly.MONTHLY_REPEAT_VALUE_SQL),
    "monthly_repeat_value_dashboard": (
        jobs.monthly_repeat_value_dashboard,
        monthly.MONTHLY_REPEAT_VALUE_DASHBOARD_SQL,
    ),
    "new_shop_breakdown": (jobs.new_shop_breakdown, monthly.NEW_SHOP_BREAKDOWN_SQL),
    "repeat_shop_breakdown": (jobs.repeat_shop_breakdown, monthly.REPEAT_SHOP_BREAKDOWN_SQL),
    "repeat_shop_breakdown_dashboard": (
        jobs.repeat_shop_breakdown_dashboard,
        monthly.REPEAT_SHOP_BREAKDOWN_DASHBOARD_SQL,
    ),
    "kpi_totals": (jobs.kpi_totals, monthly.KPI_TOTALS_SQL),
    "kpi_totals_dashboard": (jobs.kpi_totals_dashboard, monthly.KPI_TOTALS_DASHBOARD_SQL),
    "kpi_averages": (jobs.kpi_averages, monthly.KPI_AVERAGES_SQL),
    "kpi_averages_dashboard": (jobs.kpi_averages_dashboard, monthly.KPI_AVERAGES_DASHBOARD_SQL),
    "format_kpi_amounts": (jobs.format_kpi_amounts, monthly.FORMAT_KPI_AMOUNTS_SQL),
    "sales_series": (jobs.sales_series, monthly.SALES_SERIES_SQL),
    "new_vs_repeat_series": (jobs.new_vs_repeat_series, monthly.NEW_VS_REPEAT_SERIES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sample(spark, small_tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_tables, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)
