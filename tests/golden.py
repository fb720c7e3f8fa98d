"""Hand-made export rows exercising every classification rule, and their expected reports.

All names and figures are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMA = (
    "line_id bigint, source_file string, row_no int, employee_name string, shop_name string, "
    "order_date string, order_value string, order_ref string, loaded_at timestamp_ntz"
)

# (row, employee, shop, date text, value text); file order is row order.
EDGE_ROWS = [
    (1, "Asha", "Alpha", "05-01-2024", "100.00"),  # new: every first-day line counts
    (2, "Asha", "Alpha", "05-01-2024", "50.00"),
    (3, "Asha", "Alpha", "20-01-2024", "30.00"),  # neither: later day in the first month
    (4, "Asha", "Alpha", "10-02-2024", "200.00"),  # repeat
    (5, "Asha", "Alpha", "10-02-2024", "70.00"),  # repeat, dropped by first-per-day
    (6, "Asha", "Alpha", "25-02-2024", "10.00"),
    (7, "Asha", "Beta", "15-04-2024", ""),  # repeat, missing value kept first in its day
    (8, "Asha", "Beta", "15-04-2024", "60.00"),
    (9, "Asha", "Beta", "3-2-2024", "40.00"),  # new: unpadded date, earliest but not first in file
    (10, "Asha", "", "11-02-2024", "25.00"),  # no shop: sales only
    (11, "Asha", "Alpha", "31-02-2024", "500.00"),  # impossible date
    (12, "Asha", "Gamma", "2024-03-01", "5.00"),  # wrong date format
    (13, "Ben", "Alpha", "31-12-2024", "80.00"),  # same shop, new again for another employee
    (14, "Ben", "Alpha", "01-01-2025", "-20.00"),  # repeat next day in a new month; negative
    (15, "Ben", "alpha", "01-01-2025", "1234.50"),  # case makes a different shop
    (16, "Ben", "NA", "02-03-2025", ""),  # missing shop and value: an all-zero month
    (17, "", "Alpha", "01-01-2023", "999.00"),  # no employee
    (18, "Cy", "Delta", "bad", "7.00"),  # only undated lines
]


def edge_export(spark: SparkSession) -> DataFrame:
    base = dt.datetime(2025, 6, 1, 8, 0, 0)
    rows = [
        (r, "orders_20250601_000.csv", r, e, s, d, v, f"SO-{r:04d}", base + dt.timedelta(minutes=r))
        for r, e, s, d, v in EDGE_ROWS
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def D(x: str) -> Decimal:
    return Decimal(x)


REPORT_ROWS = {
    ("Asha", "2024-01"): (1, D("180.00"), 0, 1, D("0.00"), D("150.00")),
    ("Asha", "2024-02"): (2, D("345.00"), 1, 1, D("280.00"), D("40.00")),
    ("Asha", "2024-04"): (1, D("60.00"), 1, 0, D("60.00"), D("0.00")),
    ("Ben", "2024-12"): (1, D("80.00"), 0, 1, D("0.00"), D("80.00")),
    ("Ben", "2025-01"): (2, D("1214.50"), 1, 1, D("-20.00"), D("1234.50")),
    ("Ben", "2025-03"): (0, D("0.00"), 0, 0, D("0.00"), D("0.00")),
}

DASHBOARD_ROWS = {
    **REPORT_ROWS,
    ("Asha", "2024-02"): (2, D("345.00"), 1, 1, D("210.00"), D("40.00")),
    ("Asha", "2024-04"): (1, D("60.00"), 1, 0, D("0.00"), D("0.00")),
    ("Asha", "NaT"): (2, D("505.00"), 0, 0, D("0.00"), D("0.00")),
    ("Cy", "NaT"): (1, D("7.00"), 0, 0, D("0.00"), D("0.00")),
}

# employee: (total_sales, avg, total_repeat, avg_repeat, total_new, avg_new)
REPORT_KPIS = {
    "Asha": (D("585.00"), 195.0, D("340.00"), 340 / 3, D("190.00"), 190 / 3),
    "Ben": (D("1294.50"), 431.5, D("-20.00"), -20 / 3, D("1314.50"), 1314.5 / 3),
    "Cy": (D("0.00"), None, D("0.00"), None, D("0.00"), None),
}

DASHBOARD_KPIS = {
    "Asha": (D("1090.00"), 272.5, D("210.00"), 52.5, D("190.00"), 47.5),
    "Ben": REPORT_KPIS["Ben"],
    "Cy": (D("7.00"), 7.0, D("0.00"), 0.0, D("0.00"), 0.0),
}

NEW_BREAKDOWN = {
    ("Asha", "2024-01", "Alpha"): D("150.00"),
    ("Asha", "2024-02", "Beta"): D("40.00"),
    ("Ben", "2024-12", "Alpha"): D("80.00"),
    ("Ben", "2025-01", "alpha"): D("1234.50"),
}

REPEAT_BREAKDOWN = {
    ("Asha", "2024-02", "Alpha"): D("280.00"),
    ("Asha", "2024-04", "Beta"): D("60.00"),
    ("Ben", "2025-01", "Alpha"): D("-20.00"),
}

REPEAT_BREAKDOWN_DASHBOARD = {
    **REPEAT_BREAKDOWN,
    ("Asha", "2024-02", "Alpha"): D("210.00"),
    ("Asha", "2024-04", "Beta"): D("0.00"),
}
