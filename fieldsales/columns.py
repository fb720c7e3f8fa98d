"""Column names, types and constants shared across the library."""

from __future__ import annotations

import datetime as _dt

# Columns of a raw export row, as landed from the CSV export files.
RAW_COLUMNS = (
    "line_id",
    "source_file",
    "row_no",
    "employee_name",
    "shop_name",
    "order_date",
    "order_value",
    "order_ref",
    "loaded_at",
)

# Columns of a clean (typed) order line.
LINE_COLUMNS = (
    "line_id",
    "source_file",
    "row_no",
    "employee",
    "shop",
    "order_date",
    "order_value",
    "order_ref",
    "loaded_at",
)

# File order: the order in which export rows were produced.  Later rows win.
FILE_ORDER = ("loaded_at", "source_file", "row_no")

AMOUNT_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

# Month label of lines without a valid date, as the dashboards print it.
UNDATED_LABEL = "NaT"

# Text values read as missing in every text column (the default missing-value
# tokens of the CSV reader the reports were first built on).  Exact, case-sensitive.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Valid order dates: the range of a nanosecond timestamp, which the original
# reports used; dates outside it count as unparseable.
MIN_ORDER_DATE = _dt.date(1677, 9, 22)
MAX_ORDER_DATE = _dt.date(2262, 4, 11)

# Whole-text patterns (Java regex; \z anchors at the very end of the text).
ORDER_DATE_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]+)?\z"
