"""Current lines: one row per line_id, its latest accepted version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import FILE_ORDER, LINE_COLUMNS, MISSING_TOKENS
from fieldsales.functions.dates import month_label, order_month
from fieldsales.session import by_key


def current_order_lines(clean_lines: DataFrame) -> DataFrame:
    """Merge re-sent rows and corrections: keep each line_id's latest version.

    The latest version is the one last in file order (greatest loaded_at,
    then source_file, then row_no); exact repeats collapse into one row.
    Quarantined rows must already be excluded, so a correction with a bad
    amount never replaces a good earlier version.

    Rows are dealt out by line_id first and sorted only then, so no task sorts
    a whole piece of the export.
    """
    latest_first = Window.partitionBy("line_id").orderBy(*(F.col(c).desc() for c in FILE_ORDER))
    return (
        by_key(clean_lines, "line_id").withColumn("_version", F.row_number().over(latest_first))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def merge_current_lines(current: DataFrame, incoming_clean: DataFrame) -> DataFrame:
    """Apply newly landed clean rows to an existing current-lines table.

    Unseen line_ids are inserted; a line_id's row is replaced when the incoming
    row is later in file order, and kept otherwise.  Because "latest in file
    order" is associative, merging batch by batch equals a rebuild from all rows.
    """
    return current_order_lines(current.unionByName(incoming_clean.select(*current.columns)))


def order_month_labels(current: DataFrame) -> DataFrame:
    """Each line's calendar month (first day) and the label reports group by."""
    return current.select(
        "line_id",
        "order_date",
        order_month("order_date").alias("order_month"),
        month_label("order_date").alias("year_month"),
    )


def employee_order_lines(current: DataFrame, employee: str | None) -> DataFrame:
    """One employee's lines, matching the name exactly (no trimming or case folding).

    A null name matches nothing, as equality with null is never true.
    """
    return current.where(F.col("employee") == F.lit(employee).cast("string"))


def has_orders(current: DataFrame, employee: str | None) -> bool:
    """The 'no data' check: does any line carry exactly this employee name?"""
    return not employee_order_lines(current, employee).isEmpty()


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# DuckDB SQL stating the clean and current lines, shared as the opening CTEs of
# the SQL statements used in tests.
CURRENT_LINES_SQL = f"""
WITH cleaned AS (
    SELECT
        line_id, source_file, row_no,
        CASE WHEN employee_name IN ({_TOKENS_SQL}) THEN NULL ELSE employee_name END AS employee,
        CASE WHEN shop_name IN ({_TOKENS_SQL}) THEN NULL ELSE shop_name END AS shop,
        order_date AS order_date_text,
        CASE WHEN regexp_full_match(order_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
              AND CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE)
                  BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
             THEN CAST(try_strptime(order_date, '%d-%m-%Y') AS DATE) END AS order_date,
        CASE WHEN order_value IN ({_TOKENS_SQL}) THEN NULL ELSE order_value END AS value_text,
        CASE WHEN order_ref IN ({_TOKENS_SQL}) THEN NULL ELSE order_ref END AS order_ref,
        loaded_at
    FROM order_lines
),
typed AS (
    SELECT *,
        value_text IS NULL OR regexp_full_match(value_text, '-?[0-9]{{1,16}}(\\.[0-9]+)?') AS accepted,
        CASE WHEN regexp_full_match(value_text, '-?[0-9]{{1,16}}(\\.[0-9]+)?')
             THEN TRY_CAST(value_text AS DECIMAL(18,2)) END AS order_value
    FROM cleaned
),
clean_lines AS (
    SELECT line_id, source_file, row_no, employee, shop, order_date, order_value, order_ref, loaded_at
    FROM typed WHERE accepted
),
current_lines AS (
    SELECT line_id, source_file, row_no, employee, shop, order_date, order_value, order_ref, loaded_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY line_id ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS version
        FROM clean_lines
    ) WHERE version = 1
)
"""

CURRENT_ORDER_LINES_SQL = CURRENT_LINES_SQL + "SELECT * FROM current_lines"

LOAD_ORDER_LINES_SQL = CURRENT_LINES_SQL + "SELECT * FROM clean_lines"

ORDER_MONTH_LABELS_SQL = CURRENT_LINES_SQL + """
SELECT line_id, order_date, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       coalesce(strftime(order_date, '%Y-%m'), 'NaT') AS year_month
FROM current_lines
"""

PARSE_ORDER_DATES_SQL = CURRENT_LINES_SQL + """
SELECT DISTINCT source_file, row_no, order_date_text, order_date FROM cleaned
"""


def current_lines_from_export(raw: DataFrame) -> DataFrame:
    """Current lines straight from raw export rows, typed after the merge.

    Only the amount check is needed before merging (quarantined rows never
    win); parsing names, dates and amounts happens after the shuffle by
    line_id, so it runs on the surviving versions only and in parallel on
    the shuffle's tasks however few input files there are.  Same result as
    merging the output of the cleaning load.
    """
    from fieldsales.functions.amounts import amount_is_acceptable
    from fieldsales.sources.load import clean_export_rows

    accepted = raw.where(amount_is_acceptable("order_value"))
    latest = current_order_lines(accepted)
    return clean_export_rows(latest).select(*LINE_COLUMNS)
