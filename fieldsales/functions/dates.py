"""Order dates and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsales.columns import MAX_ORDER_DATE, MIN_ORDER_DATE, ORDER_DATE_PATTERN, UNDATED_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_date(text: Column | str) -> Column:
    """Parse typed day-month-year text ('05-01-2024', '5-1-2024') into a date.

    The whole text must be a one- or two-digit day and month and a four-digit
    year separated by '-', naming a real date from 1677-09-22 to 2262-04-11.
    Anything else (other formats, impossible dates, missing-value tokens,
    trailing time) gives null.  A column that is already a date passes through
    with the same range check.
    """
    text = _col(text)
    parsed = F.try_to_date(text.cast("string"), "d-M-yyyy")
    # The pattern fixes a four-digit year, so the range is a text comparison
    # except in the two edge years, where the parsed date is compared.
    year = F.substring_index(text, "-", -1)
    inner_years = (year > F.lit(f"{MIN_ORDER_DATE.year}")) & (year < F.lit(f"{MAX_ORDER_DATE.year}"))
    edge_in_range = year.isin(f"{MIN_ORDER_DATE.year}", f"{MAX_ORDER_DATE.year}") & parsed.between(
        F.lit(MIN_ORDER_DATE), F.lit(MAX_ORDER_DATE)
    )
    typed = F.typeof(text).isin("date", "timestamp", "timestamp_ntz")
    date = text.try_cast("date")
    return F.when(typed & date.between(F.lit(MIN_ORDER_DATE), F.lit(MAX_ORDER_DATE)), date).when(
        ~typed & text.cast("string").rlike(ORDER_DATE_PATTERN) & (inner_years | edge_in_range), parsed
    )


def order_month(d: Column | str) -> Column:
    """First day of the date's calendar month; null for a null date."""
    return F.trunc(_col(d), "month")


def month_text(d: Column | str) -> Column:
    """The month as 'yyyy-MM'; null for a null date."""
    return F.date_format(_col(d), "yyyy-MM")


def month_label(d: Column | str) -> Column:
    """The month as 'yyyy-MM', or 'NaT' for an undated line, as the reports group."""
    return F.coalesce(month_text(d), F.lit(UNDATED_LABEL))
