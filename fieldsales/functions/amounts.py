"""Money: parsing typed amounts, null-safe sums and KPI text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsales.columns import AMOUNT_PATTERN, AMOUNT_TYPE, SUM_TYPE
from fieldsales.functions.text import clean_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_is_acceptable(text: Column | str) -> Column:
    """True when the amount is missing or a plain number ('-', digits, '.', digits).

    Thousands separators, currency words and letters make an amount
    unacceptable, and so does rounding up to more digits than an amount may
    have; such rows are quarantined rather than guessed at.
    """
    cleaned = clean_text(_col(text))
    return cleaned.isNull() | (cleaned.rlike(AMOUNT_PATTERN) & cleaned.try_cast(AMOUNT_TYPE).isNotNull())


def parse_amount(text: Column | str) -> Column:
    """The amount rounded half away from zero to cents; null when missing or unacceptable."""
    cleaned = clean_text(_col(text))
    return F.when(cleaned.rlike(AMOUNT_PATTERN), cleaned.try_cast(AMOUNT_TYPE))


def sum0(c: Column | str) -> Column:
    """Sum that skips nulls and gives 0 (not null) for no values, as money sums must."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(SUM_TYPE)


def format_amount(c: Column | str, grouping: bool = False) -> Column:
    """A figure as two-decimal text from its double value, halves to even.

    ``grouping`` adds ',' between groups of three integer digits, as the
    dashboards print KPIs; without it the text is plain, as in the report.
    Negative figures that round to zero keep their sign ('-0.00').
    """
    text = F.format_number(_col(c).cast("double"), 2)
    return text if grouping else F.regexp_replace(text, ",", "")
