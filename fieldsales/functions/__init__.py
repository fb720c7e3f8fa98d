"""Column-level functions built on Spark's own expressions."""

from fieldsales.functions.amounts import amount_is_acceptable, format_amount, parse_amount, sum0
from fieldsales.functions.dates import month_label, order_month, parse_order_date
from fieldsales.functions.text import clean_text, is_missing_text, name_key

__all__ = [
    "amount_is_acceptable",
    "clean_text",
    "format_amount",
    "is_missing_text",
    "month_label",
    "name_key",
    "order_month",
    "parse_amount",
    "parse_order_date",
    "sum0",
]
