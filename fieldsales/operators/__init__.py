"""DataFrame-in, DataFrame-out operators over clean or current order lines."""
