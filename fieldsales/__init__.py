"""fieldsales: Spark-native analytics for field sales order lines.

Sales staff take orders from shops; each order line arrives as a row of a CSV
export.  This library cleans those rows, merges re-sent rows and corrections
into one current version per line, finds each shop's first order with each
employee, and reports new versus repeat business month by month, for every
employee at once, as lazy Spark DataFrames.
"""

from fieldsales.profiles import DASHBOARD, REPORT, Profile

__all__ = ["DASHBOARD", "REPORT", "Profile"]
