"""Cheap one-pass estimates and reproducible samples for very large exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.columns import AMOUNT_TYPE
from fieldsales.functions.dates import month_label
from fieldsales.session import stored

# Theta sketches are exact while a group holds fewer distinct values than the
# nominal entries (2^12 = 4096); above that the relative standard error is
# about 1/sqrt(4096) = 1.6%, so 5% is over three standard errors.
THETA_LG_NOMINAL_ENTRIES = 12

# Items kept on each level of a quantile sketch: ranks are right to about 0.2% (far inside 1%).
QUANTILE_ITEMS = 2000


def approx_monthly_active_shops(lines: DataFrame) -> DataFrame:
    """Estimated distinct shops per employee and dated month, from mergeable theta sketches."""
    src = lines.where(F.col("employee").isNotNull() & F.col("order_date").isNotNull())
    sketches = src.groupBy("employee", month_label("order_date").alias("year_month")).agg(
        F.theta_sketch_agg("shop", THETA_LG_NOMINAL_ENTRIES).alias("_sketch")
    )
    return sketches.select(
        "employee", "year_month", F.round(F.theta_sketch_estimate("_sketch")).cast("bigint").alias("est_shops")
    )


def approx_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile line value per employee, in one pass.

    Sketches of whole cents hold real values, so each estimate is one of the employee's own, however large.
    """
    src = lines.where(F.col("employee").isNotNull() & F.col("order_value").isNotNull())
    cents = (F.col("order_value") * 100).cast("bigint")
    agg = src.groupBy("employee").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(cents, QUANTILE_ITEMS).alias("_q"))
    quantiles = {name: F.kll_sketch_get_quantile_bigint("_q", F.lit(p)) for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))}
    return agg.select("employee", "n", *((q.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE).alias(name) for name, q in quantiles.items()))


def approx_top_shops(lines: DataFrame, support: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Shops carrying at least ``support`` of all lines with a shop.

    The lines are read once, with map-side partial counts, so the shuffle carries at most
    one row per shop and map task.  The counts are stored and also give the total; the cut-off
    sits halfway between ``support - slack`` and ``support``.  Counts are exact, which is inside the allowed error.
    """
    named = lines.where(F.col("shop").isNotNull())
    counts = stored(named.groupBy("shop").agg(F.count(F.lit(1)).alias("est_lines")), "shop-lines")
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(total * (support - slack / 2)))


def audit_sample_lines(lines: DataFrame, k: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``k`` lines per employee, drawn uniformly without replacement.

    Each line gets a pseudo-random key from a hash of the seed and its line id,
    so the draw is the same whatever the partitioning; the ``k`` smallest keys
    per employee are kept (a map-side group limit cuts big employees early).
    """
    key = F.xxhash64(F.lit(seed), F.col("line_id"))
    pick = Window.partitionBy("employee").orderBy(key, F.col("line_id"))
    return (
        lines.where(F.col("employee").isNotNull())
        .withColumn("_pick", F.row_number().over(pick))
        .where(F.col("_pick") <= k)
        .select("line_id", "employee", "shop", "order_date", "order_value", "source_file", "row_no")
    )
