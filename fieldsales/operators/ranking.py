"""Running counts and nearest-rank percentiles without a per-group sort in one task.

A window partitioned by a group key sorts each whole group in one task, which
fails the purpose when one employee carries a third of all lines.  Here rows
are range-partitioned on (group, order), so a hot group is spread over many
tasks; each task numbers its slice, and slices are offset by the totals of
earlier slices of the same group, taken from a table with one row per
(partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.session import work_dir


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_cum`` (inclusive running weight within the group, in order) and ``_total``.

    ``order_cols`` must make rows unique within a group.  ``weight`` defaults
    to 1 per row, giving 1-based row positions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    work_dir(spark)
    # Range boundaries come from a sample whose rows arrive in no fixed order,
    # so the partition ids are materialised once and both uses below read them.
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *keys)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranged = ranged.withColumn("_local", F.sum("_w").over(local))
    slices = ranged.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_slice"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    slices = slices.select(
        "_part",
        *group_cols,
        F.coalesce(F.sum("_slice").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.sum("_slice").over(earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "_total"
        ),
    )
    joined = ranged.join(slices, ["_part", *group_cols]) if group_cols else ranged.join(slices, ["_part"])
    return joined.withColumn("_cum", F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset", "_w")


def nearest_rank_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank percentiles per group: one row per group, one column per name, with ``n`` and both extremes.

    The p-th percentile is the smallest value v with at least ceil(p * n)
    values <= v; repeated values each count.  Values are first counted per
    (group, value) with map-side partial aggregation, so only distinct values
    are ranked.
    """
    counted = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counted, group_cols, [value_col], F.col("_c"))
    picks = []
    for name, p in probs.items():
        target = F.ceil(F.col("_total") * F.lit(Decimal(str(p))))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        picks.append(F.min(F.when(hit, F.col(value_col))).alias(name))
    extremes = [F.min(value_col).alias("min_value"), F.max(value_col).alias("max_value")]
    return ranked.groupBy(*group_cols).agg(F.max("_total").alias("n"), *extremes, *picks)
