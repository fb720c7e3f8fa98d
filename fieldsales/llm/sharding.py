"""Shards of near equal size that keep documents with equal texts together.

The copies of a text form a group.  Large groups are placed one by one, largest first, each
on the shard with the most room; one that fits nowhere is split over as few
shards as can be.  All other documents fall into buckets by the hash of their text, so that
copies share a bucket, and whole buckets fill the shards up evenly.

A group is large from a thousandth of a shard on, so there are few of them however many
documents there are, and no shard's documents are ever sorted or gathered in one task.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.session import stored

#: Hash buckets per shard, and per split group: sizes are right to one part in so many.
BUCKETS = 1024
#: Documents numbered together by one task, on average.
SLOT_ROWS = 1000


def _bucket(buckets: int, of: str = "row") -> Column:
    return F.pmod(F.xxhash64(of), F.lit(buckets))


def place_groups(groups: list[tuple[int, int, int]], quota: int, shards: int) -> dict[int, list[tuple[int, int]]]:
    """Shards for groups of equal documents (``link, documents, size of each``): ``(shard, documents)`` for each link."""
    heap = [(-quota, shard) for shard in range(shards)]
    places = defaultdict(list)
    for link, left, size in sorted(groups, key=lambda g: (-g[1] * g[2], g[0])):
        while left:
            room, shard = heap[0]
            taken = min(left, max(1, -room // size))
            heapq.heapreplace(heap, (room + taken * size, shard))
            places[link].append((shard, taken))
            left -= taken
    return places


def _split(parts: list[tuple[int, int]], buckets: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Deal a group's buckets (``bucket, documents``) to its parts (``shard, documents``), each to the one that lacks most."""
    heap = [(-documents, shard) for shard, documents in parts]
    heapq.heapify(heap)
    dealt = []
    for bucket, documents in sorted(buckets, key=lambda b: (-b[1], b[0])):
        lacking, shard = heap[0]
        heapq.heapreplace(heap, (lacking + documents, shard))
        dealt.append((bucket, shard))
    return dealt


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document of ``docs`` (``doc_id``, ``text``) on a shard from 0 to ``shards - 1``.

    Documents with equal texts share a shard, unless there is no room for all of them on one.
    Sizes are UTF-8 bytes plus one and come out near equal.  Columns
    ``doc_id, size, text_crc32, shard, slot``; slots number a shard's documents from
    0 without gaps.  A null text has size 1 and goes with other null texts.
    Rows that repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    rows = stored(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.xxhash64("text").alias("link"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "shard-rows",
    )
    totals = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    quota, slices = -(-totals[0] // shards), 1 + totals[1] // (SLOT_ROWS * shards)

    groups = rows.groupBy("link").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
    large = groups.where((F.col("n") > 1) & (F.col("n") * F.col("size") * BUCKETS > quota))
    places = place_groups([(r["link"], r["n"], r["size"]) for r in large.collect()], quota, shards)
    whole = spark.createDataFrame([(link, parts[0][0]) for link, parts in places.items() if len(parts) == 1], "link bigint, whole int")
    cut = spark.createDataFrame([(link,) for link, parts in places.items() if len(parts) > 1], "link bigint")
    buckets = defaultdict(list)
    for r in rows.join(F.broadcast(cut), "link").groupBy("link", _bucket(BUCKETS).alias("part")).count().collect():
        buckets[r["link"]].append((r["part"], r["count"]))
    dealt = [(link, part, shard) for link, found in buckets.items() for part, shard in _split(places[link], found)]
    split = spark.createDataFrame(dealt, "link bigint, part bigint, split int")
    keyed = rows.withColumns({"part": _bucket(BUCKETS), "bucket": _bucket(BUCKETS * shards, "link")})
    grouped = keyed.join(F.broadcast(whole), "link", "left").join(F.broadcast(split), ["link", "part"], "left")
    grouped = grouped.withColumn("placed", F.coalesce("whole", "split")).drop("whole", "split", "part")

    # Whole buckets of the other documents, largest first, each to the shard with the most room left.
    sizes = grouped.groupBy("placed", F.when(F.col("placed").isNull(), F.col("bucket")).alias("bucket")).agg(F.sum("size").alias("n")).collect()
    load = {r["placed"]: r["n"] for r in sizes if r["placed"] is not None}
    heap = sorted((load.get(shard, 0), shard) for shard in range(shards))
    filling = []
    for size, bucket in sorted(((r["n"], r["bucket"]) for r in sizes if r["placed"] is None), reverse=True):
        full, shard = heap[0]
        heapq.heapreplace(heap, (full + size, shard))
        filling.append((bucket, shard))
    filled = spark.createDataFrame(filling, "bucket bigint, filled int")
    placed = grouped.join(F.broadcast(filled), "bucket", "left").withColumn("shard", F.coalesce("placed", "filled"))

    sharded = placed.withColumn("slice", _bucket(slices))
    sizes = sharded.groupBy("shard", "slice").count()
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "row")) - 1
    return (
        sharded.withColumn("within", within)
        .join(starts, ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within")).alias("slot"))
    )
