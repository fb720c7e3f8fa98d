"""The trie of shared openings of conversations, to see what a cache of prefixes would save.

A node is a distinct sequence of first turns; its digest identifies it.  Counts of members come
from one aggregation over all openings.  Sums over subtrees are made in shards of
conversations: a shard enumerates its distinct digests, gives each a slot by a minimal perfect
hash, scatters the nodes' own figures into flat arrays and adds them up through an array of parent
slots, deepest turns first.  Every node's own figures count in one shard only, so the shards' sums add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.operators.ranking import running_totals
from fieldsales.session import stored

#: Turns of one conversation that a shard gets together; longer conversations are cut.
STRETCH = 1024
#: Openings in a shard, on average.
SHARD_ROWS = 200_000
#: Neighbouring conversation ids joined to one text, as a power of two.
ID_BITS = 8
NODE = "struct<a: bigint, b: bigint>"


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: one row for each distinct opening.  ``ends``: each conversation's ``conv_id`` and last ``node``."""

    nodes: DataFrame
    ends: DataFrame


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: ``n`` keys have the slots 0 to ``n - 1``.

    On each level, keys alone at their place get the next slots; the others go on to the next
    level.  Keys are stored by slot, so that every lookup is checked against the whole key.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.keys, left = [], np.empty_like(keys), keys
        taken = 0
        while len(left):
            size = 1 << (2 * len(left) - 1).bit_length()
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            slots = np.full(size, -1, np.int64)
            slots[place[alone]] = np.arange(taken, taken + alone.sum())
            self.keys[slots[place[alone]]] = left[alone]
            self.levels.append(slots)
            taken, left = taken + int(alone.sum()), left[~alone]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ (keys[:, 1] >> np.uint64(level % 64))) * np.uint64(0x9E3779B97F4A7C15) + keys[:, 1] * np.uint64(2 * level + 1)
        return ((mixed ^ (mixed >> np.uint64(29))) & np.uint64(size - 1)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            found[open_] = slots[self._place(keys[open_], level, len(slots))]
            open_ = open_[found[open_] < 0]
        if len(open_) or not np.array_equal(self.keys[found], keys):
            raise KeyError("a key is not in the table")
        return found


def _distinct(keys: np.ndarray) -> np.ndarray:
    ordered = keys[np.lexsort(keys.T)]
    return ordered[np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(ordered)]]


def subtree_sums(depth: np.ndarray, node: np.ndarray, parent: np.ndarray, own: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and for each the sums of a shard's figures below it: ``own`` has leaves, saved bytes and nodes by row.

    The first turns of a later stretch add nothing to their parents but a child: their figures come
    in with the last turn of the stretch before.
    """
    table = SlotTable(_distinct(np.concatenate([node, parent])))
    at, above = table.slots(node), table.slots(parent)
    parent_slot, depth_at = np.zeros(len(table.keys), np.int64), np.zeros(len(table.keys), np.int64)
    parent_slot[at], depth_at[at] = above, depth
    sums = np.zeros((len(table.keys), 3), np.int64)
    np.add.at(sums[:, :2], at, own[:, :2])
    np.add.at(sums[:, 2], above, own[:, 2])
    order = np.argsort(-depth_at, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth_at[order])) + 1):
        if depth_at[level[0]] == 1 or (depth_at[level[0]] - 1) % stretch:
            if depth_at[level[0]]:
                np.add.at(sums[:, :2], parent_slot[level], sums[level, :2])
    return table.keys, sums


def _node(depth: Column, sums: list[Column]) -> Column:
    """A digest of a sequence of turns from the sums of its turns' hashes, each of which tells the turn's place too."""
    whole = [s.cast("decimal(38,0)") for s in sums]
    return F.struct(*(F.xxhash64(F.lit(i), depth.cast("bigint"), *whole).alias(name) for i, name in enumerate("ab")))


def _root() -> Column:
    return _node(F.lit(0), [F.lit(0), F.lit(0)])


def openings(turns: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """One row for each conversation and number of first turns: ``conv_id, depth, size, last, part, node, parent``."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        said[0].alias("role"),
        F.octet_length(said[1]).cast("bigint").alias("size"),
        *(F.xxhash64(F.lit(i), *said).alias(f"said{i}") for i in range(2)),
    )
    placed = running_totals(rows, ["conv_id"], ["turn", "role", "said0", "said1"]).withColumnsRenamed({"_cum": "depth", "_total": "turns"})
    hashes = {f"hash{i}": F.xxhash64(F.lit(i), "depth", "said0", "said1").cast("decimal(20,0)") for i in range(2)}
    hashed = placed.withColumns({"part": F.expr(f"(depth - 1) div {stretch}"), **hashes})
    cut = hashed.where(F.col("turns") > stretch).groupBy("conv_id", "part").agg(*(F.sum(h).alias(f"all{h}") for h in hashes))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = cut.select("conv_id", "part", *(F.sum(f"all{h}").over(earlier).alias(f"before{h}") for h in hashes))
    so_far = Window.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = hashed.withColumns({f"sum{h}": F.sum(h).over(so_far) for h in hashes}).join(before, ["conv_id", "part"], "left")
    sums = [F.col(f"sum{h}") + F.coalesce(f"before{h}", F.lit(0)) for h in hashes]
    return summed.select(
        "conv_id",
        "depth",
        "size",
        (F.col("depth") == F.col("turns")).alias("last"),
        "part",
        _node(F.col("depth"), sums).alias("node"),
        _node(F.col("depth") - 1, [s - F.col(h) for s, h in zip(sums, hashes)]).alias("parent"),
    )


def _below(paths: DataFrame, nodes: DataFrame, stretch: int) -> DataFrame:
    """``node, leaves, saved, children``: sums over each node's subtree, and its number of children."""
    figures = nodes.select("conv_id", "depth", (F.col("n_convs") == F.col("n_ends")).cast("bigint").alias("leaf"), "saved", F.lit(1).cast("bigint").alias("owned"))
    # A node belongs to its member with the smallest id, and so to one row.
    rows = paths.join(figures, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved", "owned"])
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    long = paths.where(F.col("depth") > stretch).select("conv_id").distinct()
    parts = rows.join(long, "conv_id", "left_semi").groupBy("conv_id", "part").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    carried = parts.select("conv_id", ((F.col("part") + 1) * stretch).alias("depth"), *(F.sum(c).over(later).alias(f"later_{c}") for c in ("leaf", "saved")))
    rows = rows.join(carried, ["conv_id", "depth"], "left").fillna(0, ["later_leaf", "later_saved"])
    shards = 1 + paths.count() // SHARD_ROWS

    def add_up(shard: pd.DataFrame) -> pd.DataFrame:
        pairs = [shard[[f"{of}_a", f"{of}_b"]].to_numpy(np.int64).view(np.uint64) for of in ("node", "parent")]
        keys, sums = subtree_sums(shard["depth"].to_numpy(), *pairs, shard[["leaf", "saved", "owned"]].to_numpy(np.int64), stretch)
        return pd.DataFrame(np.hstack([keys.view(np.int64), sums]), columns=["a", "b", "leaves", "saved", "children"])

    flat = rows.select(
        F.pmod(F.xxhash64("conv_id", "part"), F.lit(shards)).alias("shard"),
        "depth",
        *(F.col(f"{of}.{half}").alias(f"{of}_{half}") for of in ("node", "parent") for half in "ab"),
        (F.col("leaf") + F.col("later_leaf")).alias("leaf"),
        (F.col("saved") + F.col("later_saved")).alias("saved"),
        "owned",
    )
    sums = flat.groupBy("shard").applyInPandas(add_up, "a bigint, b bigint, leaves bigint, saved bigint, children bigint")
    return sums.groupBy(F.struct("a", "b").alias("node")).agg(*(F.sum(c).alias(f"all_{c}") for c in ("leaves", "saved", "children")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> PrefixTrie:
    """The trie over conversations (``conv_id, turn, role, text``); ``conversations`` may list some without turns.

    Columns of ``nodes``: ``node``, ``conv_id`` (the smallest member), ``depth`` (number of turns), ``parent_conv_id``
    (null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree) and ``saved_bytes``: over the subtree, the bytes of each node's last turn once for every
    member but the first.  Turns without a ``conv_id`` are left out; a null number comes first, turns of one number
    are ordered by role; a null role or text is empty.  No conversations give no nodes, not even a root.
    """
    paths = stored(openings(turns, stretch), "conversation-openings")
    ends = paths.where("last").select("conv_id", "node")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
        ends = ends.unionByName(listed.join(ends, "conv_id", "left_anti").withColumn("node", _root()))
    below_root = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("last").alias("n_ends"),
        ((F.count(F.lit(1)) - 1) * F.max("size")).alias("saved"),
    )
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("node") == _root()).alias("n_ends"))
    root = root.where("n_convs > 0").select(
        _root().alias("node"), "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast(NODE).alias("parent"), "n_convs", "n_ends", F.lit(0).cast("bigint").alias("saved")
    )
    nodes = stored(below_root.unionByName(root), "conversation-nodes")
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    described = nodes.join(_below(paths, nodes, stretch), "node", "left").join(owners, "parent", "left")
    return PrefixTrie(
        described.select(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("all_children", F.lit(0)).alias("n_children"),
            F.coalesce("all_leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("all_saved", F.lit(0)).alias("saved_bytes"),
        ),
        ends,
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; a node's rows follow each other."""

    def batch(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        a, b, hexes = zip(*done) if done else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hexes, pa.string())], ["a", "b", "ends_sha256"])

    node, digest = None, None
    for rows in batches:
        done = []
        for *key, ids in zip(*(rows[c].to_pylist() for c in ("a", "b", "ids"))):
            if key == node:
                digest.update(f",{ids}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield batch(done)
    yield batch([(*node, digest.hexdigest())] if node else [])


def ending_digests(ends: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end: SHA-256 of their ids in ascending order, joined by commas.

    Ids are first joined in short runs, so that even a node where a large part of all conversations end
    passes through its task as a stream of few rows.
    """
    run = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    runs = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("run")).agg(F.array_join(run, ",").alias("ids"))
    ordered = runs.select("node.a", "node.b", "run", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "run")
    found = ordered.select("a", "b", "ids").mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the conversations that end at each."""
    trie = prefix_trie(turns, conversations, stretch)
    return trie.nodes.join(ending_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
