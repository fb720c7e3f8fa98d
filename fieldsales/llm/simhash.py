"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Documents with one fingerprint are told apart no further: the search runs
over distinct fingerprints.  Two of them within ``distance`` bits agree in
at least one of ``distance + 1`` equal blocks of bits.  So each fingerprint
is turned once for each block, that block first, and keys that share it are
joined over a binary trie (see ``hamming``).  Every task reports only which
keys belong together, never all pairs, and the groups of all tasks are
linked up by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.hamming import near_groups
from fieldsales.operators.graph import connected_components
from fieldsales.session import stored

SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 17
#: Keys one task should join, and the most that may share a block before they are split over more tasks.
TASK_KEYS = 1 << 14
CROWDED = 1 << 22
#: Further bits by which the keys of a crowded block are split.
SPLIT_BITS = 8


def shingle_hashes(text: bytes | None, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words, A-Z in lower case; of the whole sequence if it is shorter."""
    words = (text or b"").lower().split()
    runs = zip(*(words[i:] for i in range(size))) if len(words) >= size else [words] if words else []
    digest = xxhash.xxh64_intdigest
    return np.array([digest(run, SEED) for run in map(b" ".join, runs)], np.uint64)


def fingerprints(texts: list[bytes | None], size: int) -> np.ndarray:
    """Each text's fingerprint: a bit is 1 if it is set in over half the shingle hashes."""
    result = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes, ones = shingle_hashes(text, size), np.zeros(64, np.int64)
        for at in range(0, len(hashes), HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[at : at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int32)
        result[i] = np.packbits(2 * ones > len(hashes)).view(">u8")[0]
    return result


def with_fingerprint(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and the fingerprint as a signed 64-bit integer; texts without words have 0."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch["text"].to_pylist(), size).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return rows.mapInArrow(fingerprint, "doc_id bigint, fingerprint bigint")


def _turned(key: str, bits: int) -> Column:
    left, right = F.shiftleft(key, bits), F.shiftrightunsigned(key, 64 - bits)
    return left.bitwiseOR(right) if bits else F.col(key)


def near_links(keys: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between ids of distinct 64-bit keys (``fingerprint, id``) at most ``distance`` bits apart.

    The links join the same keys that all pairs would; there are fewer than
    ``distance + 1`` for each key.
    """
    block = 64 // (distance + 1)
    coarse = min(block, max(0, (keys.count() // TASK_KEYS).bit_length()))
    turned = keys.select(
        F.explode(F.array(*(F.struct(F.lit(r).alias("turn"), _turned("fingerprint", r * block).alias("key")) for r in range(distance + 1)))),
        "id",
    ).select("col.*", "id", F.shiftrightunsigned("col.key", 64 - block).alias("block"))
    full = turned.groupBy("turn", "block").count().where(F.col("count") > crowded).drop("count").withColumn("full", F.lit(True))

    # In a crowded block a task joins two nodes of the trie that lie some bits further down.
    node = F.shiftrightunsigned("key", 64 - block - SPLIT_BITS).bitwiseAND((1 << SPLIT_BITS) - 1)
    flips = [sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(SPLIT_BITS), n)]
    others = F.array(*(node.bitwiseXOR(F.lit(flip)) for flip in flips))
    pairs = F.transform(others, lambda other: F.concat_ws("-", "block", F.least(node, other), F.greatest(node, other)))
    whole = F.array(F.shiftright("block", block - coarse).cast("string"))
    tasks = turned.join(full, ["turn", "block"], "left").select(
        "turn", "key", "id", F.explode(F.when(F.col("full"), pairs).otherwise(whole)).alias("task")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(key=group["key"].to_numpy().view(np.uint64)).sort_values("key")
        ids = group["id"].to_numpy()
        first = near_groups(group["key"].to_numpy(), distance, block)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[first[linked]], "b": ids[linked]})

    return tasks.groupBy("turn", "task").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Give every document its fingerprint and the smallest ``doc_id`` it is linked to, directly or through others.

    Columns ``doc_id, fingerprint`` (16 hex digits) ``, component_id``.
    Fingerprints link if at most ``distance`` bits differ.  Texts that are
    null or have no word get fingerprint zero and link like any other.  Rows
    that repeat an id are returned as often; a null id names no document and
    its component is that of equal or linked texts, if any.
    """
    marked = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    keys = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-keys")
    links = near_links(keys.where(F.col("id").isNotNull()), distance, crowded)
    groups = connected_components(links, "a", "b").toDF("id", "component_id")
    components = keys.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return marked.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Keep of each group of near-duplicates the document with the smallest id; all columns stay.

    Rows without an id stay, as nothing tells which document they are.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    surplus = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
