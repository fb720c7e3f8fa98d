"""Finding benchmark passages in documents, also with small edits, by the q-gram lemma.

A passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q - k * q`` of its character q-grams with the document, and
they lie on diagonals (place in the document less place in the passage) at
most ``k`` apart.  So shared q-grams are counted in overlapping bands of
diagonals; regions with enough of them are checked by an alignment that
stays within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.session import stored

Q = 10
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.08
#: Characters of benchmark text searched for in one pass over the documents; more text means more passes.
PASS_CHARS = 20_000_000
#: Characters of documents scanned at once.
SCAN_CHARS = 1 << 20
FOUND = "array<struct<item_id: bigint, start: bigint, edits: int>>"


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` characters from each place on, built from runs of doubled length."""
    n, base = max(len(codes) - Q + 1, 0), 0x9E3779B97F4A7C15
    result, taken, run, length = np.zeros(n, np.uint64), 0, codes.astype(np.uint64) + np.uint64(1), 1
    while n:
        if Q & length:
            result = result * np.uint64(pow(base, length, 1 << 64)) + run[taken : taken + n]
            taken += length
        if taken == Q:
            break
        run, length = run[:-length] * np.uint64(pow(base, length, 1 << 64)) + run[length:], 2 * length
    return result ^ (result >> np.uint64(31))


def aligned_edits(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> int:
    """The fewest edits that turn the passage into a part of ``text``, on diagonals ``low`` to ``high`` only."""
    diagonal = np.arange(low, high + 1)
    far = len(passage) + len(text) + 1
    cost = np.where((diagonal >= 0) & (diagonal <= len(text)), 0, far)
    steps = np.arange(len(diagonal))
    for i, code in enumerate(passage, 1):
        at = diagonal + i
        inside = (at >= 1) & (at <= len(text))
        kept = cost + (text[np.clip(at - 1, 0, max(len(text) - 1, 0))] != code) if len(text) else cost + far
        kept = np.where(inside, kept, far)
        skipped = np.r_[cost[1:], far] + 1
        best = np.where((at >= 0) & (at <= len(text)), np.minimum(kept, skipped), far)
        cost = np.minimum.accumulate(best - steps) + steps
        cost = np.where((at >= 0) & (at <= len(text)), cost, far)
    return int(cost.min())


class PassageIndex:
    """The q-grams of a block of benchmark passages, sorted, with the passages and places they come from."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item_id, text, _codes(text)) for item_id, text in items if len(text) >= Q]
        lengths = np.array([len(codes) for _, _, codes in self.items], np.int64)
        # The bound must stay at one shared q-gram at least, so short passages allow fewer edits.
        self.edits = np.minimum((lengths * EDIT_RATE).astype(np.int64), (lengths - Q) // Q)
        self.bound = lengths + 1 - Q - self.edits * Q
        self.reach = int((lengths + self.edits).max(initial=0))
        grams = [_grams(codes) for _, _, codes in self.items]
        keys = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])[order]
        self.keys, self.begin, self.count = np.unique(keys[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << 22, bool)
        self.present[self.keys >> np.uint64(42)] = True

    def search(self, text: str) -> list[tuple[int, int, int]]:
        """``(item, place, edits)`` of regions of ``text`` that hold a passage."""
        codes = _codes(text)
        grams = _grams(codes)
        at = np.flatnonzero(self.present[grams >> np.uint64(42)])
        if not len(at):
            return []
        key = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[key] == grams[at]
        at, key = at[same], key[same]
        found = []
        # Shared q-grams of a stretch of the text, in portions, so that common ones do not fill the memory.
        regions, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in np.array_split(np.arange(len(at)), 1 + int(self.count[key].sum()) // SCAN_CHARS):
            times = self.count[key[part]]
            entry = np.repeat(self.begin[key[part]] - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
            item = self.item[entry]
            band = (np.repeat(at[part], times) - self.place[entry] + self.reach) // (self.edits[item] + 1)
            # Bands overlap by half: band b covers the diagonals counted here as b - 1 and b.
            both = np.concatenate([item << 40 | band, item << 40 | (band + 1)])
            place = np.tile(self.place[entry], 2)
            # A q-gram of the passage counts once in a band, however often the text repeats it.
            order = np.lexsort((place, both))
            both, place = both[order], place[order]
            once = np.append(True, (both[1:] != both[:-1]) | (place[1:] != place[:-1]))[: len(both)]
            new, n = np.unique(both[once], return_counts=True)
            regions, where = np.unique(np.concatenate([regions, new]), return_inverse=True)
            totals = np.bincount(where, np.concatenate([totals, n])).astype(np.int64)
        likely = regions[totals >= self.bound[np.minimum(regions >> 40, len(self.items) - 1)]]
        for region in likely.tolist():
            item, band = region >> 40, region & ((1 << 40) - 1)
            edits, (_, passage, wanted) = int(self.edits[item]), self.items[item]
            # The ends of the passage may lie as many diagonals outside the band as there are edits.
            low = (band - 1) * (edits + 1) - self.reach - edits
            high = low + 2 * (edits + 1) + 2 * edits
            begin = max(0, low)
            exact = text.find(passage, begin, high + len(passage))
            if exact >= 0:
                found.append((item, exact, 0))
                continue
            cost = aligned_edits(wanted, codes[begin : high + len(wanted) + edits], low - begin, high - begin)
            if cost <= edits:
                found.append((item, begin, cost))
        return found


def passage_finder(items: list[tuple[int, str]]):
    """A function from a text column to the passages in it: ``item_id, start, edits``, one entry for each passage.

    ``start`` is a place in the normalised text, exact if there are no edits.
    """
    index = PassageIndex(items)

    def pieces(texts: pd.Series) -> Iterator[tuple[int, int, str]]:
        """Normalised texts; long ones in stretches that overlap by more than the longest passage."""
        for row, text in enumerate(map(normalised, texts)):
            for begin in range(0, len(text), SCAN_CHARS):
                yield row, begin, text[begin : begin + SCAN_CHARS + 2 * index.reach]

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            best: list[dict[int, tuple[int, int]]] = [{} for _ in range(len(texts))]
            for row, begin, part in pieces(texts):
                for item, start, edits in index.search(part):
                    place = (edits, begin + start)
                    best[row][item] = min(place, best[row].get(item, place))
            yield pd.Series(
                [
                    [{"item_id": index.items[i][0], "start": start, "edits": edits} for i, (edits, start) in sorted(found.items())]
                    for found in best
                ]
            )

    return find


def passage_finders(benchmark: DataFrame) -> Iterator:
    """A ``passage_finder`` for each block of the benchmark (``item_id, text``), one after the other.

    A block is of bounded size and sent to the tasks whole.  Every passage with a text is searched for,
    also one without an id.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield passage_finder([(r["item_id"], normalised(r["text"])) for r in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each benchmark passage found in a document: ``doc_id, item_id, start, edits``.

    A passage counts with up to ``EDIT_RATE`` edits a character, without
    regard to case and spacing; ``start`` is its place in the normalised
    text.  Documents without passages, null texts and passages shorter than
    ``Q`` characters give no rows; rows that repeat an id give theirs each.
    """
    parts = []
    for find in passage_finders(benchmark):
        # Each block is done before the next one is read.
        parts[-1:] = [stored(part, "found-passages") for part in parts[-1:]]
        # Plain explode() would first filter by the search's result, and so search twice.
        found = docs.select("doc_id", F.explode_outer(find(F.col("text"))).alias("found"))
        parts.append(found.where("found is not null").select("doc_id", "found.*"))
    return reduce(DataFrame.unionByName, parts)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found; all columns stay."""
    for n, find in enumerate(passage_finders(benchmark)):
        docs = stored(docs, "decontaminated") if n else docs
        docs = docs.where(F.size(find(docs["text"])) == 0)
    return docs
