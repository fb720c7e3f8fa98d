"""Ranked search for words, with bit-sliced Bloom signatures that rule most documents out.

Each document has a signature: a row of bits in which its terms set a few places, once for having
the term and again for every doubling of its count.  Signatures of documents of like size
lie side by side and are stored in slices, one bitmap over all of them for each place.  The slices of a
term show every document that may hold it, and how often at most; weighted and summed up they bound
a document's score from above.  Only documents whose bound reaches the best scores so
far are scored from their text.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsales.session import stored

#: ASCII letters and digits and all other characters beyond ASCII form terms; A-Z count as a-z.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Places that a term sets, and places for each of them in a signature.
PROBES = 3
PLACES = 4 * PROBES
#: A longer signature only gets denser: bounds rise, results stay.
MOST_PLACES = 1 << 20
#: Documents and bits of a block of signatures, and bytes of its texts.
BLOCK_DOCUMENTS = 256
BLOCK_BITS = 1 << 21
BLOCK_BYTES = 1 << 22
#: Characters of queries answered in one pass over the index; more take more passes.
QUERY_CHARS = 1 << 17

BLOCK = "places bigint, doc_ids array<bigint>, lengths array<bigint>, texts array<binary>, slices binary"


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_weight(documents: int, found: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))


def occurrence_value(count, damping):
    """What ``count`` occurrences add, before the term's weight; grows with the count."""
    return 1_000_000_000 * count // (1000 * count + 8 * damping)


def _keys(hashes: np.ndarray, doubling: int) -> np.ndarray:
    mixed = (hashes + np.uint64(doubling * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _probes(keys: np.ndarray, places: int) -> list[np.ndarray]:
    step = (keys >> np.uint64(40)) | np.uint64(1)
    return [((keys + np.uint64(i) * step) & np.uint64(places - 1)).astype(np.int64) for i in range(PROBES)]


def _hashes(words) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def signature_keys(counts: Counter) -> np.ndarray:
    """One key for each term, and one more for every doubling of its count."""
    hashes, times = _hashes(counts), np.array(list(counts.values()), np.int64)
    return np.concatenate([_keys(hashes[times >= 1 << j], j) for j in range(int(times.max()).bit_length())])


def _block(places: int, members: list[tuple]) -> pa.RecordBatch:
    bits = np.zeros((places, len(members)), bool)
    for i, (*_, keys) in enumerate(members):
        for probe in _probes(keys, places):
            bits[probe, i] = True
    ids, lengths, texts, _ = zip(*members)
    columns = [
        pa.array([places], pa.int64()),
        pa.array([ids], pa.list_(pa.int64())),
        pa.array([lengths], pa.list_(pa.int64())),
        pa.array([texts], pa.list_(pa.binary())),
        pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["places", "doc_ids", "lengths", "texts", "slices"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[int, list[tuple]] = defaultdict(list)
    held: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            found = terms(text)
            if not found:
                continue
            keys = signature_keys(Counter(found))
            places = min(MOST_PLACES, 1 << (PLACES * len(keys) - 1).bit_length())
            waiting[places].append((doc_id, len(found), text, keys))
            held[places] += len(text)
            if len(waiting[places]) >= min(BLOCK_DOCUMENTS, max(8, BLOCK_BITS // places)) or held[places] > BLOCK_BYTES:
                yield _block(places, waiting.pop(places))
                held.pop(places)
    for places, members in waiting.items():
        yield _block(places, members)


def build_index(docs: DataFrame) -> DataFrame:
    """Blocks of signatures with their documents' texts, for any number of searches; store it before use.

    Documents without a term (null texts among them) are left out: nothing finds them.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(_blocks, BLOCK)


class Ranking:
    """The best documents of each query among the blocks seen so far."""

    def __init__(self, queries: list[list[bytes]], found: dict[bytes, int], documents: int, total_terms: int, best: int):
        self.words = sorted(found)
        number = {w: i for i, w in enumerate(self.words)}
        self.queries = [np.array([number[w] for w in q], np.int64) for q in queries]
        self.weights = [term_weight(documents, found[w]) for w in self.words]
        self.documents, self.total_terms, self.best = documents, total_terms, best
        self.results: list[list[tuple]] = [[] for _ in queries]

    def bounds(self, slices: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """The most that each term can add to each document's score."""
        hashes, weights = _hashes(self.words), np.array(self.weights, np.int64)
        most = np.zeros((len(weights), len(damping)), np.int64)
        rows, before, may = np.arange(len(weights)), np.zeros_like(damping), np.uint8(255)
        for doubling in range(64):
            for probe in _probes(_keys(hashes[rows], doubling), len(slices)):
                may = may & slices[probe]
            some = may.any(axis=1)
            rows, may = rows[some], may[some]
            if not len(rows):
                break
            # A document that shows no further doubling has the term less than twice as often.
            value = occurrence_value((2 << doubling) - 1, damping)
            most[rows] += weights[rows, None] * np.unpackbits(may, axis=1, count=len(damping)) * (value - before)
            before = value
        return most

    def add(self, block: dict) -> None:
        damping = [10 + 90 * n * self.documents // self.total_terms for n in block["lengths"]]
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["places"], -1)
        most, counts = self.bounds(slices, np.array(damping, np.int64)), {}
        for words, result in zip(self.queries, self.results):
            bound = most[words].sum(axis=0)
            least = -result[-1][0] if len(result) == self.best else 1
            likely = np.flatnonzero(bound >= least)
            for i in likely[np.argsort(-bound[likely], kind="stable")].tolist():
                if len(result) == self.best and bound[i] < -result[-1][0]:
                    break
                if i not in counts:
                    counts[i] = Counter(terms(block["texts"][i]))
                score = sum(self.weights[w] * occurrence_value(counts[i][self.words[w]], damping[i]) for w in words.tolist())
                if score > 0:
                    doc_id = block["doc_ids"][i]
                    insort(result, (-score, doc_id is not None, doc_id or 0))
                    del result[self.best :]


def _found(index: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """The number of documents that hold each word."""
    ordered = sorted(words)
    number = {w: i for i, w in enumerate(ordered)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(ordered), np.int64)
        for batch in batches:
            for text in batch["texts"].flatten().to_pylist():
                found[[number[w] for w in number.keys() & set(terms(text))]] += 1
        yield pa.RecordBatch.from_arrays([pa.array([found], pa.list_(pa.int64()))], ["found"])

    counts = index.select("texts").mapInArrow(count, "found array<bigint>").select(F.posexplode("found"))
    totals = {r["pos"]: r["n"] for r in counts.groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    return {w: totals.get(i, 0) for w, i in number.items()}


def search(index: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of a stored index for each query (``item_id, text``): ``item_id, rank, doc_id, score``.

    A score sums up over the query's terms, each once; equal scores rank by ascending id.
    Documents that score 0 are not listed, so a query without known terms, or with a null text, has no
    rows.  Equal rows of ``queries`` are one query.  Rows that repeat a document's id
    rank one by one, and a null id comes first among equals.
    """
    spark = index.sparkSession
    totals = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()
    asked = queries.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary")).where("text is not null").distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    result = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks if totals[0] else 0):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items, words = [r["item_id"] for r in rows], [sorted(set(terms(bytes(r["text"])))) for r in rows]
        found = _found(index, {w for q in words for w in q})

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ranking = Ranking(words, found, *totals, best)
            for batch in batches:
                for i in range(batch.num_rows):
                    ranking.add(batch.slice(i, 1).to_pylist()[0])
            listed = [(q, items[q], doc_id if known else None, -score) for q, own in enumerate(ranking.results) for score, known, doc_id in own]
            columns = [pa.array(c, pa.int64()) for c in zip(*listed)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

        ranked = index.mapInArrow(rank, "query bigint, item_id bigint, doc_id bigint, score bigint")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id")))
        own = ranked.withColumn("rank", place).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
        result = result.unionByName(stored(own, "ranked-documents"))
    return result
