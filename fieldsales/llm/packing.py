"""Packing documents into training sequences of one length with little padding.

Documents become token ids, long ones are cut at the sequence length, and
the pieces are packed by first-fit decreasing: the longest piece first, each
into the first sequence with room for it.  A tournament tree over the free
room of the sequences finds that one in logarithmic time.  Pieces are dealt
out at random and packed in groups of bounded size, so groups are packed
independently and no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.tokens import encoder

#: Pieces packed together: enough to fill sequences well, few enough for one task's memory.
GROUP_PIECES = 8192

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each piece.

    Pieces go in order of falling length, equal ones in the order given.
    ``free[node]`` is the most room in any sequence below a tree node, so
    the walk from the root always turns to the first sequence with room.
    """
    leaves = 1 << max(len(lengths) - 1, 1).bit_length()
    free = [capacity] * (2 * leaves)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - free[node]
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as pieces of at most ``capacity`` token ids, ``end_id`` after each document's last.

    ``ids`` holds little-endian unsigned 32-bit ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            rows, texts = [], (text for of in words.batches(batch["text"]) for text in np.split(of[0], of[1][:-1]))
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                ids = np.append(text, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
                if len(rows) >= 1000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names, kinds = ["doc_id", "start", "length", "doc_tokens", "ids"], [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row per piece:
    ``doc_id, start, length, doc_tokens, ids``, where ``start`` counts the
    document's ids before the piece, and ``sequence_id, offset``, where the
    piece lies.  Offsets in a sequence have no gaps; what is left after the
    last piece is padding.  A null or empty text is just the end id.  Rows
    with null or repeated ids are packed like any other.  An empty table gives no rows.
    """

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held, size = [], 0

        def packed() -> list[pa.RecordBatch]:
            group = pa.Table.from_batches(held)
            sequence, offset = first_fit_decreasing(group["length"].to_numpy(), capacity)
            group = group.append_column("sequence_id", pa.array(first + sequence))
            return group.append_column("offset", pa.array(offset)).to_batches()

        for batch in batches:
            for at in range(0, batch.num_rows, GROUP_PIECES):
                held.append(batch.slice(at, GROUP_PIECES))
                size += held[-1].num_rows
                if size >= GROUP_PIECES:
                    yield from packed()
                    first, held, size = first + size, [], 0
        if held:
            yield from packed()

    # The order within a partition is fixed by the rows, so a task that runs again packs the same way.
    dealt = F.xxhash64("doc_id", "start", F.crc32("ids"))
    return (
        cut_documents(docs, tokenizer, end_id, capacity)
        .withColumn("dealt", dealt)
        .repartition("dealt")
        .sortWithinPartitions("dealt", "doc_id", "start")
        .drop("dealt")
        .mapInArrow(pack_groups, f"{PIECES}, sequence_id bigint, offset bigint")
    )
