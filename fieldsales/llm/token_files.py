"""Token ids of a corpus in compressed files that many tasks decode side by side.

A dataset is a folder with two Parquet tables.  ``table`` holds the one
frequency table shared by all blocks.  ``blocks`` holds blocks of about a
million ids from whole documents, in ascending ``doc_id`` order.  Blocks are
coded independently (see ``ans``), and a block has checkpoints: decoding may
begin at any of them, and each stretch between two has a checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsales.llm import ans
from fieldsales.llm.tokens import encoder
from fieldsales.session import stored

BLOCK_IDS = 1 << 20
SEGMENT_IDS = ans.LANES * ans.CHECKPOINT_STEPS

ENCODED = "part int, doc_id bigint, part_start bigint, ids binary"
BLOCKS = (
    "start bigint, n_ids bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "words binary, states binary, places array<bigint>, checksums array<bigint>"
)
BLOCK_TYPES = pa.schema(
    {
        "start": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "words": pa.binary(),
        "states": pa.binary(),
        "places": pa.list_(pa.int64()),
        "checksums": pa.list_(pa.int64()),
    }
)


def _encode_in_order(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids in ascending ``doc_id`` order, with the ids before it in its part."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            at = 0
            for every, ends in words.batches(batch["text"]):
                ids = [text.tobytes() + end for text in np.split(every, ends[:-1])]
                sizes = np.diff(ends, prepend=0) + 1
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                doc_ids, at = batch["doc_id"].slice(at, len(ids)), at + len(ids)
                columns = [pa.array(np.full(len(ids), part, np.int32)), doc_ids, pa.array(starts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "part_start", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return ordered.drop("tie").mapInArrow(encode, ENCODED)


def _symbol_counts(encoded: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each id occurs in the corpus: one number for each id of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4"), minlength=vocabulary)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(vocabulary, np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def _block(start: int, docs: list[tuple[int | None, bytes]], table: ans.Table) -> dict:
    ids = np.frombuffer(b"".join(x for _, x in docs), "<u4")
    words, states, places = ans.encode(ids, table)
    return {
        "start": start,
        "n_ids": len(ids),
        "doc_ids": [doc_id for doc_id, _ in docs],
        "doc_tokens": [len(x) // 4 for _, x in docs],
        "words": words.astype("<u4").tobytes(),
        "states": states.astype("<u8").tobytes(),
        "places": places.tolist(),
        "checksums": [zlib.crc32(ids[i : i + SEGMENT_IDS].tobytes()) for i in range(0, len(ids), SEGMENT_IDS)],
    }


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document of ``docs`` (``doc_id``, ``text``) into a new dataset at ``path``.

    ``end_id`` follows each document; a null or empty text is just that id.
    Null ids come first, repeated ones follow each other.  Other columns are ignored.
    """
    spark, vocabulary = docs.sparkSession, max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)
    encoded = stored(_encode_in_order(docs, tokenizer, end_id), "token-ids")
    share = ans.shares(_symbol_counts(encoded, vocabulary))
    spark.createDataFrame([(share.astype("<i8").tobytes(),)], "shares binary").coalesce(1).write.parquet(f"{path}/table")

    # One total for each task that encoded: where its first id lies in the corpus.
    sizes = encoded.groupBy("part").agg(F.max(F.col("part_start") + F.octet_length("ids") / 4).cast("bigint").alias("n"))
    before, total = {}, 0
    for row in sorted(sizes.collect()):
        before[row["part"]], total = total, total + row["n"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ans.Table.from_shares(share)
        held, begin, size = [], 0, 0
        for batch in batches:
            for part, doc_id, start, ids in zip(*(batch[c].to_pylist() for c in ("part", "doc_id", "part_start", "ids"))):
                start += before[part]
                if held and (size >= BLOCK_IDS or start != begin + size):
                    yield pa.RecordBatch.from_pylist([_block(begin, held, table)], BLOCK_TYPES)
                    held, size = [], 0
                begin = begin if held else start
                held.append((doc_id, ids))
                size += len(ids) // 4
        if held:
            yield pa.RecordBatch.from_pylist([_block(begin, held, table)], BLOCK_TYPES)

    encoded.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a dataset: ``doc_id, start, n_tokens, ids`` for each document.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit ids.  A block whose ids do not match their
    checksums raises an error.
    """
    share = np.frombuffer(spark.read.parquet(f"{path}/table").first()["shares"], "<i8")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ans.Table.from_shares(share)
        for batch in batches:
            for block in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids = np.concatenate([decode_segment(block, k, table) for k in range(len(block["places"]))])
                sizes = np.array(block["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(block["start"] + ends - sizes),
                    pa.array(sizes),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def decode_segment(block: dict, k: int, table: ans.Table) -> np.ndarray:
    """The ids between checkpoint ``k`` of a block and the next one, checked."""
    state = np.frombuffer(block["states"], "<u8")[k * ans.LANES : (k + 1) * ans.LANES]
    length = min(SEGMENT_IDS, block["n_ids"] - k * SEGMENT_IDS)
    ids = ans.decode(np.frombuffer(block["words"], "<u4"), state, block["places"][k], length, table).astype("<u4")
    if zlib.crc32(ids.tobytes()) != block["checksums"][k]:
        raise ValueError(f"damaged block at id {block['start']}: stretch {k} does not match its checksum")
    return ids
