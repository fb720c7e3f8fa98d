import random
import zlib
from collections import Counter, defaultdict

from fieldsales.llm.sharding import balanced_shards
from tests.llm.rows import documents, odd_texts, words


def check_slots(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(shards))


def test_sizes_are_even_and_copies_stay_together(spark):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(5, 60))) for _ in range(1500)]
    copies = [" ".join(words(rng, 30)) for _ in range(60)]
    texts += [copy for i, copy in enumerate(copies) for _ in range(2 + i % 5)]
    rows = balanced_shards(documents(spark, texts), shards=8).collect()
    check_slots(rows, 8)
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes = Counter()
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) <= 1.01 * min(sizes.values())
    places = defaultdict(set)
    for r in rows:
        places[texts[r["doc_id"]]].add(r["shard"])
    assert sum(len(places[copy]) > 1 for copy in copies) <= 3


def test_copies_stay_together_when_all_texts_are_copied(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(5, 60))) for _ in range(2000)]
    often = [" ".join(words(rng, 30)) for _ in range(100)]
    for copied in (texts * 2, often * 40 + texts[:400]):
        sizes, places = Counter(), defaultdict(set)
        for r in balanced_shards(documents(spark, copied), shards=16).collect():
            sizes[r["shard"]] += r["size"]
            places[copied[r["doc_id"]]].add(r["shard"])
        assert max(sizes.values()) <= 1.02 * min(sizes.values())
        assert sum(len(found) - 1 for found in places.values()) < 16


def test_a_group_larger_than_a_shard_is_split_over_few(spark):
    rng = random.Random(7)
    texts = ["one text, copied often"] * 1000 + [" ".join(words(rng, 5)) for _ in range(1500)]
    rows = balanced_shards(documents(spark, texts), shards=8).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) <= 1.03 * min(sizes.values())
    assert len({r["shard"] for r in rows if r["doc_id"] < 1000}) < 8


def test_odd_rows(spark):
    texts = [*odd_texts(), None, None]
    ids = [None, None, 4, 4, *range(4, len(texts))]
    rows = balanced_shards(documents(spark, texts, ids), shards=4).collect()
    check_slots(rows, 4)
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts))
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == want
    assert balanced_shards(documents(spark, []), shards=4).count() == 0
