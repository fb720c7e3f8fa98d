import random

import numpy as np
import pytest
import xxhash

from fieldsales.llm.hamming import near_groups
from fieldsales.llm.simhash import drop_near_duplicates, near_duplicates, near_links
from tests.llm.rows import documents, odd_texts, words


def plain_groups(keys, budget):
    """Every pair compared: the least index each key is linked to through others."""
    group = list(range(len(keys)))
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(keys):
            for j, y in enumerate(keys):
                if bin(int(x) ^ int(y)).count("1") <= budget and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = lower.translate(dict.fromkeys(b"\t\n\x0b\x0c\r", " ")).split(" ")
    found = [w for w in found if w]
    runs = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def clustered_keys(seed, n):
    rng = random.Random(seed)
    keys = {0, (1 << 64) - 1}
    for _ in range(n):
        key = rng.getrandbits(64)
        for _ in range(12):
            key ^= 1 << rng.randrange(64)
            key ^= (1 << rng.randrange(64)) * rng.randrange(2)
            keys.add(key)
    return np.array(sorted(keys), np.uint64)


@pytest.mark.parametrize("seed", range(4))
def test_trie_join_matches_all_pairs(seed):
    keys = clustered_keys(seed, 8)
    assert near_groups(keys, 3).tolist() == plain_groups(keys, 3)


@pytest.mark.parametrize("crowded", [1 << 22, 3])
def test_links_join_the_keys_that_all_pairs_join(spark, crowded):
    base = clustered_keys(9, 10)
    keys = np.unique(np.concatenate([base, np.uint64(0xABCD << 48) | (base >> np.uint64(50) << np.uint64(20))]))
    rows = spark.createDataFrame([(int(k), i) for i, k in enumerate(keys.view(np.int64))], "fingerprint bigint, id bigint")
    group = list(range(len(keys)))
    links = [(r["a"], r["b"]) for r in near_links(rows, 3, crowded).collect()]
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(keys, 3)


def test_documents_match_a_plain_search(spark):
    rng = random.Random(4)
    texts = odd_texts()
    long = words(rng, 400)
    for _ in range(20):
        edited = list(long)
        edited[rng.randrange(400)] = "Changed"
        texts.append(" ".join(edited))
    ids = [1000 - i for i in range(len(texts))]
    prints = [plain_fingerprint(t) for t in texts]
    order = sorted(range(len(texts)), key=lambda i: ids[i])
    component = plain_groups([prints[i] for i in order], 3)
    want = {(ids[i], f"{prints[i]:016x}", ids[order[component[at]]]) for at, i in enumerate(order)}
    found = near_duplicates(documents(spark, texts, ids))
    assert {tuple(r) for r in found.collect()} == want
    kept = drop_near_duplicates(documents(spark, texts, ids))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in want})
    assert kept.columns == documents(spark, []).columns


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["same text here", "same text here", "same text here", "other"], [None, 5, 5, None])
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert drop_near_duplicates(docs).count() == 4
    assert near_duplicates(documents(spark, [])).count() == 0
