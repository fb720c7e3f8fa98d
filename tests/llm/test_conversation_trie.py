"""All conversations here are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from fieldsales.llm import conversation_trie
from fieldsales.llm.conversation_trie import SlotTable, prefix_trie, shared_openings

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, parent string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]


def plain_trie(conversations):
    """The same figures from every prefix of every conversation, written out."""
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        sums = [below[c] for c in children[node]]
        below[node] = (sum(s[0] for s in sums) or 1, own + sum(s[1] for s in sums))
        ends = ",".join(str(c) for c in sorted(c for c in members[node] if len(conversations[c]) == len(node)))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def table(spark, conversations, rng):
    rows = [(c, i, role or None, text or None, "x", "y", "z") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def made_up(rng, n):
    said = [(role, text) for role in ("user", "assistant", "") for text in ("", "ja", "é", "long text")]
    found = {c: [rng.choice(said[: rng.choice([2, 12])]) for _ in range(rng.randint(0, 6))] for c in rng.sample(range(10 * n), n)}
    for c in range(100_000, 100_600):
        found[c] = [said[3]] * 2
    found[7_000_000] = [said[i % 5] for i in range(70)]
    found[7_000_001] = [said[i % 5] for i in range(50)] + [said[9]] * 12
    return found


@pytest.mark.parametrize("rows, stretch", [(200_000, 1024), (300, 8)])
def test_matches_every_prefix_written_out(spark, monkeypatch, rows, stretch):
    rng = random.Random(4)
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", rows)
    conversations = made_up(rng, 400)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = shared_openings(table(spark, conversations, rng), ids, stretch).collect()
    want = plain_trie(conversations)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_slots_are_gapless_and_checked():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:100, 0] = keys[0, 0]
    slots = SlotTable(keys)
    assert sorted(slots.slots(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        slots.slots(keys[:3] + np.uint64(1))


def test_odd_and_empty_tables(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0
    only = spark.createDataFrame([(5,), (3,), (None,), (3,)], "conv_id bigint")
    assert [tuple(r)[:7] for r in shared_openings(spark.createDataFrame([], SCHEMA), only).collect()] == [(3, 0, None, 2, 0, 1, 0)]
    rows = [(None, 1, "user", "a"), (1, 2, "user", "b"), (1, None, "user", "a"), (1, 2, "assistant", "b"), (1, 2, "user", "b")]
    nodes = prefix_trie(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)).nodes
    assert sorted(tuple(r) for r in nodes.select("conv_id", "depth", "n_convs").collect()) == [(1, d, 1) for d in range(5)]
