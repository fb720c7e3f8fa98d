"""Self-join of sorted 64-bit keys within a few differing bits, over a binary trie.

A trie node is a range of the sorted keys that agree in their first
``depth`` bits.  Pairs of nodes go down the trie together; each carries the
number of bits that differ so far and is dropped once that exceeds the budget.
"""

from __future__ import annotations

import numpy as np

#: Node pairs expanded at once; more wait their turn, which bounds the memory.
FRONTIER = 1 << 20


def least_members(n: int, a: np.ndarray, b: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """The least member of each of ``n`` keys' group, after joining the groups of ``a[i]`` and ``b[i]``."""
    group = np.arange(n) if group is None else group.copy()
    while True:
        ga, gb = group[a], group[b]
        apart = ga != gb
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(ga, gb)[apart], np.minimum(ga, gb)[apart])
        while not np.array_equal(shorter := group[group], group):
            group = shorter


def near_groups(keys: np.ndarray, budget: int, roots: int = 0) -> np.ndarray:
    """Group sorted distinct ``uint64`` keys linked by chains of steps of at most ``budget`` differing bits.

    Only keys that share their first ``roots`` bits are compared.  Gives for
    each key the index of its group's first key.  Small budgets run first:
    once the keys below a pair of nodes are known to be one group, larger
    budgets skip that pair, so a dense cluster is not compared pair by pair.
    """
    group = np.arange(len(keys))
    for allowed in range(1, budget + 1):
        group = _join(keys, allowed, roots, group)
    return group


def _join(keys: np.ndarray, budget: int, roots: int, group: np.ndarray) -> np.ndarray:
    top = keys >> np.uint64(64 - roots) if roots else np.zeros(len(keys), np.uint64)
    begin = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(keys) else np.zeros(0, np.int64)
    end = np.r_[begin[1:], len(keys)] if len(keys) else begin
    # Columns: both nodes' ranges, bits that differ so far.
    waiting = [(np.stack([begin, end, begin, end, np.zeros_like(begin)]), roots)]
    change = np.cumsum(np.r_[0, group[1:] != group[:-1]]) if len(keys) else group
    while waiting:
        pairs, depth = waiting.pop()
        if pairs.shape[1] > FRONTIER:
            waiting += [(pairs[:, FRONTIER:], depth), (pairs[:, :FRONTIER], depth)]
            continue
        a, a_end, b, b_end, bits = pairs
        done = (change[a] == change[a_end - 1]) & (change[b] == change[b_end - 1]) & (group[a] == group[b])
        pairs = pairs[:, ~done]
        a, a_end, b, b_end, bits = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= budget
            if near.any():
                group = least_members(len(keys), x[near], y[near], group)
                change = np.cumsum(np.r_[0, group[1:] != group[:-1]])
            a, a_end, b, b_end, bits = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        a_mid, b_mid = _middle(keys, a, a_end, depth), _middle(keys, b, b_end, depth)
        apart = a != b
        children = [
            np.stack([a, a_mid, b, b_mid, bits]),
            np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, apart],
        ]
        below = np.concatenate(children, axis=1)
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
        waiting.append((below[:, alive], depth + 1))
    return group


def _middle(keys: np.ndarray, begin: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Where the keys with a 1 at bit ``depth`` begin in each node, by binary search in all nodes at once."""
    bit, low, high = np.uint64(1 << (63 - depth)), begin.copy(), end.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        one = (keys[np.minimum(middle, len(keys) - 1)] & bit) != 0
        high = np.where(open_ & one, middle, high)
        low = np.where(open_ & ~one, middle + 1, low)
    return low
