"""Range asymmetric numeral system coding of symbols with one static frequency table.

Many coder states run side by side ("lanes"): symbol ``i`` of a block
belongs to lane ``i % LANES``, so numpy codes one symbol of every lane at
once.  A state stays in [2**31, 2**63) and moves 32 bits at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequencies of a table sum to 2**PRECISION.
PRECISION = 20
LANES = 1024
#: Coding steps (of LANES symbols each) between two checkpoints.
CHECKPOINT_STEPS = 256

LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
SHIFT = np.uint64(PRECISION)
MASK = np.uint64((1 << PRECISION) - 1)


@dataclass(frozen=True)
class Table:
    """Shares of the coding range: symbol ``s`` has ``share[s]`` slots from ``begin[s]`` on."""

    share: np.ndarray
    begin: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_shares(cls, share: np.ndarray) -> Table:
        begin = np.cumsum(share) - share
        symbol = np.repeat(np.arange(len(share), dtype=np.uint32), share)
        return cls(share.astype(np.uint64), begin.astype(np.uint64), symbol)


def shares(counts: np.ndarray) -> np.ndarray:
    """Scale symbol counts to sum to 2**PRECISION, with at least 1 for each symbol that occurs."""
    total, present = int(counts.sum()), counts > 0
    if not total:
        return np.zeros(len(counts), np.int64)
    if present.sum() > 1 << PRECISION:
        raise ValueError(f"more than {1 << PRECISION} different symbols")
    scaled = np.where(present, np.maximum(1, counts * float(1 << PRECISION) / total), 0).astype(np.int64)
    rest = (1 << PRECISION) - int(scaled.sum())
    while rest < 0:  # rare symbols were rounded up: take it back from the common ones
        spare = scaled - 1
        cut = np.minimum(spare, -(rest * spare // max(int(spare.sum()), 1)))
        if not cut.any():
            cut[np.argmax(scaled)] = 1
        scaled, rest = scaled - cut, rest + int(cut.sum())
    if rest > 0:
        scaled[np.argmax(scaled)] += rest
    return scaled


def encode(symbols: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code a block: its 32-bit words, and at each checkpoint the lanes' states and the words read before it.

    Coding runs backwards, so that decoding runs forwards.
    """
    steps = -(-len(symbols) // LANES)
    state, words, written = np.full(LANES, LOW, np.uint64), [], 0
    states, places = [], []
    for step in range(steps - 1, -1, -1):
        now = symbols[step * LANES : (step + 1) * LANES]
        share, begin, x = table.share[now], table.begin[now], state[: len(now)]
        full = x >= share << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x = np.where(full, x >> WORD, x)
        high = x // share
        state[: len(now)] = (high << SHIFT) + (x - high * share) + begin
        if step % CHECKPOINT_STEPS == 0:
            states.append(state.copy())
            places.append(written)
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    at = written - np.array(places[::-1], np.int64)
    return stream, np.array(states[::-1], np.uint64).reshape(-1, LANES), at


def decode(stream: np.ndarray, state: np.ndarray, at: int, length: int, table: Table) -> np.ndarray:
    """The ``length`` symbols after a checkpoint with these states, whose words begin at ``at``."""
    symbols, state = np.empty(length, np.uint32), state.copy()
    for begin in range(0, length, LANES):
        x = state[: min(LANES, length - begin)]
        slot = x & MASK
        now = table.symbol[slot]
        x = table.share[now] * (x >> SHIFT) + slot - table.begin[now]
        low = np.flatnonzero(x < LOW)
        if at + len(low) > len(stream):
            raise ValueError("damaged block: it ends too early")
        x[low] = (x[low] << WORD) | stream[at : at + len(low)]
        at += len(low)
        state[: len(x)] = x
        symbols[begin : begin + len(x)] = now
    return symbols
