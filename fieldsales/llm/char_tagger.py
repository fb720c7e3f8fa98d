"""A character tagger: a bidirectional LSTM whose scores feed a conditional random field, in numpy.

It labels windows of one length.  Each kind of span has a label for its first character and one
for the others; label 0 is text outside of spans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

UNITS = 16
#: Digits are one symbol, as are letters beyond ASCII, and all other characters beyond ASCII; 0 pads a window.
SYMBOLS = 131
DIGIT, LETTER, OTHER = 128, 129, 130
NEVER = -1e4


def symbols(text: str, length: int) -> np.ndarray:
    """The symbols of a text of at most ``length`` characters, without regard to case."""
    codes = np.frombuffer(text.lower()[:length].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letters = np.fromiter(map(str.isalpha, text.lower()[:length]), bool, len(codes))
    codes = np.where(codes < 128, codes, np.where(letters, LETTER, OTHER))
    codes[(codes >= 48) & (codes <= 57)] = DIGIT
    return np.pad(codes, (0, length - len(codes)))


def labels(spans: Sequence[tuple[int, int, int]], length: int) -> np.ndarray:
    """The labels of spans ``(kind, start, end)``."""
    row = np.zeros(length, np.int64)
    for kind, start, end in spans:
        row[start:end] = 2 * kind + 2
        row[start : start + 1] = 2 * kind + 1
    return row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class Tagger:
    def __init__(self, kinds: int, seed: int = 1):
        rng, n = np.random.default_rng(seed), 2 * kinds + 1
        self.weights = {
            "input": rng.normal(0, 0.3, (2, SYMBOLS, 4 * UNITS)),
            "recurrent": rng.normal(0, 0.2, (2, UNITS, 4 * UNITS)),
            "output": rng.normal(0, 0.2, (2 * UNITS, n)),
            "bias": np.zeros(n),
            "transition": np.zeros((n, n)),
        }
        self.weights["input"][..., UNITS : 2 * UNITS] += 1  # at first, cells keep what they hold
        self.weights = {k: w.astype(np.float32) for k, w in self.weights.items()}
        inner = np.arange(2, n, 2)
        self.illegal = np.zeros((n + 1, n), bool)  # the last row: at the start of a window
        self.illegal[:, inner] = True
        self.illegal[inner, inner] = self.illegal[inner - 1, inner] = False

    def _scores(self, windows: np.ndarray) -> tuple[np.ndarray, list]:
        """Each label's score at each place, and the states of both directions; places come first."""
        w, at = self.weights, windows.T
        inputs = np.stack([w["input"][0][at], w["input"][1][at[::-1]]], axis=1)
        hidden = cell = np.zeros((2, len(windows), UNITS), np.float32)
        states = []
        for x in inputs:
            z = x + hidden @ w["recurrent"]
            gates, new = _sigmoid(z[..., : 3 * UNITS]), np.tanh(z[..., 3 * UNITS :])
            i, f, o = np.split(gates, 3, axis=-1)
            before, last, cell = cell, hidden, f * cell + i * new
            hidden = o * np.tanh(cell)
            states.append((i, f, o, new, before, cell, last, hidden))
        both = np.stack([s[-1] for s in states])
        features = np.concatenate([both[:, 0], both[::-1, 1]], axis=-1)
        return features @ w["output"] + w["bias"], [features, states]

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the wanted label sequences."""
        w, (scores, (features, states)), n = self.weights, self._scores(windows), len(windows)
        moves = np.exp(w["transition"])
        local = np.exp(scores - scores.max(axis=-1, keepdims=True))
        forward, backward = [local[0]], [np.ones_like(local[0])]
        for x in local[1:]:
            step = (forward[-1] @ moves) * x
            forward.append(step / step.sum(axis=-1, keepdims=True))
        for x in local[:0:-1]:
            step = (x * backward[-1]) @ moves.T
            backward.append(step / step.sum(axis=-1, keepdims=True))
        forward, backward = np.stack(forward), np.stack(backward[::-1])
        share = forward * backward
        d_scores = share / share.sum(axis=-1, keepdims=True)
        ahead = local[1:] * backward[1:]
        pairs = 1 / np.einsum("tbi,ij,tbj->tb", forward[:-1], moves, ahead, optimize=True)
        d_moves = moves * np.einsum("tbi,tbj->ij", forward[:-1] * pairs[..., None], ahead, optimize=True)
        np.subtract.at(d_moves, (wanted[:, :-1], wanted[:, 1:]), 1)
        places, rows = np.indices(wanted.T.shape)
        d_scores[places, rows, wanted.T] -= 1

        d_features = d_scores @ w["output"].T
        d_hidden = np.stack([d_features[..., :UNITS], d_features[::-1, :, UNITS:]], axis=1)
        d_input, d_recurrent = np.zeros_like(w["input"]), np.zeros_like(w["recurrent"])
        d_h = d_c = np.zeros_like(d_hidden[0])
        for t in range(len(states) - 1, -1, -1):
            i, f, o, new, before, cell, last, _ = states[t]
            d_h, squashed = d_h + d_hidden[t], np.tanh(cell)
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate(
                [d_c * new * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2)], axis=-1
            )
            d_recurrent += last.transpose(0, 2, 1) @ d_z
            np.add.at(d_input[0], windows[:, t], d_z[0])
            np.add.at(d_input[1], windows[:, -1 - t], d_z[1])
            d_h, d_c = d_z @ w["recurrent"].transpose(0, 2, 1), d_c * f
        every = {
            "input": d_input,
            "recurrent": d_recurrent,
            "output": np.einsum("tbf,tbl->fl", features, d_scores, optimize=True),
            "bias": d_scores.sum(axis=(0, 1)),
            "transition": d_moves,
        }
        return {k: g / n for k, g in every.items()}

    def fit(self, windows: np.ndarray, wanted: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 1) -> Tagger:
        """Adam over random batches, with a rate that falls to nothing."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(windows), batch)
            for k, g in self._gradients(windows[some], wanted[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                size = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6
                self.weights[k] -= (rate * (1 - step / (steps + 1)) * mean[k] / (1 - 0.9**step) / size).astype(np.float32)
        return self

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """The likeliest legal labels of each window."""
        scores, _ = self._scores(windows)
        moves = np.where(self.illegal[:-1], NEVER, self.weights["transition"])
        best, back = scores[0] + np.where(self.illegal[-1], NEVER, 0), []
        for x in scores[1:]:
            ways = best[:, :, None] + moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + x
        found = [best.argmax(axis=1)]
        for step in reversed(back):
            found.append(step[np.arange(len(windows)), found[-1]])
        return np.stack(found[::-1], axis=1)


def spans(row: np.ndarray) -> list[tuple[int, int, int]]:
    """The spans ``(kind, start, end)`` in a window's labels."""
    change = np.flatnonzero(np.append(True, (row[1:] + row[1:] % 2 != row[:-1] + row[:-1] % 2) | (row[1:] % 2 == 1)))
    ends = np.append(change[1:], len(row))
    return [((int(row[a]) - 1) // 2, int(a), int(b)) for a, b in zip(change, ends) if row[a]]
