"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns find the usual notations.  A character tagger learns from what they find, rewritten in
other notations, and adds spans that the patterns miss.  It reads windows around digits and
at signs, as all four kinds hold one.  Windows overlap; the spans found in them are
reconciled over the whole text, and each must also pass the checks of its kind.
"""

from __future__ import annotations

import heapq
import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.llm.char_tagger import Tagger, labels, spans, symbols

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
Span = tuple[int, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
CALL = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: What the tagger's own spans may look like.
OTHER_FORMS = {
    EMAIL: re.compile(r"[^\s@]+(?:@| ?[\[(]at[\])] ?)\w[\w-]*(?:\.\w[\w-]*)+"),
    CARD: re.compile(r"[0-9]+(?:[\x20./_-][0-9]+)*"),
    PHONE: re.compile(r"\(?[0-9][\x20()./0-9-]+[0-9]"),
}

SIGN = re.compile(r"[0-9@]|[\[(]at[\])]")
#: Characters read before and after a digit or sign, and the windows that longer stretches are cut into.
MARGIN = 20
WINDOW = 80
STEP = 40
WINDOWS_AT_ONCE = 1024
#: Windows of the corpus that the tagger is trained on: those with the smallest hashes.
TRAINING_WINDOWS = 1500


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: int, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == IP:
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    if kind == CARD:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == EMAIL or 10 <= len(digits) <= 15


def notations(text: str) -> list[Span]:
    """All ``(kind, start, end)`` in one of the usual notations, whatever their digits say; leftmost first in each kind."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((EMAIL, start, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    for run in DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + len(".".join(parts[i : i + 4]))
            found.append((IP, start, end))
            start = end + 1
    found += [(CARD, *m.span()) for m in DIGITS.finditer(text)]
    return found + [(PHONE, *m.span()) for m in CALL.finditer(text)]


def base_spans(text: str) -> list[Span]:
    """The spans in usual notations that pass the checks of their kind."""
    return [(kind, a, b) for kind, a, b in notations(text) if valid(kind, text[a:b])]


def windows(text: str) -> Iterator[tuple[int, int]]:
    """Where the windows around digits and signs lie in a text."""
    begin = end = -1
    for sign in SIGN.finditer(text):
        if end >= 0 and sign.start() - MARGIN > end:
            yield from _cut(begin, min(end, len(text)))
            begin = -1
        begin = max(sign.start() - MARGIN, 0) if begin < 0 else begin
        end = sign.end() + MARGIN
    if end >= 0:
        yield from _cut(begin, min(end, len(text)))


def _cut(begin: int, end: int) -> Iterator[tuple[int, int]]:
    while end - begin > WINDOW:
        yield begin, begin + WINDOW
        begin += STEP
    yield begin, end


def reconciled(found: list[Span], fixed: list[Span]) -> list[Span]:
    """The spans that cover most characters without overlapping each other or a fixed one."""
    taken = sorted((a, b) for _, a, b in fixed)
    latest = np.maximum.accumulate([b for _, b in taken]) if taken else []
    free = []
    for kind, a, b in sorted(set(found), key=lambda s: (s[2], s[1], s[0])):
        before = bisect_right(taken, (b - 1, 1 << 60))
        if not before or latest[before - 1] <= a:
            free.append((kind, a, b))
    ends, best, chosen = [b for *_, b in free], [0], []
    for i, (_, a, b) in enumerate(free):
        fits = bisect_right(ends, a, 0, i)
        chosen.append(fits if best[fits] + b - a > best[i] else -1)
        best.append(max(best[fits] + b - a, best[i]))
    kept, i = [], len(free) - 1
    while i >= 0:
        if chosen[i] >= 0:
            kept.append(free[i])
        i = (chosen[i] if chosen[i] >= 0 else i) - 1
    return kept[::-1]


# Training


def _rewritten(kind: int, value: str, rng: random.Random) -> str:
    """A value in some notation, often one that the patterns do not know."""
    digits = re.sub("[^0-9]", "", value)
    if kind == EMAIL:
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(4)]
        name = rng.choice([value.split("@")[0], words[0], f"{words[0]}.{words[1]}", f"{words[0]}_{rng.randrange(100)}"])
        return name + rng.choice(["@", "@", "(at)", " (at) ", "[at]", " [at] "]) + rng.choice([value.split("@")[1], f"{words[2]}.{words[3][:3]}"])
    if kind == CARD and 14 <= len(digits) <= 19:
        return rng.choice(["", " ", "-", ".", "/"]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == PHONE and len(digits) >= 10:
        area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return rng.choice([value, f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}/{first}{last}", f"00{digits[:-10] or 1} {area} {first} {last}"])
    return value


def _other_number(kind: int, value: str, rng: random.Random) -> str:
    """In place of a value: a date, price, version or other number that is not personal."""
    n = rng.randrange
    return rng.choice(
        [f"{n(1, 29)}.{n(1, 13)}.{n(1950, 2040)}", f"{n(1950, 2040)}-{n(10, 13)}-{n(10, 29)}", f"{n(24)}:{n(10, 60)}", f"{n(1, 999)},{n(100, 999)}.{n(10, 99)}"]
        + [f"v{n(9)}.{n(30)}.{n(30)}", f"978-{n(10)}-{n(100, 999)}-{n(10000, 99999)}-{n(10)}", f"No. {n(10**6, 10**9)}", f"{n(10)}%", f"{n(16**12):x}"]
    )


def examples(texts: list[str], seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows with their labels: each text as it is, with its data in other notations, and with other numbers instead."""
    rng, rows = random.Random(seed), []
    for text in texts:
        known: list[Span] = []
        for kind, a, b in notations(text):
            number = len(re.sub("[^0-9]", "", text[a:b]))
            if (kind != CARD or 14 <= number <= 19) and (kind != PHONE or 10 <= number <= 15) and all(b <= x or a >= y for _, x, y in known):
                known.append((kind, a, b))
        rows.append((text, known))
        for write in (_rewritten, _rewritten, _other_number):
            new, marked, at = "", [], 0
            for kind, a, b in sorted(known, key=lambda s: s[1]):
                new += text[at:a]
                value = write(kind, text[a:b], rng)
                if write is _rewritten:
                    marked.append((kind, len(new), len(new) + len(value)))
                new, at = new + value, b
            if known:
                rows.append((new + text[at:], marked))
    kept = [(symbols(text, WINDOW), labels([s for s in marked if s[2] <= WINDOW], WINDOW)) for text, marked in rows]
    return np.array([x for x, _ in kept]).reshape(-1, WINDOW), np.array([y for _, y in kept]).reshape(-1, WINDOW)


def _sample(docs: DataFrame, size: int) -> list[str]:
    """The windows with the smallest hashes among all distinct windows of all documents."""

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: set[tuple[int, str]] = set()
        for batch in batches:
            found = {text[a:b] for text in batch["text"].to_pylist() if text for a, b in windows(text)}
            kept = set(heapq.nsmallest(size, kept | {(xxhash.xxh3_64_intdigest(w.encode("utf-8", "replace")) >> 1, w) for w in found}))
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in kept], pa.int64()), pa.array([w for _, w in kept], pa.string())], ["hash", "window"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(smallest, "hash bigint, window string")
    return [r["window"] for r in rows.distinct().orderBy("hash", "window").limit(size).collect()]


def train(docs: DataFrame, size: int = TRAINING_WINDOWS) -> Tagger | None:
    """A tagger trained on at most ``size`` windows of the documents; none if they hold no personal data."""
    x, y = examples(_sample(docs, size))
    return Tagger(len(KINDS)).fit(x, y) if y.any() else None


# Finding


def added_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """For each text, the spans that the tagger finds beside the known ones."""
    places = [(i, a, b) for i, text in enumerate(texts) for a, b in windows(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for at in range(0, len(places), WINDOWS_AT_ONCE):
        some = places[at : at + WINDOWS_AT_ONCE]
        for (i, begin, end), row in zip(some, tagger.tag(np.array([symbols(texts[i][a:b], WINDOW) for i, a, b in some]))):
            for kind, a, b in spans(row):
                a, b, text = begin + a, min(begin + b, end), texts[i]
                form = OTHER_FORMS.get(kind)
                within = text[a - 1 : a].isalnum() or text[b : b + 1].isalnum()
                if form and not within and form.fullmatch(text, a, b) and valid(kind, text[a:b]):
                    found[i].append((kind, a, b))
    return [reconciled(own, fixed) for own, fixed in zip(found, known)]


def personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The personal data in each document: ``doc_id``, ``base`` (usual notations) and ``spans`` (all).

    Both are arrays of ``kind, start, end`` in characters, by start and then in the order of ``KINDS``.  A null
    or empty text has none.  Every row is searched by itself, whatever its id.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            base = [base_spans(text) for text in texts]
            more = added_spans(texts, base, tagger) if tagger else [[] for _ in texts]
            columns = [
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(own, key=lambda s: (s[1], s[0]))] for own in found], kind)
                for found in (base, [a + b for a, b in zip(base, more)])
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "base", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(find, f"doc_id bigint, base {SPANS}, spans {SPANS}")
