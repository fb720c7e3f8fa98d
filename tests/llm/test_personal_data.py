"""All addresses and numbers here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from fieldsales.llm import personal_data
from fieldsales.llm.char_tagger import Tagger, labels, spans
from tests.llm.rows import documents, odd_texts, words

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    found = set()
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(d if i % 2 == 0 else (2 * d) % 10 + (2 * d) // 10 for i, d in enumerate(map(int, digits[::-1])))
            fits = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and total % 10 == 0, 10 <= len(digits) <= 15]
            if fits[kind]:
                found.add((kind, *m.span()))
    return found


def person(rng):
    digits = "".join(rng.choices("0123456789", k=15))
    return rng.choice(
        [
            f"{words(rng, 1)[0].encode('ascii', 'ignore').decode()}x.{rng.randrange(99)}@mail.example.com",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            digits + next(c for c in "0123456789" if personal_data.luhn(digits + c)),
            f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
        ]
    )


def text_with(rng, n=1):
    return " ".join(" ".join([*words(rng, 12), person(rng)]) for _ in range(n)) + " " + " ".join(words(rng, 12))


@pytest.fixture(scope="module")
def tagger():
    rng = random.Random(1)
    x, y = personal_data.examples([text[a:b] for text in (text_with(rng) for _ in range(500)) for a, b in personal_data.windows(text)])
    return Tagger(4).fit(x, y)


def test_usual_notations_match_their_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices(["@", ".", "-", "+", " ", "a", "é", "(", "7", "12", "255", "4111 1111", "b.c"], k=rng.randint(0, 25)))
        assert set(personal_data.base_spans(text)) == plain_spans(text), text


def test_held_out_windows_are_labelled_right(tagger):
    rng = random.Random(2)
    x, y = personal_data.examples([text[a:b] for text in (text_with(rng) for _ in range(200)) for a, b in personal_data.windows(text)], seed=9)
    found, wanted = ([set(spans(row)) for row in rows] for rows in (tagger.tag(x), y))
    both = sum(len(a & b) for a, b in zip(found, wanted))
    assert both >= 0.9 * sum(map(len, wanted)) and both >= 0.9 * sum(map(len, found))


def test_other_notations_are_added_and_other_numbers_left_alone(tagger):
    texts = ["ka lo (614) 555-8001 mi tu re", "ka lo mi 4111.1111.1111.1111 tu re ka", "ka 4111.1111.1111.1112 lo", "am 12.05.2024 um 10:30 fur 1,234.50 ka"]
    found = personal_data.added_spans(texts, [[] for _ in texts], tagger)
    assert [[(personal_data.KINDS[k], text[a:b]) for k, a, b in own] for text, own in zip(texts, found)] == [
        [("phone", "(614) 555-8001")],
        [("card", "4111.1111.1111.1111")],
        [],
        [],
    ]


def test_gradients_match_small_steps():
    rng = np.random.default_rng(1)
    tagger, x, y = Tagger(2), rng.integers(0, 131, (3, 7)), np.array([labels([(1, 2, 5)], 7), labels([(0, 0, 1), (0, 1, 4)], 7), labels([], 7)])
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}

    def loss():
        scores, _ = tagger._scores(x)
        total, moves = scores[0], tagger.weights["transition"]
        for s in scores[1:]:
            total = np.log(np.exp(total[:, :, None] + moves).sum(axis=1)) + s
        own = scores[np.arange(7)[:, None], np.arange(3), y.T].sum(axis=0) + moves[y[:, :-1], y[:, 1:]].sum(axis=1)
        return (np.log(np.exp(total).sum(axis=1)) - own).mean()

    for name, gradient in tagger._gradients(x, y).items():
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        tagger.weights[name][place] += 1e-5
        above = loss()
        tagger.weights[name][place] -= 2e-5
        assert abs((above - loss()) / 2e-5 - gradient[place]) < 1e-4, name
        tagger.weights[name][place] += 1e-5


def test_spans_are_reconciled_over_the_whole_text(tagger):
    assert personal_data.reconciled([(0, 0, 4), (1, 2, 9), (2, 8, 12), (3, 20, 25), (3, 24, 26)], [(0, 25, 30)]) == [(0, 0, 4), (2, 8, 12), (3, 20, 25)]
    assert personal_data.reconciled([(0, 5, 9)], [(1, 0, 6), (1, 1, 2)]) == []
    long = "".join(random.Random(1).choices("0123456789 .-", k=300_000)) + "@" * 1000
    assert all(a < b for _, a, b in personal_data.added_spans([long], [personal_data.base_spans(long)], tagger)[0])


def test_every_document_is_searched_whole(spark, tagger):
    rng = random.Random(8)
    texts = odd_texts() + [text_with(rng, n) for n in (1, 3, 400)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(documents(spark, texts), tagger).collect()}
    for i, text in enumerate(texts):
        base = {(personal_data.KINDS.index(s["kind"]), s["start"], s["end"]) for s in found[i]["base"]}
        assert base == plain_spans(text or "") and set(found[i]["base"]) <= set(found[i]["spans"])
    assert len(found[len(texts) - 1]["base"]) >= 400
    assert personal_data.train(documents(spark, ["nothing", None, "7"])) is None
    assert personal_data.train(documents(spark, [])) is None and personal_data.personal_data(documents(spark, []), None).count() == 0
