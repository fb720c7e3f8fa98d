import random

import numpy as np
import pytest

from fieldsales.llm import decontamination
from fieldsales.llm.decontamination import EDIT_RATE, aligned_edits, contaminated, decontaminate, normalised
from tests.llm.rows import documents, odd_texts, words


def plain_edits(passage, text):
    """The fewest edits that turn the passage into any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


@pytest.mark.parametrize("seed", range(30))
def test_alignment_matches_the_full_table(seed):
    rng = random.Random(seed)
    passage, text = ("".join(rng.choice("ab") for _ in range(n)) for n in (rng.randint(1, 12), rng.randint(0, 15)))
    codes = [np.array([ord(c) for c in s], np.uint32) for s in (passage, text)]
    assert aligned_edits(*codes, -20, 20) == plain_edits(passage, text)


def edited(rng, text, n):
    letters = list(text)
    for _ in range(n):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([[], [rng.choice("xyz")], [letters[at], rng.choice("xyz")]])
    return "".join(letters)


def test_finds_what_a_full_comparison_finds(spark):
    rng = random.Random(8)
    items = [" ".join(words(rng, n)) for n in (3, 12, 20, 40)] + ["Short", None, "aaaaaaaaaaaaaaaaaaaa"]
    texts = odd_texts()[:6] + odd_texts()[7:30] + ["a" * 3000]
    for item in items[1:4]:
        for n in range(0, 16, 2):
            around = [" ".join(words(rng, 30)) for _ in range(2)]
            texts.append(f"{around[0]} {edited(rng, item, n).upper() if n % 4 else edited(rng, item, n)}\n{around[1]}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["edits"] for r in contaminated(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            passage = normalised(item)
            if len(passage) < 10:
                assert (i, k) not in found
                continue
            allowed = min(int(len(passage) * EDIT_RATE), (len(passage) - 10) // 10)
            edits = plain_edits(passage, normalised(text))
            assert ((i, k) in found) == (edits <= allowed), (i, k, edits, allowed)
            assert found.get((i, k), edits) >= edits
    clean = decontaminate(docs, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == sorted(set(range(len(texts))) - {i for i, _ in found})
    assert clean.columns == docs.columns


def test_a_passage_far_into_a_long_text(spark):
    rng = random.Random(1)
    item = " ".join(words(rng, 30))
    text = " ".join(words(rng, 250_000))
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, item)], "item_id bigint, text string")
    row = contaminated(documents(spark, [f"{text} {item} {text}", None], [None, 1]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], r["edits"]) for r in row] == [(None, k, len(text) + 1, 0) for k in (7, 8)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert contaminated(documents(spark, odd_texts()), none).count() == 0
    assert contaminated(documents(spark, []), none).count() == 0


def test_passages_without_an_id_count_and_blocks_add_up(spark, monkeypatch):
    rng = random.Random(9)
    items = [" ".join(words(rng, 20)) for _ in range(12)]
    benchmark = spark.createDataFrame([(None if i % 3 == 0 else i, t) for i, t in enumerate([*items, None])], "item_id bigint, text string")
    docs = documents(spark, [f"{' '.join(words(rng, 9))} {t} {' '.join(words(rng, 9))}" for t in items] + ["clean text", None])
    for chars in (decontamination.PASS_CHARS, 400):
        monkeypatch.setattr(decontamination, "PASS_CHARS", chars)
        found = decontamination.contaminated(docs, benchmark).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found if r["item_id"]) == [(i, i) for i in range(12) if i % 3]
        assert sorted(r["doc_id"] for r in found if r["item_id"] is None) == [0, 3, 6, 9]
        assert sorted(r["doc_id"] for r in decontamination.decontaminate(docs, benchmark).collect()) == [12, 13]
