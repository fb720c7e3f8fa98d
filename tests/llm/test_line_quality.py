import random
import re
from collections import Counter

from fieldsales.llm.line_quality import clean_documents, quality_verdicts
from tests.llm.rows import documents, odd_texts, words


def plain_counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for _ in range(60):
        few = words(rng, 4)
        texts.append("".join(rng.choice([*few, "# ", "<|", "%"]) + rng.choice([" ", "\n", "  ", "\t", "\r\n"]) for _ in range(rng.randint(0, 80))))
    for r in quality_verdicts(documents(spark, texts)).collect():
        n, chars, symbols, lines, repeats = want = plain_counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (n < 10 or 100 * repeats > 20 * n)


def site(rng):
    """A made-up site: a menu on every page, pages of nothing but shared lines, and copies of one page."""
    shared = [" ".join(words(rng, 12)) for _ in range(6)]
    own = [[" ".join(words(rng, 15)) for _ in range(3)] for _ in range(30)]
    pages = ["\n".join([shared[i % 6], *lines, shared[(i + 1) % 6].replace("k", "K").replace(" ", "  ")]) for i, lines in enumerate(own)]
    menus = ["\n".join(rng.sample(shared, 4)) for _ in range(5)]
    page = [" ".join(words(rng, 15)) for _ in range(8)]
    near = ["\n".join([*page[:k], page[k] + " edited" + str(i), *page[k + 1 :]]) for i in range(40) for k in [i % 8]]
    return pages, menus, near + ["\n".join(page)] * 40


def test_shared_lines_go_and_documents_of_nothing_else_are_rejected(spark):
    pages, menus, copies = site(random.Random(3))
    texts = pages + menus + copies
    docs = documents(spark, texts)
    verdict = {r["doc_id"]: r["kept"] for r in quality_verdicts(docs).collect()}
    assert [verdict[i] for i in range(len(texts))] == [True] * len(pages) + [False] * len(menus) + [True] * len(copies)
    cleaned = {r["doc_id"]: r["text"] for r in clean_documents(docs).collect()}
    assert all(cleaned[i] == "\n".join(text.split("\n")[1:-1]) for i, text in enumerate(pages))
    assert all(cleaned[len(pages) + len(menus) + i] == text for i, text in enumerate(copies))


def test_a_menu_goes_from_any_number_of_short_pages(spark):
    rng = random.Random(4)
    menu = [" ".join(words(rng, 8)) for _ in range(5)]
    stubs = ["\n".join([*menu, " ".join(words(rng, 5))]) for _ in range(100)]
    articles = ["\n".join([*menu, *(" ".join(words(rng, 15)) for _ in range(6))]) for _ in range(90)]
    for texts in (stubs + articles, stubs):
        verdicts = {r["doc_id"]: (r["kept"], r["removed_words"]) for r in quality_verdicts(documents(spark, texts)).collect()}
        assert [verdicts[i] for i in range(len(texts))] == [(i >= len(stubs), 40) for i in range(len(texts))]


def test_hosts_are_counted_apart(spark):
    pages, menus, _ = site(random.Random(3))
    texts = pages + menus
    apart = documents(spark, texts, sources=[None if i % 8 == 0 else f"site{i % 8}" for i in range(len(texts))])
    assert all(r["kept"] for r in quality_verdicts(apart).collect())
    nameless = documents(spark, texts, ids=[None] * len(texts), sources=[None] * len(texts))
    assert sorted(r["kept"] for r in quality_verdicts(nameless).collect()) == [False] * len(menus) + [True] * len(pages)


def test_columns_stay_and_an_empty_table_stays_empty(spark):
    docs = documents(spark, odd_texts())
    assert clean_documents(docs).schema == docs.schema
    assert clean_documents(documents(spark, [])).count() == 0


def test_pages_of_nothing_but_shared_lines_go_and_edited_copies_stay(spark):
    rng = random.Random(7)
    lists, menu = ([" ".join(words(rng, 10)) for _ in range(n)] for n in (20, 6))
    texts = ["\n".join(rng.sample(lists, 6)) for _ in range(300)] + ["\n".join(rng.sample(menu, 4)) for _ in range(100)]
    articles = [[" ".join(words(rng, 12)) for _ in range(20)] for _ in range(3)]
    for i in range(450):
        page = list(articles[i % 3])
        for k in rng.sample(range(20), rng.randint(0, 4)):
            page[k] += f" edited{i}"
        texts.append("\n".join([*page, menu[0]]))
    verdicts = {r["doc_id"]: r["kept"] for r in quality_verdicts(documents(spark, texts)).collect()}
    assert [verdicts[i] for i in range(len(texts))] == [i >= 400 for i in range(len(texts))]
