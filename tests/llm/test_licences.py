import re

from fieldsales.llm.licences import TEMPLATES, licence_statements
from tests.llm.rows import documents, odd_texts


def pairs(text):
    """Neighbouring words, and whether the second is the last of its line."""
    found = [(w, k) for k, line in enumerate(text.split("\n")) for w in re.split(r"[^\w]+|_", line.lower()) if w]
    return [((a, b), k != after) for (a, _), (b, k), (_, after) in zip(found, found[1:], [*found[2:], ("", None)])]


def plain_statements(text):
    """Every run of words against every wording; of those that overlap, the heaviest stays."""
    here, runs = pairs(text), []
    for name, wording in TEMPLATES:
        length = len(pairs(wording))
        known = {pair for pair, _ in pairs(wording)}
        for i in (i for i, (pair, _) in enumerate(here) if pair in known):
            best = (0, 0, 0)
            for j in range(i, min(len(here), i + length * 3 // 2)):
                if j - i + 1 >= length or here[j][1]:
                    run = {pair for pair, _ in here[i : j + 1]}
                    shared = len(run & known)
                    best = max(best, (2 * shared / (len(run) + len(known)), j, 3 * shared - len(run) - len(known)))
            if best[0] >= 0.8:
                runs.append((best[2], best[0], name, -i, best[1]))
    kept = []
    for run in sorted(runs, reverse=True):
        if all(-run[3] > k[4] or -k[3] > run[4] for k in kept):
            kept.append(run)
    return sorted((name, likeness) for _, likeness, name, _, _ in kept)


def test_statements_match_a_plain_comparison(spark):
    statements = [text for _, text in TEMPLATES]
    texts = [f"Some page.\n{text.upper()}\nMore of it." for text in statements]
    texts += [text.replace("License", "Licence", 1) for text in statements]
    texts += [f"{a} {b}" for a, b in zip(statements, statements[1:])]
    texts += ["rights reserved", "All rights reserved. 2024", "all rights", *odd_texts()]
    found = {}
    for r in licence_statements(documents(spark, texts)).collect():
        found.setdefault(r["doc_id"], []).append((r["licence"], r["likeness"]))
    for i, text in enumerate(texts):
        assert sorted(found.get(i, [])) == plain_statements(text or ""), text


def test_statements_within_a_line_are_found(spark):
    notice = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 100)
    texts = ["Copyright 2024 Acme Inc. All rights reserved.", f"About us. {notice} " + "and more words " * 500 + "All rights reserved. Bye"]
    rows = licence_statements(documents(spark, ["\n".join(["Intro", text]) for text in texts])).collect()
    assert sorted((r["doc_id"], r["passage"], r["licence"], r["likeness"], r["statement"]) for r in rows) == [
        (0, 1, "all-rights-reserved", 1.0, "All rights reserved."),
        (1, 1, "MIT", 1.0, notice),
        (1, 1, "all-rights-reserved", 1.0, "All rights reserved."),
    ]


def test_another_version_is_not_taken_for_a_known_one(spark):
    assert licence_statements(documents(spark, ["It is licensed under the Apache License, Version 1.1, as before."])).count() == 0


def test_each_notice_gets_its_own_licence(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    later = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cc = "This work is licensed under a Creative Commons Attribution"
    notices = [
        ("GPL-2.0", f"This program {free} General Public License {later.format(2)}"),
        ("GPL-3.0", f"Our tool {free} General Public License {later.format(3)}"),
        ("LGPL-2.0", f"This library {free} Library General Public License {later.format(2)}"),
        ("LGPL-2.1", f"This library {free} Lesser General Public License {later.format(2.1)}"),
        ("LGPL-3.0", f"This program {free} Lesser General Public License {later.format(3)}"),
        ("AGPL-3.0", f"This program {free} Affero General Public License {later.format(3)}"),
        ("CC-BY-ND-4.0", f"{cc}-NoDerivatives 4.0 International License."),
        ("CC-BY-NC-SA-3.0", f"{cc}-NonCommercial-ShareAlike 3.0 Unported License."),
        ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
        ("CC0-1.0", "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to this work."),
        *TEMPLATES,
    ]
    texts = [f"About this page: {notice} Read on below." for _, notice in notices]
    found = sorted((r["doc_id"], r["licence"]) for r in licence_statements(documents(spark, texts)).collect())
    assert found == [(i, licence) for i, (licence, _) in enumerate(notices)]


def test_a_wrapped_notice_is_found_as_a_paragraph(spark):
    notice = dict((name, text) for name, text in TEMPLATES)["MIT"]
    wrapped = re.sub(r"((?:\S+ ){8})", r"\1\n", notice)
    rows = licence_statements(documents(spark, [f"Intro\n\n{wrapped}\n \nEnd"])).collect()
    assert [(r["licence"], r["likeness"]) for r in rows] == [("MIT", 1.0)]


def test_nothing_found(spark):
    assert licence_statements(documents(spark, [])).count() == 0
    assert licence_statements(documents(spark, [None, "", "\n\n"], [None, None, 1])).count() == 0


def test_everyday_wordings_are_found(spark):
    wordings = {
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License": "CC-BY-SA-4.0",
        "this project is licensed under the terms of the MIT license, see LICENSE": "MIT",
        "Our code is licensed under the MIT License": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0",
    }
    found = {r["doc_id"]: r["licence"] for r in licence_statements(documents(spark, list(wordings))).collect()}
    assert [found.get(i) for i in range(len(wordings))] == list(wordings.values())
