"""Licence statements in documents, by likeness of their word pairs to licence texts.

Texts are compared as sets of neighbouring words (bigrams) with the Dice
coefficient, twice the shared bigrams over all bigrams of both.  Statements
stand anywhere in a document, so each licence text is compared with runs of words of
about its own length.  Most documents hold too few bigrams of any licence
text to reach the likeness and are passed over after one look.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LIKENESS = 0.8

GNU_LICENCES = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "Affero General Public License", ["3"]),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu() -> Iterator[tuple[str, str]]:
    """The short and the standard notices of the GNU licences."""
    for short, name, versions in GNU_LICENCES:
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            yield licence, f"This work is licensed under the GNU {name}, version {version}."
            for work in ("program", "library"):
                terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
                yield licence, f"{terms} version {version} as published by the Free Software Foundation."
                yield licence, (
                    f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at "
                    "your option) any later version."
                )


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The short and the standard notices of the Creative Commons licences."""
    for terms, name in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            licence = f"CC-{terms}-{version}"
            # Up to version 3.0 it was called NoDerivs, and came before NonCommercial in the first.
            named = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
            if version == "1.0":
                named = named.replace("NonCommercial-NoDerivs", "NoDerivs-NonCommercial")
            yield licence, f"Licensed under CC {terms} {version}."
            yield licence, f"This work is licensed under a Creative Commons {named} {version} {scope} License."
            yield licence, f"Text is available under the Creative Commons {named} {version} License."


#: Licence and wording, one paragraph each: short notices as sites print them, and the paragraphs that identify a licence text.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "This project is licensed under the terms of the Apache License 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to "
        "this software to the public domain worldwide. This software is distributed without any warranty.",
    ),
    *_creative_commons(),
    *_gnu(),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "All rights reserved."),
]


def _words(text: Column) -> Column:
    """Words in lower case, without punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _bigrams(words: Column) -> Column:
    """Hashes of the pairs of neighbouring words, in order."""
    return F.transform(F.slice(words, 2, F.size(words)), lambda word, i: F.xxhash64(F.get(words, i), word))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(pieces: Column) -> Column:
    """The bigrams of ``pieces`` (a word and what follows it): ``at``, ``pair``, where it stood ``before``, and if it ``ends`` a line."""
    words = F.transform(pieces, lambda piece: F.lower(F.regexp_replace(piece, r"[^\p{L}\p{N}]+", "")))
    pairs = _let(words, _bigrams)
    ordered = F.sort_array(F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))))

    def place(rows: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            last = F.get(rows, i - 1)
            before = F.when(last["pair"] == x["pair"], last["at"]).otherwise(-1)
            next_piece = F.get(pieces, x["at"] + 1)
            ends = F.contains(next_piece, F.lit("\n")) | (x["at"] + 2 == F.size(pieces))
            return F.struct(x["at"].alias("at"), x["pair"].alias("pair"), before.alias("before"), ends.alias("ends"))

        return F.sort_array(F.transform(rows, one))

    return _let(ordered, place)


def _runs(places: Column, known: Column, least: float) -> Column:
    """For each start, the run of words most alike to the licence text ``known``, if alike enough.

    A run starts with a bigram of the text.  It is as long as the text at least, or
    ends with its line: a shorter one would leave out the very words that differ, such as a version.
    """
    marked = F.transform(
        places,
        lambda x: F.struct(x["at"].alias("at"), x["before"].alias("before"), x["ends"].alias("ends"), F.array_contains(known["bigrams"], x["pair"]).alias("hit")),
    )

    def best_run(start: Column, marks: Column) -> Column:
        def longer(run: Column, x: Column) -> Column:
            new = x["before"] < start
            size = run["size"] + new.cast("int")
            shared = run["shared"] + (new & x["hit"]).cast("int")
            likeness = 2 * shared / (F.size(known["bigrams"]) + size)
            whole = x["ends"] | (x["at"] - start + 1 >= known["length"])
            best = F.struct(likeness.alias("likeness"), x["at"].alias("last"), (3 * shared - size - F.size(known["bigrams"])).alias("weight"))
            return F.struct(size.alias("size"), shared.alias("shared"), F.when(whole, F.greatest(run["best"], best)).otherwise(run["best"]).alias("best"))

        none = F.struct(F.lit(0.0).alias("likeness"), F.lit(0).alias("last"), F.lit(0).alias("weight"))
        zero = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"), none.alias("best"))
        best = F.aggregate(F.slice(marks, start + 1, known["longest"]), zero, longer, lambda run: run["best"])
        return _let(
            best,
            lambda b: F.struct(
                b["weight"].alias("weight"), b["likeness"].alias("likeness"), known["licence"].alias("licence"), (-start).alias("first"), b["last"].alias("last")
            ),
        )

    def from_hits(marks: Column) -> Column:
        hits = F.transform(F.filter(marks, lambda x: x["hit"]), lambda x: x["at"])
        # Enough bigrams of the text must follow within the longest run.
        starts = _let(hits, lambda ats: F.filter(ats, lambda at, i: F.get(ats, i + known["needed"] - 1) < at + known["longest"]))
        return F.transform(starts, lambda start: best_run(start, marks))

    return F.filter(_let(marked, from_hits), lambda run: run["likeness"] >= least)


def _apart(runs: Column) -> Column:
    """Of runs that overlap, the one that shares most with its licence text and differs least."""
    none = F.filter(runs, lambda run: F.lit(False))
    return F.aggregate(
        F.sort_array(runs, asc=False),
        none,
        lambda kept, run: F.when(
            F.exists(kept, lambda k: (-k["first"] <= run["last"]) & (-run["first"] <= k["last"])), kept
        ).otherwise(F.concat(kept, F.array(run))),
    )


def licence_statements(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = LEAST_LIKENESS
) -> DataFrame:
    """Find licence statements: ``doc_id, passage, licence, likeness, statement``.

    A statement is a run of words anywhere in the text, over line ends too;
    ``passage`` is the line it starts on, from 0.  Statements do not overlap.  ``licence`` is the
    most alike one, of equals the last by name.  Documents without statements
    and null texts give no rows; rows that repeat an id give theirs each.
    ``templates`` are ``(licence, text)`` pairs, sent along with the query.
    """
    known = docs.sparkSession.createDataFrame(list(templates), "licence string, text string")
    known = known.select("licence", _bigrams(_words(F.col("text"))).alias("bigrams")).collect()
    # Dice >= least needs sizes within this factor of each other, and so this share of a text's bigrams.
    factor = (2 - least) / least * (1 + 1e-9)
    texts = F.array(
        *(
            F.struct(
                F.lit(r["licence"]).alias("licence"),
                F.array(*map(F.lit, sorted(set(r["bigrams"])))).alias("bigrams"),
                F.lit(len(r["bigrams"])).alias("length"),
                F.lit(math.floor(len(r["bigrams"]) * factor)).alias("longest"),
                F.lit(math.ceil(len(set(r["bigrams"])) / factor)).alias("needed"),
            )
            for r in known
        )
    )
    every = F.array(*map(F.lit, sorted({pair for r in known for pair in r["bigrams"]})))
    held = F.array_intersect(_let(_words(F.col("text")), _bigrams), every)
    near = _let(held, lambda pairs: F.filter(texts, lambda t: F.size(F.array_intersect(t["bigrams"], pairs)) >= t["needed"]))
    likely = docs.select("doc_id", "text", F.explode(F.array(near)).alias("near")).where(F.size("near") > 0)

    pieces = F.split("text", r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])")

    def statements(pieces: Column) -> Column:
        runs = _let(_places(pieces), lambda places: F.flatten(F.transform("near", lambda t: _runs(places, t, least))))

        def described(run: Column) -> Column:
            text = F.array_join(F.slice(pieces, 1 - run["first"], run["last"] + run["first"] + 2), "")
            return F.struct(
                F.regexp_count(F.array_join(F.slice(pieces, 1, -run["first"]), ""), F.lit("\n")).alias("passage"),
                run["licence"].alias("licence"),
                run["likeness"].alias("likeness"),
                F.regexp_replace(text, r"\s[^\p{L}\p{N}]*$", "").alias("statement"),
            )

        return F.transform(_apart(runs), described)

    return likely.select("doc_id", F.inline(_let(pieces, statements)))
