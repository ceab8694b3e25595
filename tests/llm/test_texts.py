"""The operators that look at one text at a time."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from tripflow.llm import bpe, langid, licences, pages, toxicity
from tripflow.llm.queries import vocabulary_path


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    expected = tokenizers.Tokenizer.from_file(vocabulary_path())
    rng = random.Random(1)
    pieces = [*"aaabbcde  \n\t'sThe inerANé漢0123!?.ß", "<|endoftext|>", "\U0001f600", " the", "ing"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for _ in range(2000)] + ["", None, "a" * 5000, " " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = vocabulary_path()
    found = {r[0]: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for n, text in enumerate(texts):
        assert found[n]["token_ids"] == expected.encode(text or "", add_special_tokens=False).ids
        assert found[n]["text"] == (text or "")


def test_languages_of_unseen_documents_are_found(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    found = langid.predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "12 !?", "en"), (3, "word", None)], "doc_id long, text string, lang string")
    assert {r[0]: r["lang_pred"] for r in langid.predict(odd, langid.fit(docs)).collect() if r[0] < 3} == {1: "und", 2: "und"}
    assert {r["lang_pred"] for r in langid.predict(odd, langid.fit(odd.where("lang is null"))).collect()} == {"und"}


def test_toxic_documents_score_higher(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    found = toxicity.scored_documents(docs, labels)
    assert found.count() == docs.count() and found.where("score between 0 and 1").count() == docs.count()
    means = dict(found.join(labels, "doc_id").groupBy("toxic").agg(F.avg("score")).collect())
    assert means[1] > means[0] + 0.3
    assert toxicity.score(docs, toxicity.fit(docs, labels.where("false"))).where("score >= 0.5").count() == 0


def test_articles_without_what_surrounds_them():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Top</header>
    <div class="cookie-notice">We use cookies, fine.</div><nav><a href="/x">Home</a></nav>
    <article><h1>Name</h1><p>Some text,   with points. More &amp; more.<p>A bit <i>long</i>er, too.</article>
    <section id=comments><p>First! I like it, really, I do, so very much.</p></section><footer>&copy; us</footer></body></html>"""
    assert pages.main_text(page) == "Name Some text, with points. More & more. A bit longer, too."
    assert [pages.main_text(x) for x in (None, "", "<p>", "plain, text.", "<div")] == ["", "", "", "plain, text.", "<div"]


def test_articles_in_several_containers_are_whole():
    parts = [" ".join(f"Part {n} has words, and a point." for _ in range(size)) for n, size in enumerate((5, 15))]
    page = f"<body><nav>Home</nav><main><div>{parts[0]}</div><div>{parts[1]}</div></main><footer>Us</footer></body>"
    assert pages.main_text(page) == " ".join(parts)


PARAGRAPHS = "<p>Some text, with points. More of it, so that it is long enough.</p>" * 2
ARTICLE = " ".join(["Some text, with points. More of it, so that it is long enough."] * 2)


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="has-sidebar">{PARAGRAPHS}<div class="sidebar">Look, here.</div></div>',
        f'<div class="widget">{PARAGRAPHS}</div>',
        f'<form id="aspnetForm"><div><a href="/">Home</a></div><div>{PARAGRAPHS}</div></form>',
        f"<div><p>A teaser, to be read, please.</p></div><article>{PARAGRAPHS}</article>",
        f'<article>{PARAGRAPHS}<div class="comments"><p>{"First, I say. " * 50}</p></div></article>',
    ],
)
def test_marks_and_frames_around_an_article(page):
    assert pages.main_text(f"<body>{page}</body>") == ARTICLE


def test_path_scores_choose_the_text_where_no_tag_names_it():
    page = f"<body><div><a>One</a> <a>Two</a></div><div>{PARAGRAPHS}</div><div><span>Imprint</span></div></body>"
    assert pages.main_text(page) == ARTICLE
    assert pages.main_text(page, threshold=0) == f"{ARTICLE} Imprint"


@pytest.mark.parametrize("piece", ["<b>x", "<div ", '<a "', "<p></q>", "<script>", "<b><p></p>", "<!--", "<"])
def test_broken_markup_takes_linear_time(piece):
    def seconds(times):
        start = time.process_time()
        pages.main_text(piece * times)
        return time.process_time() - start

    assert seconds(40_000) < 16 * max(seconds(5_000), 0.02)  # the square would be 64 times as much


def test_pages_of_a_table(spark):
    html = f"<article>{PARAGRAPHS}</article>"
    rows = spark.createDataFrame([(1, "u", html, 9), (1, "u", html, 9), (None, None, None, 9), (2, "v", "", 9)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, pages.extract(rows).collect()), key=str) == sorted([(1, "u", ARTICLE, len(ARTICLE))] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert pages.extract(rows.where("false")).count() == 0


def test_licences_by_the_order_of_their_sentences():
    assert licences.licences_in("Text.\nLicensed under the Apache License, Version 2.0. More.") == ["Apache-2.0"]
    assert licences.licences_in("All rights reserved.") == ["proprietary"]
    bsd = "All rights reserved.\nRedistribution and use in source and binary forms, with or without modification, are permitted"
    assert licences.licences_in(bsd) == ["BSD"]
    assert licences.licences_in(None) == licences.licences_in("a licence") == []


NOTICES = {
    "Apache-2.0": """Copyright 2020 Someone. All rights reserved.
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "BSD": """All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "CC0-1.0": "Creative Commons Legal Code\n\nCC0 1.0 Universal\n",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "The text is available under the Creative Commons Attribution-ShareAlike 4.0 License;",
}
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
for licence, name, version in [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]:
    NOTICES[licence] = GNU_NOTICE.format(name, version)


@pytest.mark.parametrize("licence", NOTICES)
def test_standard_notices_name_their_licence(licence):
    assert licences.licences_in(f"Some text.\n\n{NOTICES[licence]}\n\nMore text.") == [licence]


def test_documents_may_have_columns_named_like_the_labels(spark):
    rng = random.Random(5)
    # Made-up texts; "grudge" stands for a toxic word.
    rows = [(i, " ".join(rng.choices(["tea", "rain", "book", "lamp"], k=20)) + (" grudge" if i % 4 == 0 else ""), "x", 1) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, toxic string, p int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 2)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in toxicity.scored_documents(docs, labels).collect()}
    assert len(got) == 401 and min(got[i] for i in range(0, 400, 4)) > max(got[i] for i in range(1, 400, 4))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)", ["GPL-2.0", "BSD"]),
        ("It is licensed under the MIT license or the Apache License, Version 2.0", ["MIT", "Apache-2.0"]),
        ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
        ("Dual licensed under the MIT and Apache 2.0 licenses.", ["MIT", "Apache-2.0"]),
        ("This is licensed under the MIT license found in the LICENSE file in the root.", ["MIT"]),
        ("Creative Commons Attribution-ShareAlike License 4.0", ["CC-BY-SA-4.0"]),
        ("This is not licensed under the MIT license.", []),
        ("It isn't licensed under the MIT license or the Apache License, Version 2.0.", []),
        ("It is no longer available under the MIT license.", []),
        ("We compared the MIT license and the Apache License, Version 2.0.", []),
    ],
)
def test_short_joined_and_denied_notices(text, expected):
    assert licences.licences_in(text) == expected


def test_licences_of_a_table(spark):
    docs = spark.createDataFrame([(1, "SPDX-License-Identifier: MIT", 0), (None, None, 0), (2, "", 0)], "doc_id long, text string, licences int")
    assert {r["doc_id"]: r["licences"] for r in licences.scan(docs).collect()} == {1: ["MIT"], None: [], 2: []}
    assert licences.scan(docs.where("false")).count() == 0
