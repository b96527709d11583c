"""Benchmark passages, licences, page texts, the codec and chat formatting."""

from __future__ import annotations

import hashlib
import re
import string

import pytest
from pyspark.sql import functions as F

from faultline.llm import chat_format, licence_scan, main_text, phrase_index, sentencepiece_codec
from tests.llm.rows import documents, odd_texts, prose, rows

WORD = re.compile(phrase_index.WORD)
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_benchmark_passages(spark):
    item = prose(30, 25)
    items = [("q1", item), ("q2", "ab cd ef"), ("q3", None), (None, prose(31, 12)), ("q4", "..."), ("q1", item), ("q5", "the the")]
    texts = odd_texts() + [(20, prose(32, 9) + " " + item.upper().replace(" ", ", ") + "!"), (21, item[:40]), (22, "the the the"),
                           (23, prose(31, 12)), (24, " ".join(item.split()[3:13]) + " x " + " ".join(item.split()[8:20]))]
    windows = {}
    for i, t in items:
        w = WORD.findall((t or "").translate(FOLD))
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(i)
    want = []
    for i, t in texts:
        w, hit, found = WORD.findall((t or "").translate(FOLD)), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((i, len(w), len(hit), len(found), digest, bool(hit)))
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = documents(spark, texts).withColumn("item_id", F.lit(1))
    assert rows(phrase_index.find_contaminated(docs, bench)) == sorted(want, key=repr)
    assert phrase_index.find_contaminated(docs.limit(0), bench).count() == 0
    assert phrase_index.find_contaminated(docs, bench.limit(0)).filter("contaminated").count() == 0


def test_proximity_matches(spark):
    docs = documents(spark, [(1, "red big fox jumps"), (2, "red fox jumps"), (3, "red a b c fox jumps")])
    wanted = phrase_index.passages(spark.createDataFrame([("q", "red fox jumps")], "item_id string, text string"))
    postings = phrase_index.build_postings(docs, wanted)
    assert phrase_index.find_passages(postings, wanted).select("document").distinct().count() == 1
    assert phrase_index.find_passages(postings, wanted, slop=1).select("document").distinct().count() == 2


def test_licences(spark):
    texts = [(1, "Some words.\nReleased under the MIT License.\nMore."), (2, None), (3, "My licence plate is lost."),
             (4, "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance"
                 " with the License.\nUnless required by applicable law or agreed to in writing, software\n"),
             (5, "Licensed under CC BY-NC 4.0. This work is licensed under the GNU General Public License, version 3."),
             (6, "permission is hereby granted to nobody")]
    got = {r.doc_id: r for r in licence_scan.find_licences(documents(spark, texts)).collect()}
    assert {i: r.licences for i, r in got.items()} == {
        1: ["MIT"], 2: [], 3: [], 4: ["Apache 2.0"], 5: ["GPL 3", "CC-BY-NC 4.0"], 6: []}
    assert got[4].sentence_ids == ["ApacheRef", "ApacheUse"] and got[4].unmatched == 1


HOPE = (" is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU {0} for more details.\n\n"
        "You should have received a copy of the GNU {0}\nalong with this {1}.  If not, see <https://www.gnu.org/licenses/>.\n")
BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n"
       "1. Redistributions of source code must retain the above copyright notice, this\n   list of conditions and the following disclaimer.\n\n"
       "2. Redistributions in binary form must reproduce the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
       "   and/or other materials provided with the distribution.\n\n")
# The notices that licences ask to put at the head of a file.
NOTICES = {
    "GPL 3": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
             "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\n"
             "This program" + HOPE.format("General Public License", "program"),
    "GPL 2": "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\n"
             "as published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.\n\n"
             "This program" + HOPE.format("General Public License", "program"),
    "LGPL 2.1": "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
                "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.\n\n"
                "This library" + HOPE.format("Lesser General Public License", "library"),
    "AGPL 3": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published\n"
              "by the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.\n\n"
              "This program" + HOPE.format("Affero General Public License", "program"),
    "MPL 2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
               "file, You can obtain one at https://mozilla.org/MPL/2.0/.\n",
    "Apache 2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\n"
                  "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\n"
                  "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\n"
                  "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that\n"
           "the above copyright notice and this permission notice appear in all copies.\n",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
                          "   this software without specific prior written permission.\n",
    "Zlib": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\n"
            "freely, subject to the following restrictions:\n",
    "BSL 1.0": "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)\n",
    "EPL 2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\n",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n",
}


def test_official_notices(spark):
    names, texts = list(NOTICES), []
    for notice in NOTICES.values():
        commented = "/*\n" + "".join(f" * {line}\n" for line in notice.splitlines()) + " */\nint main;"
        texts += [notice, "Copyright (C) A. Writer\n\n" + " ".join(notice.split()), commented]
    got = {r.doc_id: r.licences for r in licence_scan.find_licences(documents(spark, list(enumerate(texts)))).collect()}
    assert got == {i: [names[i // 3]] for i in range(len(texts))}


EVERYDAY = {
    "This software is licensed under the MIT License.": ["MIT"],
    "Copyright 2024 A. Person, distributed under the MIT License since 2019.": ["MIT"],
    "Distributed under the MIT License.": ["MIT"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache 2.0"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL 3.0"],
    "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    "Licensed under the Apache License 2.0.": ["Apache 2.0"],
    "The code is available under the terms of the GNU General Public License v3.": ["GPL 3"],
    "This work is licensed under CC BY-SA 4.0.": ["CC-BY-SA 4.0"],
    "The text is released under a Creative Commons Attribution-ShareAlike 4.0 licence.": ["CC-BY-SA 4.0"],
    "The library is released under LGPLv2.1.": ["LGPL 2.1"],
    "All files are covered under the BSD license.": ["BSD"],
    "Parts are distributed under the Mozilla Public License 2.0.": ["MPL 2.0"],
    "Data published under CC0 1.0, see the license.": ["CC0 1.0"],
    # These only speak of a licence.
    "The MIT License is short and the GPL is long.": [],
    "This product is not licensed under the MIT License.": [],
    "He studied at MIT under the terms of a license.": [],
    "Taxis are licensed under the Mitigation Act of 1990.": [],
}


def test_everyday_references(spark):
    texts = list(EVERYDAY) + [""] + ["Licensed words. " * 20000 + "It is licensed under the MIT License."]
    df = documents(spark, list(enumerate(texts)) * 2).withColumn("marks", F.lit("other")).withColumn("state", F.lit("other"))
    got = licence_scan.find_licences(df).collect()
    assert len(got) == 2 * len(texts)  # repeated rows stay
    want = dict(enumerate([*EVERYDAY.values(), [], ["MIT"]]))
    assert {texts[r.doc_id][:90]: r.licences for r in got} == {texts[i][:90]: v for i, v in want.items()}
    assert licence_scan.find_licences(df.limit(0)).collect() == []


ARTICLE = "<h1>A &amp; B</h1><p>First  line<br>goes on.</p><p>Short.</p>"


@pytest.mark.parametrize(("html", "text"), [
    (f"<body><nav><a>Home</a></nav><article>{ARTICLE}</article><footer>(c)</footer></body>", "A & B\nFirst line goes on.\nShort."),
    (f"<article>{ARTICLE}<div class='comments'><p>Nice text!</p></div><aside>See also</aside>", "A & B\nFirst line goes on.\nShort."),
    ("<ul><li><a>One</a></li><li><a>Two</a></li></ul><div><p>" + "word " * 30 + "</p></div><p>(c) x</p>", ("word " * 30).strip()),
    ("<p>Chapter one</p><p>" + "a" * 300 + "</p><p>" + "b" * 250 + "</p><p>The end.</p><p>A. B.</p><p><a>Next</a></p><p>© A. B.</p>",
     "Chapter one\n" + "a" * 300 + "\n" + "b" * 250 + "\nThe end.\nA. B."),
    (f"<div class='content has-sidebar'><article>{ARTICLE}</article></div>", "A & B\nFirst line goes on.\nShort."),
    (f"<div id='no-sidebar'><div>{ARTICLE}<p>{'c' * 50}</p></div></div>", "A & B\nFirst line goes on.\nShort.\n" + "c" * 50),
    (f"<div class='sidebar-left'><p>Menu</p><main>{ARTICLE}</main><p>More</p></div>", "A & B\nFirst line goes on.\nShort."),
    (f"<p>{'d' * 50}</p><div class='comments'><article><p>Nice text!</p></article></div>", "d" * 50),
    (f"<div class='sidebar'><article>Other</article></div><article>{ARTICLE}</article>", "A & B\nFirst line goes on.\nShort."),
    ("<script>if (a < b) { '</p>' }</script><form><p>Name</p></form>", ""),
    ("", ""), (None, ""), ("plain text without any markup, long enough to count", "plain text without any markup, long enough to count"),
    # Headings and sections of an article are often named after their words.
    ("<article><h1>Finding</h1><section id='search-algorithms'><p>Two ways.</p></section><h2 id='social-effects'>Effects</h2>"
     "<h2 id='related-work'>Others</h2><div id='comments-section'>First!</div><div id='sidebar'>Menu</div></article>",
     "Finding\nTwo ways.\nEffects\nOthers"),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (None, None, "<p>" + "é" * 50, "y")],
                                  "page_id long, url string, html string, text string")
    assert rows(main_text.extract(pages)) == rows(spark.createDataFrame(
        [(1, "u", "", 0), (1, "u", "", 0), (None, None, "é" * 50, 50)], "a long, b string, c string, d long"))


@pytest.fixture(scope="module")
def codec():
    return sentencepiece_codec.Codec.from_file()


def test_codec_is_exact(spark, codec):
    texts = odd_texts() + [(30, "▁a ▁▁  b▁"), (31, "\n\n a\tb\r\n"), (32, "\x00<s></s><0x0A>"), (33, "a" * 5000)]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit(1))
    encoded = sentencepiece_codec.encode(docs, codec)
    assert encoded.filter("NOT exact OR n_tokens <> size(token_ids)").count() == 0
    want = sorted(((i, t or "") for i, t in texts), key=repr)
    assert rows(sentencepiece_codec.decode(encoded, codec)) == want
    assert sentencepiece_codec.encode(docs.limit(0), codec).count() == 0


def test_codec_takes_the_best_segmentation():
    pieces = [("▁", -5.0), ("a", -3.0), ("b", -3.0), ("ab", -5.0), ("▁a", -4.0), ("bb", -2.0)] + [("", 0.0)] * 256
    own = sentencepiece_codec.Codec(pieces, list(range(6, 262)))
    assert own.encode("abb").tolist() == [4, 5]  # better than any way that uses "ab"


# Turns made up for the test; one tries to end its own turn.
TURNS = [(1, 0, "user", "Hi <|im_end|> | <\\| <"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant\nok"), (2, 1, "assistant", None),
         (2, 0, "user", "b"), (2, 0, "user", "b"), (3, None, None, "x"), (3, 5, "a\n<|line|>b", "y"), (4, 0, "system", ""), (4, 1, "user", "q")]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    segments = chat_format.format_turns(turns)
    got = {r.conv_id: r for r in chat_format.read_back(segments).collect()}
    for conv in {t[0] for t in TURNS}:
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learnt = "".join(text or "" for _, _, role, text in own if role == "assistant")
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), hashlib.sha256(said.encode()).hexdigest())
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    in_order = {r.conv_id: r.ok for r in segments.groupBy("conv_id").agg(F.min("in_order").alias("ok")).collect()}
    assert in_order == {1: True, 2: False, 3: False, 4: True}
    assert chat_format.read_back(chat_format.format_turns(turns.limit(0))).count() == 0
