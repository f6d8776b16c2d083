"""Languages, licences, secrets and URL lists. Texts, tokens, hosts and list entries are made up for the tests."""

import datetime as dt
import math
import os
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from propwatch.llm import language, licenses, secret_scan, url_lists
from propwatch.llm.queries import languages


def test_held_out_languages(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = languages(spark, tables).join(known, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100 and np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.98


def test_odd_language_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "fr"), (4, "12 34 !", "en"), (5, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = {r[0]: r for r in language.predict(docs, language.fit(docs)).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["en", "de", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [r["lang_pred"] for r in language.predict(docs, language.fit(docs.limit(0))).collect()] == ["und"] * 5
    one = language.fit(docs.where("lang = 'en'"))
    assert language.predict(docs.limit(0), one).collect() == [] and {r["lang_pred"] for r in language.predict(docs, one).collect()} == {"en", "und"}


def test_decoding_weighs_every_bit_by_its_loss():
    rng = np.random.default_rng(3)
    code, trust = language.codewords(6), rng.random((6, language.codewords(6).shape[1]))
    model = language.LanguageModel(list("abcdef"), code, rng.normal(0, 3, (language.BUCKETS, code.shape[1])), trust)
    for text in (b"the cat", b"der Hund", "où est-il".encode()):
        counts = language.gram_counts(text)
        margins = [sum(n * w for n, w in zip(counts.tolist(), column) if n) / counts.sum() ** 0.5 for column in model.weights.T.tolist()]
        loss = [sum(t * math.log1p(math.exp(-c * m)) for t, c, m in zip(trust[k], code[k].tolist(), margins)) for k in range(6)]
        share = [math.exp(-x) / sum(math.exp(-y) for y in loss) for x in loss]
        assert np.allclose(model.scores(counts), share)


def test_codewords_differ():
    for n in (2, 3, 5, 6, 40):
        code = language.codewords(n)
        assert len({tuple(r) for r in code.tolist()}) == n and (np.abs(code.sum(0)) < n).all()


def test_license_lines(spark):
    mit = licenses.TEMPLATES["MIT"][1]
    texts = [None, "", "Licensed under the Apache License, Version 2.0.", "x\nreleased under the MIT license\n\nLicensed under CC BY-NC 4.0.",
             "A driving licence is needed here. Released under the MIT License. It is good.", "z " * 5000 + mit, mit.replace("granted", "given"),
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [r["licenses"] for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert got[:5] == [[], [], ["Apache-2.0"], ["CC-BY-NC-4.0", "MIT"], ["MIT"]] and got[6:] == [["MIT"], ["GPL-3.0"]]


def test_wrapped_license_notices():
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.MIN_DICE)
    mit, apache = licenses.TEMPLATES["MIT"][1].split(), licenses.TEMPLATES["Apache-2.0"][0]
    wrapped = [" ".join(["#", *mit[i:i + 9]]) for i in range(0, len(mit), 9)]
    got = matcher.notices("\n".join(["# Tools for maps", "#", *wrapped, "#", "# " + apache, "import os"]))
    assert [(n["line"], n["license"]) for n in got] == [(2, "MIT"), (3 + len(wrapped), "Apache-2.0")] and got[0]["dice"] == 1
    assert matcher.notices("\n\n".join(wrapped)) == [] and matcher.notices("license\n" * 3000) == []


def test_notices_as_projects_write_them():
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.MIN_DICE)
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    texts = {gpl: "GPL-3.0", gpl.replace("#", " *").replace("program", "package").replace("version 3", "version 2"): "GPL-2.0",
             "Licensed under the MIT license.": "MIT", "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
             "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1", "Distributed under the GNU General Public License.": "GPL-1.0-or-later",
             "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted, provided that "
             "the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
             "This project is licensed under the Harbour License - see the LICENSE file for details.": None, "Licensed under the Harbour license.": None}
    assert [{n["license"] for n in matcher.notices(t)} for t in texts] == [{name} - {None} for name in texts.values()]


def test_licences_that_begin_alike_and_openings():
    matcher = licenses.Matcher(licenses.TEMPLATES, licenses.MIN_DICE)
    found = lambda text: {n["license"] for n in matcher.notices(text)}
    two = """Copyright (c) 2020, A. Person
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
    third = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    assert found(two) == {"BSD-2-Clause"} and found(two + "\n" + third) == {"BSD-3-Clause"}
    assert found("// SPDX-License-Identifier: MIT OR Apache-2.0") == found("/* SPDX-License-Identifier: (MIT OR Apache-2.0) */") == {"MIT", "Apache-2.0"}
    assert found("MIT License\n\nCopyright (c) 2020") == {"MIT"}
    assert found("      Apache License\n   Version 2.0, January 2004\nhttp://www.apache.org/licenses/\n\nTERMS") == {"Apache-2.0"}
    assert found("GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n") == {"LGPL-3.0"}
    assert found("This work is licensed under a Creative Commons Attribution 4.0 International License, which permits use and sharing.") == {"CC-BY-4.0"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id int, text string, page_id int, url string, fetched_at date, list string, domain string, action string, since date")
    assert licenses.scan(none).collect() == [] and url_lists.judge(none, none).collect() == []
    one = spark.createDataFrame([(1, "http://a.com", dt.date(2024, 1, 1))], "page_id int, url string, fetched_at date")
    assert [r["blocked"] for r in url_lists.judge(one, none).collect()] == [False]


def test_size_bounds_lose_no_template():
    rng, matcher = random.Random(8), licenses.Matcher(licenses.TEMPLATES, 0.6)
    for texts in licenses.TEMPLATES.values():
        for text in texts * 5:
            own = text.split()
            for _ in range(rng.randint(0, 4)):
                own.insert(rng.randrange(len(own)), "more") if rng.random() < 0.5 or len(own) == 1 else own.pop(rng.randrange(len(own)))
            line = licenses.bigrams(" ".join(own))
            dice = max(2 * (line & licenses.bigrams(t)).total() / (line.total() + licenses.bigrams(t).total())
                       for all_of in licenses.TEMPLATES.values() for t in all_of)
            best = matcher.best(" ".join(own))
            assert (best is not None) == (dice >= 0.6) and (best is None or best[1] == dice)
            assert best is None or matcher.marked.search(" ".join(own))


def test_short_and_odd_secrets_are_candidates(spark):
    # All passwords and keys are made up.
    texts = {'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"], "postgres://admin:S3cr3t!pw@db/x": ["S3cr3t!pw"],
             "API_KEY=ab3~Xy9.kk2~Qw8.zz1\nx": ["ab3~Xy9.kk2~Qw8.zz1"], '{"secret": "a b\\"c", "n": 1}': ['a b\\"c'],
             "Server=db;Password=pä$$;Database=x": ["pä$$"], "db_pass: 'x y', then": ["x y"], "<password>p.w</password>": ["p.w"],
             "auth_url = redis://:p@ss@host:1": ["p@ss"], "Authorization: Bearer ab.cd.ef": ["Bearer", "ab.cd.ef"],
             'set_password("hunter2")': ["hunter2"], "See https://a.org:80/x?q=1 and 12:30.": [], "commit 0123456789abcdef0123": ["0123456789abcdef0123"],
             "password: " + "x~" * 20000: ["x~" * 20000], "key:" + "." * 20000 + "a": ["." * 20000 + "a"]}
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, source string")
    found = {i: [] for i in range(len(texts))}
    for r in secret_scan.candidates(docs).orderBy("doc_id", "start").collect():
        found[r["doc_id"]].append(r["value"])
    assert list(found.values()) == list(texts.values())


def test_forest_removes_false_secrets(spark):
    # A session that has observed a query before must still be able to send the forest to its tasks.
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdef0123456789", k=40))
    rows = []
    for i in range(300):
        secret = i % 2
        rows.append((i, f'see token = "{key()}" now' if secret else f"commit {key()} and understandingthesentence", "a/b.py", secret))
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, value int")
    labelled = secret_scan.candidates(docs.where("doc_id < 200")).withColumn("label", F.col("doc_id") % 2)
    model = secret_scan.fit(labelled)
    found = {r["doc_id"] for r in secret_scan.scan(docs.where("doc_id >= 200"), model).collect()}
    assert found == set(range(201, 300, 2))
    odd = spark.createDataFrame([(1, None, None), (2, "", "x")], "doc_id int, text string, source string")
    assert secret_scan.scan(odd, model).collect() == [] and secret_scan.fit(labelled.limit(0)) is None


def test_captures_meet_the_entries_of_their_day(spark):
    rng, start = random.Random(10), dt.date(2024, 1, 1)
    day = lambda: start + dt.timedelta(rng.randrange(500))
    hosts = ["a.com", "b.a.com", "x.b.a.com", "c.org", "192.0.2.1", "[2001:db8::1]", "org", "9.8.7.6.5.4.3.a.com", "z.9.8.7.6.5.4.3.a.com"]
    entries = [(rng.choice("pq"), rng.choice(hosts), rng.choice(["add", "remove"]), day()) for _ in range(60)] + [(None, "a.com", "add", day())]
    urls = [f"https://User@{h.upper()}:80/p?q=//z.com" for h in hosts] + ["nothing", None, "//c.org./x"]
    captures = [(i, rng.choice(urls), day() if i % 20 else None, "x") for i in range(400)]
    got = {r[0]: r for r in url_lists.judge(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at date, list string"),
        spark.createDataFrame(entries, "list string, domain string, action string, since date")).collect()}

    def active(name, domain, on):
        own = [(e[3], e[2] != "remove") for e in entries if e[0] == name and e[1] == domain and e[3] <= on]
        last = max((d for d, _ in own), default=None)
        return bool(own) and all(added for d, added in own if d == last)

    for i, url, on, _ in captures:
        name = (url or "").split("//")[1].split("/")[0].split("@")[-1].removesuffix(":80").lower().rstrip(".") if "//" in (url or "") else None
        above = [h for h in hosts if name and (name == h or name.endswith("." + h))]
        assert got[i]["host"] == name
        assert got[i]["lists"] == [n for n in "pq" if on and any(active(n, h, on) for h in above)]
