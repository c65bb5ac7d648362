"""Corpus operators on small made-up rows, compared with brute force or known answers."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderloom.llm import decontaminate, language, licences, quality, shingle_join, url_filter, vector_search
from orderloom.llm.queries import document_languages, document_quality
from orderloom.llm.words import shingles, words_of


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


def made_up(rng, words, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


@pytest.mark.parametrize("block_texts", [1000, 20])
def test_similar_texts_share_a_class_and_no_link_is_lost(spark, monkeypatch, block_texts):
    rng = random.Random(3)
    base, rows = made_up(rng, 150), [None, "", "?!", "one two", "One, two!", "x " * 9]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8] * 6:
        text = list(base)
        for _ in range(edits):
            text[rng.randrange(len(text))] = rng.choice(["", "new", f"w{rng.randrange(99)}"])
        rows.append(" ".join(text))
    rows += [" ".join(made_up(rng, 80)) for _ in range(40)]
    sets = [set(shingles(row, 5).tolist()) for row in rows]
    root = list(range(len(rows)))
    similar = {(frozenset(a), frozenset(b)) for a in sets for b in sets if a and b and a != b and len(a & b) >= 0.8 * len(a | b)}
    links = [sum(a == one for a, _ in similar) for one in sets]
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    monkeypatch.setattr(shingle_join, "BLOCK_TEXTS", block_texts)
    got = {r.doc_id: (r.class_id, r.links) for r in shingle_join.similar_documents(spark, texts(spark, rows)).collect()}
    assert got == dict(enumerate(zip(root, links)))
    kept = shingle_join.one_of_each_class(spark, texts(spark, rows).withColumn("class_id", F.lit("kept")))
    assert {r.doc_id for r in kept.collect()} == set(root) and kept.columns == ["doc_id", "text", "class_id"]


def test_similarity_join_of_no_documents(spark):
    assert shingle_join.similar_documents(spark, texts(spark, []).filter("false")).count() == 0


@pytest.mark.parametrize("table_bytes", [1 << 20, 200])
def test_benchmark_windows_equal_brute_force(spark, table_bytes):
    rng = random.Random(5)
    items = [" ".join(made_up(rng, n, 6)) for n in (1, 3, 12, 13, 14, 30, 40)] + [None, "", "..."]
    docs = [" ".join(made_up(rng, n, 6)) for n in (0, 1, 5, 50, 400)] + [f"x {items[5].upper()}, y", f"{items[6]}-{items[6]}", None]
    windows = {}
    for k, item in enumerate(items):
        words = words_of(item)
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(str(k))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontaminate.with_benchmark_hits(spark, texts(spark, docs), benchmark, table_bytes=table_bytes).collect():
        words, hit, found = words_of(row.text), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (row.hits["n_words"], sum(s.end - s.start for s in row.hits.spans), row.hits["items"]) == (len(words), len(hit), sorted(found))


def test_url_verdicts(spark):
    wanted = {
        "https://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://b.net/de": ("b.net", "/de", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.example.com/de/#casino": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://casino.org/fr/a": ("casino.org", "/fr/a", "org/fr/", "allow"),
        "http://casino.io/": ("casino.io", "/", None, "block"),
        "http://scasino.io/free": ("scasino.io", "/free", None, "allow"),
        "http://free.io/win-free": ("free.io", "/win-free", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = url_filter.with_url_verdict(spark.createDataFrame([(url,) for url in wanted], "url string")).collect()
    assert {r.url: (r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) for r in rows} == wanted


def test_nearest_vectors_exact_with_factor_one(spark):
    rng = np.random.default_rng(1)
    points = [rng.standard_normal(8).round(2).tolist() for _ in range(300)]
    points[40:60] = [points[0]] * 20
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(points + odd)), "vec_id long, embedding array<double>")
    got = vector_search.nearest(frame.filter("vec_id % 10 = 0"), frame, factor=1.0, shard_vectors=70).collect()
    unit = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    for query in range(0, 300, 10):
        scores = (unit @ unit[query]).round(12)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])] == order
    assert {r.query_id for r in got} == set(range(0, 300, 10))


def test_models_on_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_quality(spark, tables).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    named = document_languages(spark, tables).filter("held_out").join(documents, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_quality_learns_from_wording_alone():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(460)]
    common, telling = words[:400], (words[400:430], words[430:])
    labels = np.array([k % 2 for k in range(800)])
    rows = pd.Series([" ".join(rng.choice(telling[label] if rng.random() < 0.25 else common) for _ in range(80)) for label in labels])
    model = quality.fit_neighbour_vote(quality.term_weights(rows[:600]), labels[:600])
    assert ((model.scores(rows[600:]) > 0.5) == labels[600:]).mean() > 0.95


def test_models_on_odd_rows(spark):
    odd = texts(spark, [None, "", "12 ½ ² !", "a" * 200_000]).withColumn("lang", F.lit(None).cast("string")).withColumn("score", F.lit("own"))
    assert language.train_language(odd) is None
    assert {r.lang_pred for r in language.with_language(spark, odd, None).select("language.*").collect()} == {"und"}
    known = spark.createDataFrame([(k, text, lang) for k, (text, lang) in enumerate([("the thing with it", "en"), ("der die das und", "de")] * 8)], "doc_id long, text string, lang string")
    found = language.with_language(spark, odd, language.train_language(known)).orderBy("doc_id").collect()
    assert [r.language.lang_pred for r in found[:3]] == ["und"] * 3 and found[3].language.lang_pred in ("en", "de")
    labels = known.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    scores = [r.q for r in quality.with_quality(spark, odd, quality.train_quality(known, labels), "q").collect()]
    assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)
    assert quality.train_quality(known, labels.limit(0)) is None


def test_url_weights_from_a_table(spark):
    rng = random.Random(3)
    table = [(f"{a}{b}", rng.choice([0.5, 1.0, 1.5, 3.0])) for a in ("ab", "b", "Cab") for b in ("a", "bc", "9", "c-a")]
    odd = [(None, 1.0), ("", 5.0), ("ab", None), ("aba", 0.25), ("zero", 0.0), ("nan", float("nan"))]
    vocabulary = url_filter.read_vocabulary(spark.createDataFrame(table + odd, "term string, weight double"))
    assert vocabulary == {term.lower(): weight for term, weight in table}
    with pytest.raises(ValueError):
        url_filter.read_vocabulary(spark.createDataFrame(table, "term string, weight double"), most_bytes=10)
    urls = ["http://" + "".join(rng.choice(["aba", "bbc", "b9", "CABa", "bc-a", "-", "/", ".", "a"]) for _ in range(9)) for _ in range(400)] + ["", "-b9" * 100_000]
    wanted = {}
    for url in urls:
        found = [weight for term, weight in vocabulary.items() if re.search(f"(?<![a-z0-9]){re.escape(term)}(?![a-z0-9])", url.lower())]
        wanted[url] = (sum(found), "block" if sum(found) >= 2 else "allow")
    assert {verdict for _, verdict in wanted.values()} == {"allow", "block"}
    pages = spark.createDataFrame([(url, "own") for url in urls], "url string, judged string")
    rows = url_filter.with_url_verdict(pages, rules=(), vocabulary=vocabulary).collect()
    assert {row.url: (row.judged.weight, row.judged.verdict) for row in rows} == wanted
    assert url_filter.with_url_verdict(pages.limit(0)).count() == 0


def test_licence_families(spark):
    lines = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.", "She has a driving licence.", "The licence was lost in the night."]
    rows = texts(spark, [*lines, "first\n" + lines[1] + "\n\n" + lines[0], None, ""] + [f"some harmless line about {word}" for word in ("trees", "rivers", "music", "bread", "roads", "tea")])
    found = licences.with_licences(rows, licences.train_licences(spark, rows)).orderBy("doc_id").collect()
    families = [[one.family for one in row.licences] for row in found]
    assert families == [["apache-2.0"], ["mit"], ["gpl-3.0"], ["cc-by-nc"], [], [], ["mit", "apache-2.0"]] + [[]] * 8


def test_licence_titles_bodies_and_wrapped_notices(spark):
    gpl = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    wanted = {
        "The MIT License (MIT)\n\nCopyright (c) 2020": ["mit"],
        "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/": ["apache-2.0"],
        "Mozilla Public License Version 2.0\n====": ["mpl-2.0"],
        gpl.format("", 3): ["gpl-3.0"],
        gpl.format("", 2): ["gpl-2.0"],
        gpl.format("Lesser ", 3): ["lgpl"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights": ["mit"],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:": ["bsd"],
        "Text is available under CC BY-SA 4.0": ["cc-by-sa"],
        "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.": ["apache-2.0", "mit"],
    }
    rows = texts(spark, [*wanted] + [f"some harmless line about {word}" for word in ("trees", "rivers", "music", "bread", "roads", "tea")])
    found = licences.with_licences(rows, licences.train_licences(spark, rows)).orderBy("doc_id").collect()
    assert {row.text: [one.family for one in row.licences] for row in found[: len(wanted)]} == wanted
    assert not any(row.licences for row in found[len(wanted) :])


def test_short_licence_notices(spark):
    wanted = {
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
        "License: MIT": ["mit"],
        "licensed under GPL v3": ["gpl-3.0"],
        "Available under the Apache License, Version 2.0 or MIT license": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: AGPL-3.0-or-later": ["agpl-3.0"],
        "licensed under the GNU Affero General Public License, version 3": ["agpl-3.0"],
        "ISC License": ["isc"],
        "This program is made available under the terms of the Eclipse Public License 2.0": ["epl-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["bsl-1.0"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "Released under the MIT Licence": ["mit"],
        "Not licensed under the MIT License": [],
        "It is no longer licensed under GPL v2 but under the Apache License 2.0.": ["apache-2.0"],
        "License: see below": [],
        "": [],
    }
    rows = texts(spark, [*wanted, None, "word " * 200_000 + "MIT License"] + [f"some harmless line about {word}" for word in ("trees", "rivers", "music", "bread", "roads", "tea")])
    rows = rows.withColumn("licences", F.lit("own"))
    model = licences.train_licences(spark, rows)
    found = licences.with_licences(rows, model).orderBy("doc_id").collect()
    assert {row.text: [one.family for one in row.licences] for row in found[: len(wanted)]} == wanted
    assert [[one.family for one in row.licences] for row in found[len(wanted) :]] == [[], ["mit"]] + [[]] * 6
    assert licences.with_licences(rows.limit(0), model).count() == 0


def test_ties_of_one_direction_go_to_the_smallest_ids(spark):
    direction = np.array([3.0, -1.0, 2.0, 0.7])
    rows = [(k, (direction * (1 + (k * 7) % 40) / 3).tolist()) for k in range(1, 41)] + [(50, direction.tolist())]
    frame = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest(frame.filter("vec_id = 50"), frame, shard_vectors=15).orderBy("rank").collect()
    assert [row.vec_id for row in found] == [1, 2, 3, 4, 5]


def test_recall_of_the_relaxed_search(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    asked = frame.filter("vec_id % 5 = 0")
    relaxed, exact = (set(map(tuple, vector_search.nearest(asked, frame, factor=factor).select("query_id", "vec_id").collect())) for factor in (vector_search.FACTOR, 1.0))
    assert len(relaxed & exact) >= 0.9 * len(exact)


def test_vector_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    some = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert vector_search.nearest(none, some).count() == vector_search.nearest(some, none).count() == vector_search.nearest(some, some).count() == 0


def test_quality_of_no_documents(spark):
    none = texts(spark, []).filter("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.with_quality(spark, none, quality.train_quality(none, labels)).count() == 0
