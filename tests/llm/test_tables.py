"""Vector search, mixing, licences and the pipeline, on rows made up for the tests."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import licenses, vector_search
from cartlens.llm.licenses import scan_licenses
from cartlens.llm.mixing import mixing_rates, repeat_documents
from cartlens.llm.simhash import drop_near_duplicates


@pytest.mark.parametrize("ring", [3, 4096])
def test_top_k_matches_brute_force(spark, monkeypatch, ring):
    monkeypatch.setattr(vector_search, "RING", ring)
    rng = np.random.default_rng(0)
    vectors = np.vstack([rng.integers(-9, 9, (60, 5)), np.tile([1, 2, 3, 4, 5], (20, 1)), np.zeros((2, 5), int)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[3], (None, [1] * 5), (500, None)], "id long, vector array<long>")
    got = vector_search.top_k(table, F.col("id") % 10 == 0, k=4, pivots=5).collect()
    expected = set()
    for q in range(0, len(vectors), 10):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:4]
        expected |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_unusable_vectors_are_told_apart(spark):
    rows = spark.createDataFrame([([1.0],), ([None],), ([float("nan")],), ([float("-inf")],), (None,)], "v array<double>")
    assert [r[0] for r in rows.select(vector_search.usable(F.col("v"))).collect()] == [True, False, False, False, False]


def test_mixing_meets_the_target_shares(spark):
    said = {"en": "the house of the man and the dog ", "de": "das haus und der hund der frau "}
    rows = [(i, said["en" if i % 3 else "de"] * (1 + i % 5), "x") for i in range(600)] + [(700, None, "x"), (None, "the", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(i, "en" if i % 3 else "de") for i in range(100)] + [(7, None)], "doc_id long, domain string")
    rates = mixing_rates(docs, labels, {"en": 0.5, "de": 0.5, "fr": 0.1}).cache()
    assert rates.count() == len(rows) and rates.where("rate < 0").count() == 0
    mass = {r.domain: r.t for r in rates.groupBy("domain").agg(F.sum(F.col("n_tokens") * F.col("rate")).alias("t")).collect()}
    assert mass["en"] == pytest.approx(mass["de"], rel=0.02)
    repeated = repeat_documents(docs, rates)
    assert repeated.columns == docs.columns
    assert repeated.count() == rates.where("doc_id is not null").agg(F.sum("copies")).first()[0] + 1
    assert mixing_rates(docs.limit(0).union(docs.limit(600)), labels, {"en": 1.0}).count() == 600


def test_every_word_tells_the_domain_whatever_its_case_and_surroundings(spark):
    said = {"en": "the house of the man and the dog | a garden behind trees", "de": "das haus und der hund der frau hinter einem garten"}
    rows = [(i, said["en" if i % 2 else "de"]) for i in range(40)] + [
        (100, "THE HOUSE"), (101, "haus\nhund\nfrau"), (102, "(trees), \"behind\"!"), (103, "| hund | haus |\n" * 500), (104, "zzz " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, "en" if i % 2 else "de") for i in range(40)], "doc_id long, domain string")
    found = {r.doc_id: r for r in mixing_rates(docs, labels, {"en": 0.5, "de": 0.5}).where("doc_id >= 100").collect()}
    assert [found[i].domain for i in range(100, 104)] == ["en", "de", "en", "de"]
    assert min(found[i].chance for i in range(100, 104)) > 0.6
    assert found[104].chance == pytest.approx(0.5) and found[104].n_tokens == 5000


def test_without_labelled_documents_all_rates_are_one(spark):
    docs = spark.createDataFrame([(1, "the house"), (2, None), (None, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(9, "en"), (1, None)], "doc_id long, domain string")
    rates = mixing_rates(docs, labels, {"en": 1.0})
    assert {tuple(r) for r in rates.collect()} == {(1, 2, None, None, 1.0, 1), (2, 0, None, None, 1.0, 1), (None, 3, None, None, 1.0, 1)}
    assert repeat_documents(docs, rates).count() == 3
    assert mixing_rates(spark.createDataFrame([], docs.schema), labels, {"en": 1.0}).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = "a garden behind the old house", "seven ships sail to the north", "nobody reads this long letter"
    docs = spark.createDataFrame([(1, one), (5, one), (5, two), (7, two), (8, three), (8, three), (None, three), (None, "x y z"), (None, "x y z")],
                                 "doc_id long, text string")
    kept = sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str)
    assert kept == [(1, one), (5, two), (8, three), (None, "x y z")]


def test_licences_come_from_the_notice_or_the_nearest_directory(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0"
    files = spark.createDataFrame([
        ("LICENSE", mit), ("src/a.c", "int x;"), ("src/lib/COPYING", apache), ("src/lib/deep/b.c", None), ("src/c.c", f"code\n// {apache}\nmore"),
        ("src/lib/d.c", "our licensing department sells everything it can"), (None, mit), ("src/a.c", "int x;")], "path string, text string")
    got = {(r.path, r.license, r.inherited_from) for r in scan_licenses(files).collect()}
    assert got == {("LICENSE", "MIT", None), ("src/a.c", "MIT", ""), ("src/lib/COPYING", "Apache-2.0", None),
                   ("src/lib/deep/b.c", "Apache-2.0", "src/lib"), ("src/c.c", "Apache-2.0", None),
                   ("src/lib/d.c", "Apache-2.0", "src/lib"), (None, None, None)}
    assert scan_licenses(files.limit(0)).count() == 0


def test_full_licence_texts_and_file_headers_are_found(spark):
    mit = """The MIT License (MIT)

Copyright (c) 2014 The Example Project Developers

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    apache = """/*
 * Copyright 2019 The Example Authors. All rights reserved.
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
int x;"""
    gpl2 = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""
    texts = {p.stem: p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").iterdir()}
    rows = [(f"{name}/COPYING", text, name) for name, text in texts.items()] + [
        ("m/LICENSE", mit, "MIT"), ("m/deep/a.c", "int x;", "MIT"), ("m.c", f"/*\n{mit}\n*/\nint x;", "MIT"), ("a.c", apache, "Apache-2.0"),
        ("g.py", gpl2, "GPL-2.0"), ("s.c", "// Copyright 2020 Someone\n// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("t.c", "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note */", "GPL-2.0 WITH Linux-syscall-note"),
        ("none/LICENSE", "All rights reserved. Nobody may use this without a license from the company.", None)]
    files = spark.createDataFrame(rows, "path string, text string, expected string")
    assert {r.path: r.license for r in scan_licenses(files).collect()} == {path: expected for path, _, expected in rows}


def test_pipeline_keeps_the_columns_and_drops_copies(spark, odd_dir):
    docs = whole = spark.read.parquet(f"{odd_dir}/documents.parquet")
    good = spark.read.parquet(f"{odd_dir}/labels.parquet").where("quality = 1").select("doc_id")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert 0 < stage(spark, whole, odd_dir).count() < whole.count()
        before, docs = docs, stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= kept
        if name == "quality classifier":  # the rules have left no bad document here, so no good one may go
            assert docs.join(good, "doc_id", "left_semi").count() == before.join(good, "doc_id", "left_semi").count()
        kept = docs.count()
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    mixed = corpus_pipeline.mix_languages(spark, docs, odd_dir)
    assert mixed.columns == columns and mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert corpus_pipeline.encode(spark, docs, odd_dir).where(F.size("tokens") == 0).count() == 0
