"""Runs of repeated words, word encoding and dataset manifests against brute-force versions and the public library."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import word_bpe
from cartlens.llm.jobs import tokenizer_file
from cartlens.llm.merkle import folded, manifest, record_digest, siblings_digest
from cartlens.llm.periodic_runs import find_runs, run_report, runs_of


def brute_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + q >= max(least, 2 * q) and i > start:
                    found.setdefault((start, i - start + q), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            period = rng.randint(1, 9)
            words = [words[i % period] if i > 3 and period < len(words) else w for i, w in enumerate(words)]
        for least in (12, 3):
            assert runs_of(words, least) == brute_runs(words, least)


def test_very_long_texts_have_their_runs_found():
    assert runs_of([b"a"] * 200_000) == [(0, 200_000, 1)]
    phrases = [w for i in range(20_000) for w in b"one two three four five six seven".split() + [b"%d" % i]]
    assert runs_of(phrases) == []


def test_repeats_are_collapsed_to_one_period(spark):
    rows = [(1, "x " + "a b c " * 5 + "\n y"), (2, None), (3, " "), (4, "plain words"), (4, "plain words"), (None, "z " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = find_runs(docs)
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == [(0, [(0, 30, 1)], "z"), (1, [(1, 15, 3)], "x a b c y"), (2, [], ""), (3, [], ""), (4, [], "plain words"), (4, [], "plain words")]
    one = run_report(found).where("doc_id = 1").first()
    assert tuple(one) == (1, 1, 1, 15, 3, 5000, hashlib.sha256(b"1,15,3\n").hexdigest(), hashlib.sha256(b"x a b c y").hexdigest())
    assert run_report(found).where("doc_id = 3").first().start is None
    assert find_runs(docs.limit(0)).count() == 0


PARTS = ["a", "The", " ", "  ", "\n", "'s", "12", "é", "é", "!", "\xa0", "　", "<|endoftext|>", "日本", "🙂", "qz", "zxqj", "word", " Σας", "İ", "\x1c", "</w>"]


def test_word_encoding_matches_the_library(spark, monkeypatch):
    monkeypatch.setattr(word_bpe, "REMEMBERED", 50)
    rng = random.Random(2)
    texts = [None, "", " \n", "x" * 30_000, "the cat " * 5000, *("".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(300))]
    docs = spark.createDataFrame([*enumerate(texts), (0, None), (None, "no id")], "doc_id long, text string").withColumn("tokens", F.lit("clash"))
    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    encoded = word_bpe.encode_words(docs, path)
    rows = encoded.withColumn("decoded", word_bpe.decoded_words(F.col("tokens"), path)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        ids = known.encode(text, add_special_tokens=False).ids
        assert row.tokens == ids, text
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_words(docs.limit(0), path).count() == 0


def test_words_are_cut_where_no_token_reaches_across():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        encoder = word_bpe.FragmentEncoder(file.read())
    assert encoder.fragments("theqzend") == ["theq", "zend"]
    assert encoder.fragments("the") == ["the"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(digests, arity):
    while len(digests) > 1:
        digests = [digest(*digests[i:i + arity]) for i in range(0, len(digests), arity)]
    return digests[0]


@pytest.mark.parametrize("arity", [2, 8])
def test_manifest_matches_a_plain_tree_and_shows_changed_rows(spark, arity):
    rows = [("a", i, f"text {i}") for i in range(75)] + [(None, 7, None), ("b", None, "x"), ("b", 3, "y"), ("b", 3, "y"), ("", 1, "z")]
    table = spark.createDataFrame(rows, "kind string, id long, text string")
    leaves = table.select("kind", "id", record_digest(F.col("id"), F.col("text")).alias("leaf")).withColumn("root", F.lit("clash"))
    got = manifest(leaves, "kind", "id", "leaf", arity).withColumn("again", folded(F.col("leaf"), F.col("path"))) \
        .withColumn("other", folded(F.sha2(F.lit("changed"), 256), F.col("path"))).withColumn("proof", siblings_digest(F.col("path"))).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for kind, i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0)):
        groups.setdefault(kind, []).append(digest(field(i), field(text)))
    subroots = {kind: root_of(found, arity) for kind, found in groups.items()}
    root = root_of(list(subroots.values()), arity)
    assert sorted(r.leaf for r in got) == sorted(leaf for found in groups.values() for leaf in found)
    assert all((r.subroot, r.root, r.again) == (subroots[r.kind], root, root) and r.other != root for r in got)
    lone = next(r for r in got if r.kind is None)
    assert lone.leaf == lone.subroot and lone.proof == digest(*(p for step in lone.path for p in (step.before.hex(), step.after.hex())))


def test_manifests_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([("a", 1, digest("x"))], "kind string, id long, leaf string")
    row = manifest(one, "kind", "id", "leaf").first()
    assert row.root == row.subroot == row.leaf and row.path == []
    assert manifest(one.limit(0), "kind", "id", "leaf").count() == 0
