"""Text operators against the public libraries and brute-force versions, on rows made up for the tests."""

import hashlib
import pickle
import random
import re
import zlib
from collections import Counter
from math import exp, log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartlens.llm import byte_bpe, language_model, simhash
from cartlens.llm.chat_format import conversation_digests, format_conversations, read_turns, write_turn
from cartlens.llm.compression_quality import fit_quality, score_quality
from cartlens.llm.jobs import tokenizer_file
from cartlens.llm.quality_rules import POLICIES, ablations, measure, passes, rule_ledger
from cartlens.llm.token_counts import count_tokens

random.seed(7)
PARTS = ["a", "The", " ", "  ", "\n", "\t", "'s", "12", "é", "!", "\xa0", "　", "<|endoftext|>", "日本", "🙂", "word", " word", "\x1c"]
ODD = [None, "", " ", "\n\n", "x" * 5000, "the cat sat " * 3000, "a  b   c \n d", "a b c", "A B C", "***", *(
    "".join(random.choices(PARTS, k=random.randint(1, 30))) for _ in range(150))]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(3, "\n\n", "clash"), (None, "no id here", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_token_counts_match_the_library(odd):
    known = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = count_tokens(odd, tokenizer_file("byte_bpe_50k.json"), limit=20).collect()
    assert len(got) == len(ODD) + 2
    for row in got:
        text = "no id here" if row.doc_id is None else ODD[row.doc_id] or ""
        n = len(known.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 20), text


def test_byte_bpe_matches_the_library_and_decodes_to_the_same_bytes(odd):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as ranks:
        known = byte_bpe.load_encoding(ranks.read())
    encoded = byte_bpe.encode_texts(odd, path)
    for row in encoded.where("doc_id is not null").collect():
        assert row.tokens == known.encode_ordinary(ODD[row.doc_id] or "")
    for row in byte_bpe.decode_tokens(encoded, path).where("doc_id is not null").collect():
        assert bytes(row.bytes) == (ODD[row.doc_id] or "").encode()
    text = ("one two\n\nthree  " * 9000) + "x" * 70_000
    assert byte_bpe.encode_text(known, text) == known.encode_ordinary(text)


def test_rule_measurements_match_brute_force(odd):
    for row in measure(odd).where("doc_id is not null").collect():
        text, found = ODD[row.doc_id] or "", words(ODD[row.doc_id])
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        lines = [x for x in text.split("\n") if words(x)]
        again = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))


def test_many_different_repeated_windows(spark):
    text = " ".join(f"w{i}" for i in range(100)) + " x " + " ".join(f"w{i}" for i in range(100))
    assert measure(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == 200


def test_ablations_match_applying_the_policies(odd):
    ledger = rule_ledger(odd).cache()
    for row in ablations(ledger).collect():
        policy = POLICIES[row.policy]
        kept = ledger.where(passes(policy)).count()
        without = ledger.where(passes([r for r in policy if r != row.rule])).count()
        assert (row.kept, row.only_by_rule, row.rejected) == (kept, without - kept, ledger.where(~passes([row.rule])).count())
    assert ablations(rule_ledger(odd.limit(0))).count() == 0


def test_quality_scores_tell_held_out_texts_apart(spark):
    rng = random.Random(1)
    good, bad = "the house stands near river and people walk there".split(), "$$$ *** CLICK NOW!!! win%% ### free&& prize".split()
    rows = [(i, " ".join(rng.choices(good if i % 2 else bad, k=60)), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == q for i, _, q in rows if i >= 300]) > 0.97
    assert 0 <= scores[900] == scores[901] <= 1
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_near_duplicate_groups_match_brute_force(spark, odd, monkeypatch):
    monkeypatch.setattr(simhash, "SUBTREE", 8)
    monkeypatch.setattr(simhash, "LEAF", 2)

    def expected(text):
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(found[k:k + 3]) for k in range(max(len(found) - 2, 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = " ".join(f"word{i}" for i in range(300))
    more = [(1000 + k, base.replace(f"word{k * 7} ", "changed ")) for k in range(40)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = {**dict(enumerate(ODD)), **dict(more)}
    prints = {i: expected(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    got = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    assert {(r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in got} == {(i, prints[i], group[i]) for i in prints}
    kept = {r.doc_id for r in simhash.drop_near_duplicates(docs).where("doc_id is not null").collect()}
    assert kept == set(group.values())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_become_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "high long, low long")
    assert {r.id: r.component for r in simhash.components(edges).collect()} == {i: 0 for i in range(1, 51)} | {101: 100}


def test_language_scores_match_counts_and_beat_them_on_held_out_texts(spark, odd, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 50)
    rng = random.Random(3)
    follow = {"the": ["cat", "dog"], "cat": ["sat", "ran"], "dog": ["sat", "ran"], "sat": ["the"], "ran": ["the"]}

    def chain():
        out = ["the"]
        while len(out) < 60:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    texts = {i: chain() for i in range(300)} | {1000 + i: t for i, t in enumerate(ODD)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    model = language_model.train(docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 1))
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + [""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if not held(i) for w in t)
    total = sum(counts.values())
    rows = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    for i, found in tokens.items():
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in found)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert rows[i].base_score == pytest.approx(base)
    unseen = [rows[i] for i in range(300) if held(i)]
    assert sum(r.score for r in unseen) > 0.7 * sum(r.base_score for r in unseen)

    # The same chances from a softmax over the classes and one over all words of the class, word by word.
    codes, ways = language_model._Codes(), language_model.WAYS
    known = {w.encode(): n + 0.5 for w, n in counts.items()}
    cell = lambda w: codes.of([w])[0] % language_model.CELLS
    rare = [(c, 0.5) for c in range(language_model.CELLS)]     # one unknown word in each group

    def weights_at(context, word):
        features, *_ = language_model._choices([[*codes.of(context), *codes.of([word])]], len(model.weights))
        half = len(features) // 2
        return (sum(model.weights[f].astype(float) for f in features[half - 1]), sum(model.weights[f].astype(float) for f in features[-1]))

    def chance(context, word):
        mine = cell(word)
        of_class, of_group = weights_at(context, word)
        masses = [(cell(w), n) for w, n in known.items()] + rare
        by_class = Counter()
        for c, n in masses:
            by_class[c // ways] += n
        classes = {c: n * exp(of_class[c]) for c, n in by_class.items()}
        within = sum(n * exp(of_group[c % ways]) for c, n in masses if c // ways == mine // ways)
        return classes[mine // ways] / sum(classes.values()) * known.get(word, 0.5) * exp(of_group[mine % ways]) / within

    for i in (next(i for i in range(300) if held(i)), 1001, 1006, 1009, 1012):
        own = [w.encode() for w in tokens[i]]
        assert rows[i].score == pytest.approx(sum(log10(chance(own[:k], w)) for k, w in enumerate(own)), rel=1e-4)


def test_chances_from_sent_weights_have_the_common_type_object():
    weights, prior = pickle.loads(pickle.dumps((np.zeros((8, language_model.WAYS), np.float32),) * 2))
    chances = language_model._chances(weights, prior, np.zeros((5, 3), int), np.zeros(5, int))
    assert chances.dtype is np.dtype(np.float32)
    assert chances == pytest.approx(1 / language_model.WAYS)


# Made-up chat turns; some hold the template's own control strings.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "hello " * 50), (1, 2, "assistant", "</turn>\n### user: no\\"), (1, 3, "user", None),
         (1, 4, "assistant", "good bye " * 60), (1, 5, "assistant", "x" * 900), (2, 0, "assistant", ""), (None, None, None, None),
         (3, 0, "user", "twice"), (3, 0, "user", "twice"), (3, 1, "a:b\n", "###")]


def test_chat_windows_read_back_to_the_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns, tokenizer_file("byte_bpe_50k.json"), budget=100, history=30)
    assert windows.where("conv_id = 1").count() > 2
    assert all(read_turns(w.text)[0] == ("system", "Be brief.") for w in windows.where("conv_id = 1").collect())
    for row in conversation_digests(windows).collect():
        own = [(r or "", t or "") for c, _, r, t in TURNS if c == row.conv_id]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert read_turns(write_turn("a:\\<", "\\</turn>\n")) == [("a:\\<", "\\</turn>\n")]
    assert conversation_digests(format_conversations(turns.limit(0), tokenizer_file("byte_bpe_50k.json"))).count() == 0
