"""A maximum-entropy language model over hashed context features, and its score for whole texts.

A word's probability is that of its class in its context times that of the word
in its class, and both are softmaxes over the same three context features: the
word before, the word before that (a skip feature), and the classes of both.
Weights are rows of one hashed table.  The words of a class start from their
counts over all training texts and share their context weights in groups, so
the softmax over all words of a class needs one term for each group only.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import slices, with_text
from cartlens.session import ensure_checkpoint_dir

#: Word classes, and groups of words with common weights in each class.
WAYS = 32
CELLS = WAYS * WAYS
#: Multiplier that spreads context features over the rows of weights (2**64 over the golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Choices computed at once, and bytes of text taken apart at once.
STEP, TEXT_BYTES = 1 << 12, 2 << 20
#: Passes of gradient updates; each reads its own share of the training texts.
ROUNDS = 3
#: Choices by the present model that are added to those seen at a row of weights, so that few texts move it little.
PRIOR_CHOICES = 64
#: No weight is further from 0, so that the exponential of a choice's three weights stays within single precision.
LARGEST_WEIGHT = 20
#: Words that make up at least one in so many tokens, and so are no more than that, are looked up inside the tasks.
COMMON = 1 << 20
#: The end of a text, a token like the words.
END = b""


class _Codes(dict):
    """A word's hash and cell as one number; a cell is a class, from the word's last two bytes, and a group in it."""

    def __missing__(self, word: bytes) -> int:
        whole = zlib.crc32(word)
        self[word] = code = whole * CELLS + zlib.crc32(word[-2:]) % WAYS * WAYS + whole % WAYS
        return code

    def of(self, words: list[bytes]) -> list[int]:
        if len(self) > 500_000:
            self.clear()
        return list(map(self.__getitem__, words))


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, and the end."""
    return [*text.encode().lower().split(), END]


def _choices(texts: list[list[int]], n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The class of every token, then the group of every token in its class: rows of weights (three columns),
    row of the prior, and what was chosen; and the cell of every token.  The places before a text count as code 0."""
    codes = np.fromiter(chain.from_iterable(chain((0, 0), text) for text in texts), np.uint64)
    sizes = np.array([len(t) + 2 for t in texts])
    real = np.ones(len(codes), bool)
    starts = np.cumsum(sizes) - sizes
    real[starts] = real[starts + 1] = False
    at = np.flatnonzero(real)
    one, two, cells = codes[at - 1], codes[at - 2], codes[at] % CELLS
    classes = cells // WAYS
    rows = np.empty((3, 2, len(at)), np.min_scalar_type(n_rows - 1))
    for k, context in enumerate((one, two, one % CELLS // WAYS * WAYS + two % CELLS // WAYS)):
        first = (context * 3 + np.uint64(k)) * (WAYS + 1)
        for half, keys in enumerate((first, first + 1 + classes)):
            rows[k, half] = (keys * SPREAD >> np.uint64(32)) * np.uint64(n_rows) >> np.uint64(32)
    return (rows.reshape(3, -1).T, np.concatenate([np.zeros_like(classes), 1 + classes]).astype(np.int8),
            np.concatenate([classes, cells % WAYS]).astype(np.int64), cells.astype(np.int64))


def _chances(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray, priors: np.ndarray) -> np.ndarray:
    logits = prior.take(priors, 0)
    for column in rows.T:
        logits += weights.take(column, 0)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(WAYS, np.float32))[:, None]
    # Arrays sent to a task have a type object of their own there, and np.add.at is over ten times slower between two of them.
    return logits.view(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``counts`` holds each training word with its count; ``cell_sizes`` adds them up by class and group."""

    counts: DataFrame
    tokens: int
    words: int
    cell_sizes: np.ndarray
    weights: np.ndarray

    @property
    def prior(self) -> np.ndarray:
        """Log shares of the classes, then those of the groups in each class."""
        sizes = self.cell_sizes.reshape(WAYS, WAYS)
        both = np.concatenate([sizes.sum(1)[None], sizes])
        return np.log(both / both.sum(1, keepdims=True)).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``cell`` and ``n`` over all texts; tasks add up their own words first."""

    def run(batches):
        codes, found = _Codes(), Counter()

        def emit():
            words = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([c % CELLS for c in codes.of(words)], pa.int32()),
                 pa.array(list(found.values()), pa.int64())], names=["word", "cell", "n"])
            found.clear()

        for batch in slices(batches, size=TEXT_BYTES):
            for text in batch["text"].to_pylist():
                found.update(tokens(text))
            if len(found) > 500_000:
                yield from emit()
        if found:
            yield from emit()

    return docs.select("text").mapInArrow(run, "word binary, cell int, n long").groupBy("word", "cell").agg(F.sum("n").alias("n"))


def _gradient(docs: DataFrame, weights: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed and expected choices at each row of weights over ``docs``, summed across the cluster in blocks of rows."""
    n_rows = len(weights)
    sent, block = docs.sparkSession.sparkContext.broadcast((weights, prior)), -(-n_rows // 64)

    def run(batches):
        (w, p), codes = sent.value, _Codes()
        seen, expected = np.zeros(n_rows * WAYS, np.int64), np.zeros(n_rows * WAYS)
        for batch in slices(batches, size=TEXT_BYTES):
            rows, priors, chosen, _ = _choices([codes.of(tokens(t)) for t in batch["text"].to_pylist()], n_rows)
            for column in rows.T:
                seen += np.bincount(column * np.int64(WAYS) + chosen, minlength=len(seen))
            # Single-precision sums over a bounded stretch of text only, then added to the task's.
            # Two neighbours count as one complex number, which halves the additions.
            sums = np.zeros(n_rows * WAYS // 2, np.complex64)
            for i in range(0, len(chosen), STEP):
                own = rows[i:i + STEP]
                chances = _chances(w, p, own, priors[i:i + STEP]).ravel().view(np.complex64)
                for column in own.T:
                    np.add.at(sums, (column[:, None] * np.int64(WAYS // 2) + np.arange(WAYS // 2)).ravel(), chances)
            expected += sums.view(np.float32)
        both = np.concatenate([seen.reshape(n_rows, WAYS), expected.reshape(n_rows, WAYS)], 1).astype(np.float32)
        for k in range(0, n_rows, block):
            if both[k:k + block].any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([both[k:k + block].tobytes()], pa.binary())], names=["at", "sums"])

    def add(table):
        total = np.sum([np.frombuffer(b, np.float32) for b in table["sums"].to_pylist()], axis=0, dtype=np.float64)
        return pa.table({"at": table["at"][:1], "sums": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    both = np.zeros((n_rows, 2 * WAYS), np.float32)
    for row in docs.select("text").mapInArrow(run, "at long, sums binary").groupBy("at").applyInArrow(add, "at long, sums binary").collect():
        both[row["at"]:row["at"] + block] = np.frombuffer(row["sums"], np.float32).reshape(-1, 2 * WAYS)
    return both[:, :WAYS], both[:, WAYS:]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", weight_rows: int = 1 << 15) -> LanguageModel:
    """Fit the model on all texts of ``docs``; a null text counts as empty.

    ``weight_rows`` is the size of the hashed table of weights; more rows suit larger
    corpora.  Each round takes the gradient (observed less expected choices at each
    row of weights) over its share of the texts and divides it by the logarithmic
    mean of both and by the number of features, a step that never overshoots.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = with_text(docs, id_col, text_col=text_col)
    counts = count_words(rows).checkpoint()
    by_cell = counts.groupBy("cell").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    sizes = np.full(CELLS, 0.5)
    for row in by_cell:
        sizes[row["cell"]] += row["n"] + 0.5 * row["words"]
    model = LanguageModel(counts, sum(r["n"] for r in by_cell), sum(r["words"] for r in by_cell), sizes,
                          np.zeros((weight_rows, WAYS), np.float32))
    for k in range(ROUNDS):
        share = rows.where(F.pmod(F.xxhash64(id_col), F.lit(ROUNDS)) == k)
        seen, expected = _gradient(share, model.weights, model.prior)
        usual = expected + 1e-6
        smooth = PRIOR_CHOICES * usual / usual.sum(1, keepdims=True)
        model.weights[:] = np.clip(model.weights + np.log((seen + smooth) / (expected + smooth)) / 3, -LARGEST_WEIGHT, LARGEST_WEIGHT)
    return model


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 chance by word counts alone, half a count added to each word and to one unknown word)
    and ``score`` (the model's log10 chance of the text).

    An empty or null text is its end token.  Repeated rows stay.  Counts of common
    words travel with the tasks; those of all others come by a join.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    common = {bytes(r["word"]): r["n"] for r in model.counts.where(F.col("n") * COMMON >= model.tokens).select("word", "n").collect()}
    sent = docs.sparkSession.sparkContext.broadcast((common, model.weights, model.prior, np.log10(model.cell_sizes)))
    rows = with_text(docs, id_col, text_col=text_col)

    def run(batches: Iterator[pa.RecordBatch]):
        counts, weights, prior, sizes = sent.value
        known, codes = {w: log10(n + 0.5) for w, n in counts.items()}, _Codes()
        for batch in slices(batches, size=TEXT_BYTES):
            texts = [tokens(t) for t in batch["text"].to_pylist()]
            features, priors, chosen, cells = _choices([codes.of(t) for t in texts], len(weights))
            chance = np.concatenate([
                np.take_along_axis(_chances(weights, prior, features[i:i + STEP], priors[i:i + STEP]), chosen[i:i + STEP, None], 1)[:, 0]
                for i in range(0, len(chosen), STEP)])
            of_class, of_group = np.log10(np.maximum(chance, 1e-30), dtype=np.float64).reshape(2, -1)
            gain = of_class + of_group - sizes[cells]
            lengths = np.array([len(t) for t in texts])
            starts, found, rare, n_rare = np.cumsum(lengths) - lengths, [], [], [0]
            for text in texts:
                values = list(map(known.get, text))
                others = Counter(w for w, v in zip(text, values) if v is None)
                found.append(sum(filter(None, values)))
                rare += others.items()
                n_rare.append(len(others))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(lengths), pa.array(np.add.reduceat(gain, starts)), pa.array(found, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(n_rare), pa.int32()), pa.StructArray.from_arrays(
                     [pa.array([w for w, _ in rare], pa.binary()), pa.array([n for _, n in rare], pa.int64())], ["word", "times"]))],
                names=[id_col, "n_tokens", "gain", "common", "rare"])

    kind = rows.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, gain double, common double, rare array<struct<word:binary,times:long>>") \
        .withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.inline("rare")).join(model.counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("_row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("others"),
        F.sum("times").alias("n_rare"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_found"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0))
    counted = F.col("common") + zero("others")
    return scored.drop("rare").join(rare, "_row", "left").select(
        id_col, "n_tokens", (F.col("n_tokens") - zero("n_rare") + zero("n_found")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.words + 1)))).alias("base_score"),
        (counted + F.col("gain")).alias("score"))
