"""Text quality by compression: which of two dictionaries, built from good and from bad text, fits a text better.

Each text is compressed with both zstandard dictionaries.  The difference of the
sizes over their sum, calibrated together with the size per byte (repetitive text
shrinks with either), becomes the chance of a good label by a logistic curve
fitted on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import slices, whole_text, with_text

#: Texts are compressed in blocks of so many bytes, so that the dictionary matters all along a long one.
BLOCK = 1 << 12


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries (bad, good) and the logistic curve: weights of difference, size per byte and one."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]

    def score(self, sizes: np.ndarray) -> np.ndarray:
        return _curve(np.column_stack([sizes, np.ones(len(sizes))]) @ np.array(self.weights))


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class Differ:
    """A text's normalised difference of compressed sizes, above 0 if it looks like good text, and its size per byte."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.compressors = []
        for data in dictionaries:
            trained = zstandard.ZstdCompressionDict(data)
            trained.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=trained, write_checksum=False, write_content_size=False, write_dict_id=False))

    def __call__(self, text: str) -> tuple[float, float]:
        data = text.encode()
        if not data:
            return 0.0, 0.0
        bad, good = (sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for c in self.compressors)
        return (bad - good) / (bad + good), (bad + good) / len(data)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the plain samples where there are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b"\n"


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of the likeliest logistic curve, held back slightly where the classes separate fully."""
    scale = np.append(np.where(np.std(x, axis=0) > 0, np.std(x, axis=0), 1.0), 1.0)
    rows, weights = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(len(scale))
    for _ in range(50):
        p = _curve(rows @ weights)
        step = np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.01 * np.eye(len(scale)),
                               rows.T @ (y - p) - 0.01 * weights)
        weights = weights + np.clip(step, -5, 5)
    return tuple(map(float, weights / scale))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000, dictionary_bytes: int = 112_640,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on the texts of ``docs`` whose id has label 0 (bad) or 1 (good) in ``labels``.

    A sample of ``per_class`` labels a class, in order of the ids' hashes, is used:
    half of their texts for the dictionaries, half for the curve, copies always on
    the same side.  The texts are taken whole; those for the dictionaries come to the driver.  Other labels and null ids are left out.  Without labels every
    score is 0.5.
    """
    label = F.col(label_col).cast("int")
    valid = labels.where(label.isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col), label.alias("_label"))
    sample = [valid.where(F.col("_label") == c).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for c in (0, 1)]
    texts = with_text(docs, id_col, text_col=text_col).join(F.broadcast(sample[0].union(sample[1])), id_col) \
        .select("_label", "text", F.xxhash64("text").alias("_hash"))
    for_dictionary = F.col("_hash") % 2 == 0
    samples = texts.where(for_dictionary).select("_label", F.encode("text", "utf-8").alias("data")).collect()
    dictionaries = tuple(_dictionary(sorted(bytes(s.data[i:i + BLOCK]) for s in samples if s._label == c for i in range(0, len(s.data), BLOCK)),
                                     dictionary_bytes) for c in (0, 1))

    def measure(batches):
        differ = Differ(dictionaries)
        for batch in slices(batches):
            difference, density = zip(*map(differ, batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(difference), pa.array(density)], names=["label", "difference", "density"])

    rows = texts.where(~for_dictionary).select("_label", "text") \
        .mapInArrow(measure, "label int, difference double, density double").collect()
    if not rows:
        return QualityModel(dictionaries, (0.0, 0.0, 0.0))
    values = np.array(rows, dtype=float)
    return QualityModel(dictionaries, _logistic(values[:, 1:], values[:, 0]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score``, the chance that a text is good, to ``docs``; a column of that name is replaced.

    An empty or null text has sizes of 0.  Repeated rows get equal scores.
    """
    base = docs.drop(score_col)
    rows = base.withColumn("_scored_text", whole_text(text_col))
    keep = base.columns

    def run(batches):
        differ = Differ(model.dictionaries)
        for batch in slices(batches, "_scored_text"):
            found = model.score(np.array([differ(t) for t in batch["_scored_text"].to_pylist()]))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array(found)], names=[*keep, score_col])

    return rows.mapInArrow(run, base.withColumn(score_col, F.lit(0.0)).schema)
