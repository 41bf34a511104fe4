"""Exact search for the largest inner products, with an index of rings around pivot vectors.

Vectors get one more component that brings all to the same length; the largest
inner product is then the smallest distance.  Each vector is filed under its
nearest pivot by its distance to it, and runs of neighbours in that order form
rings.  By the triangle inequality a ring whose distances lie far from a query's
own distance to the pivot holds nothing near the query.  A query first searches
its closest ring, which bounds the scores it still needs, and then only the
rings that may reach that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import ensure_checkpoint_dir

#: Vectors in a ring at most, and queries that are compared with a ring at once.
RING, BLOCK = 4096, 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whole_steps(vector: Column, steps: int = 1024) -> Column:
    """Each component as a whole number of 1/``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole-number vectors as rows, shorter ones filled with zeros."""
    sizes, values = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray, length2: float, stored: bool) -> np.ndarray:
    """Distance of each row to each pivot, with the added component, which is 0 for queries (not ``stored``)."""
    v, p = vectors.astype(float), pivots.astype(float)
    own, norms = (v ** 2).sum(1), (p ** 2).sum(1)
    dot = v @ p.T
    if stored:
        dot += np.outer(np.sqrt(np.maximum(length2 - own, 0)), np.sqrt(np.maximum(length2 - norms, 0)))
        own = np.full(len(v), length2)
    return np.sqrt(np.maximum(own[:, None] + length2 - 2 * dot, 0))


def _rings(vectors: DataFrame, pivots: np.ndarray, length2: float, width: int) -> DataFrame:
    """The index: one row per ring with its pivot, its least and greatest distance, ids and vectors."""

    def place(batches):
        for batch in batches:
            far = _distances(_matrix(batch["vector"], width), pivots, length2, stored=True)
            near = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(far[np.arange(len(near)), near])],
                                             names=["id", "vector", "pivot", "distance"])

    def cut(batches):
        ring = TaskContext.get().partitionId() << 32
        held = []

        def rows():
            nonlocal ring
            table = pa.Table.from_batches(held).combine_chunks()
            for p in np.unique(table["pivot"]):
                own = table.filter(pa.array(table["pivot"].to_numpy() == p))
                distance = own["distance"].to_numpy()
                ring += 1
                values = (ring, int(p), distance[0], distance[-1], own["id"].to_numpy(),
                          _matrix(own["vector"].combine_chunks(), width).ravel())
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, schema.types)], schema=schema)

        schema = pa.schema([("ring", pa.int64()), ("pivot", pa.int32()), ("least", pa.float64()), ("most", pa.float64()),
                            ("ids", pa.list_(pa.int64())), ("vectors", pa.list_(pa.int64()))])
        for batch in batches:
            while batch.num_rows:
                held.append(batch.slice(0, RING - sum(b.num_rows for b in held)))
                batch = batch.slice(held[-1].num_rows)
                if sum(b.num_rows for b in held) == RING:
                    yield from rows()
                    held.clear()
        if held:
            yield from rows()

    placed = vectors.mapInArrow(place, "id long, vector array<long>, pivot int, distance double")
    return placed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id") \
        .mapInArrow(cut, "ring long, pivot int, least double, most double, ids array<long>, vectors array<long>")


def _ask(queries: DataFrame, rings: np.ndarray, pivots: np.ndarray, length2: float, width: int, first: bool) -> DataFrame:
    """Blocks of queries for each ring they must search: the closest one, or those that may reach ``bound`` besides it."""

    def run(batches):
        ring, pivot, least, most = rings["ring"], rings["pivot"], rings["least"], rings["most"]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = _matrix(part["vector"], width)
                far = _distances(vectors, pivots, length2, stored=False)[:, pivot]
                gap = np.maximum(np.maximum(least - far, far - most), 0)
                closest = np.lexsort((far, gap), axis=1)[:, 0] if len(ring) else np.zeros(len(vectors), int)
                wanted = np.arange(len(ring)) == closest[:, None]
                if not first:
                    reach = ((vectors.astype(float) ** 2).sum(1)[:, None] + length2 - gap ** 2) / 2
                    slack = 1e-9 * (length2 + 1) + 1
                    wanted = ~wanted & (reach + slack >= part["bound"].to_numpy(zero_copy_only=False)[:, None])
                for k in np.flatnonzero(wanted.any(0)):
                    own = wanted[:, k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(ring[k])]), pa.array([part["id"].to_numpy()[own]]), pa.array([vectors[own].ravel()])],
                        names=["ring", "queries", "query_vectors"])

    return queries.mapInArrow(run, "ring long, queries array<long>, query_vectors array<long>")


def _search(asked: DataFrame, index: DataFrame, k: int, width: int) -> DataFrame:
    """The ``k`` best of each ring for each query that asks for it."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                q, qv, ids, vectors = (batch[c][row].values.to_numpy() for c in ("queries", "query_vectors", "ids", "vectors"))
                exact = float(np.abs(qv).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < 2 ** 53
                kind = np.float64 if exact else np.int64
                scores = (qv.reshape(len(q), width).astype(kind) @ vectors.reshape(len(ids), width).astype(kind).T).astype(np.int64)
                for i, own in enumerate(q):
                    other = np.flatnonzero(ids != own)
                    if len(other) > k:  # all that reach the k-th score, so that ties go by id
                        least = np.partition(scores[i, other], len(other) - k)[len(other) - k]
                        other = other[scores[i, other] >= least]
                    best = other[np.lexsort((ids[other], -scores[i, other]))[:k]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), own)), pa.array(ids[best]), pa.array(scores[i, best])],
                                                     names=["query_id", "id", "score"])

    return asked.join(index.select("ring", "ids", "vectors"), "ring").select("queries", "query_vectors", "ids", "vectors") \
        .mapInArrow(run, "query_id long, id long, score long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 64, id_col: str = "id",
          vector_col: str = "vector") -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id.  Vectors hold whole numbers.  Rows with a null id or vector take
    no part, shorter vectors count as filled with zeros, equal rows count once,
    and rows that share the query's id are not among its results.  The pivots are
    a sample; every vector is in the index and the results are exact.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), is_query.alias("_asks")) \
        .distinct().checkpoint()
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    length2, width = rows.agg(F.max(norm), F.max(F.size("vector"))).first()
    if width is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    width = max(width, 1)
    sample = rows.select("vector").orderBy(F.xxhash64("vector")).limit(pivots).toArrow()["vector"].combine_chunks()
    centres = np.unique(_matrix(sample, width), axis=0)
    index = _rings(rows.select("id", "vector"), centres, length2, width).checkpoint()
    rings = index.select("ring", "pivot", "least", "most").toPandas().to_records(index=False)

    queries = rows.where("_asks").groupBy("id").agg(F.min("vector").alias("vector"))
    found = _search(_ask(queries, rings, centres, length2, width, first=True), index, k, width).checkpoint()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    bound = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k) \
        .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("bound"))
    rest = queries.join(bound, "id", "left").fillna(float("-inf"), ["bound"])
    more = _search(_ask(rest, rings, centres, length2, width, first=False), index, k, width)
    return found.union(more).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "id", "score")
