"""Near-duplicate groups by SimHash: fingerprints of word shingles, linked where they differ in few bits.

Fingerprints form a binary trie.  Two nodes are visited together while the bits
in which their paths differ stay within the allowed distance; everything below
other pairs of nodes is skipped.  The top of the trie is spread over the
cluster: each task gets one pair of subtrees and returns what it links as a
forest, so dense groups never become all their pairs.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import slices, with_text
from cartlens.session import ensure_checkpoint_dir

#: Fingerprints wanted in a subtree of a task, and those that are compared directly once a node has no more.
SUBTREE, LEAF = 2048, 64


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> bytes:
    """The 64 bits set in over half of the XXH64 hashes of a text's shingles, most significant first.

    A-Z are lower-cased and words stand between ASCII white space.  A text with
    fewer words is one shingle; one without words has no bit set.
    """
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    joined, n = b" ".join(words), max(len(words) - shingle_words + 1, 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[i:i + (1 << 14)], ends[i:i + (1 << 14)])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * counts > n).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``fingerprint`` as a long.  A null text has no words; repeated rows stay."""

    def run(batches):
        for batch in slices(batches):
            found = b"".join(fingerprint(t, shingle_words) for t in batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                                             names=[id_col, "fingerprint"])

    rows = with_text(docs, id_col, text_col=text_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, fingerprint long")


class _Links:
    """Groups of linked fingerprints of two subtrees (or one with itself), by joint traversal."""

    def __init__(self, prints: np.ndarray, max_bits: int):
        self.prints, self.max_bits = prints, max_bits
        self.root = np.arange(len(prints))

    def compare(self, a: int, b: int, c: int, d: int) -> None:
        """Link what is near enough between the ranges [a, b) and [c, d)."""
        near = np.bitwise_count(self.prints[a:b, None] ^ self.prints[None, c:d]) <= self.max_bits
        left, right = self.root[a:b], self.root[c:d]
        near &= left[:, None] != right[None, :]
        while near.any():
            i, j = np.unravel_index(near.argmax(), near.shape)
            low, high = sorted((left[i], right[j]))
            self.root[self.root == high] = low
            near &= left[:, None] != right[None, :]

    def visit(self, a: int, b: int, c: int, d: int, bit: int, differing: int) -> None:
        """Visit the nodes that hold the ranges [a, b) and [c, d), equal below or up to ``bit`` save ``differing`` bits."""
        if a == b or c == d or differing > self.max_bits:
            return
        if bit < 0 or max(b - a, d - c) <= LEAF:
            return self.compare(a, b, c, d)
        x, y = self.cut(a, b, bit), self.cut(c, d, bit)
        self.visit(a, x, c, y, bit - 1, differing)
        self.visit(x, b, y, d, bit - 1, differing)
        self.visit(a, x, y, d, bit - 1, differing + 1)
        if a != c:
            self.visit(x, b, c, y, bit - 1, differing + 1)

    def cut(self, a: int, b: int, bit: int) -> int:
        """Where the fingerprints of a node begin to have ``bit`` set."""
        high = (int(self.prints[a]) >> bit | 1) << bit
        return a + int(np.searchsorted(self.prints[a:b], np.uint64(high)))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``high``, ``low``) between the ids of ``distinct`` (id, fingerprint) that join all linked fingerprints."""
    depth = max(0, math.ceil(math.log2(max(distinct.count(), 1) / SUBTREE)))
    flips = [sum(1 << i for i in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    node = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    pairs = distinct.withColumn("node", node).withColumn("flip", F.explode(F.array(*[F.lit(f).cast("long") for f in flips]))) \
        .withColumn("other", F.col("node").bitwiseXOR(F.col("flip")))
    pairs = pairs.select("id", "fingerprint", F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))

    def link(key, table):
        ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(prints)
        ids, prints = ids[order], prints[order]
        found, (a, b), n = _Links(prints, max_bits), (k.as_py() for k in key), len(prints)
        if a == b:
            found.visit(0, n, 0, n, 63 - depth, 0)
        else:
            cut = int(np.searchsorted(prints, np.uint64(b << 64 - depth)))
            found.visit(0, cut, cut, n, 63 - depth, (a ^ b).bit_count())
        member = found.root != np.arange(n)
        return pa.table({"high": ids[member], "low": ids[found.root[member]]})

    return pairs.groupBy("a", "b").applyInArrow(link, "high long, low long")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for each id in the edges (``high``, ``low``) but the smallest ones.

    Each round hangs every id's neighbours on the smallest of them, until only
    stars are left; the number of rounds grows with the logarithm of the longest
    chain.  Each round is written to the checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def settle(rows: DataFrame) -> tuple[DataFrame, tuple]:
        kept = rows.distinct().checkpoint()
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    stars, state = settle(edges.where("high != low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")))
    while state[0]:
        both = stars.union(stars.select(F.col("low"), F.col("high")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("lowest"))
        large = both.join(lowest, "high").where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        small = large.join(lowest, "high").select(F.inline(F.array(
            F.struct(F.col("high"), F.col("lowest").alias("low")), F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))))
        before = state
        stars, state = settle(small.where("high != low"))
        if state == before:
            break
    return stars.select(F.col("high").alias("id"), F.col("low").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: its id, ``fingerprint`` (long) and ``component_id``, the smallest id reachable over links.

    Fingerprints that differ in at most ``max_bits`` bits are linked; texts without
    words share the fingerprint 0.  Ids must be whole numbers; a row without one
    gets the component of its fingerprint, and null if no row there has an id.
    Repeated rows stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(F.col(id_col).cast("long")).alias("id"))
    known = distinct.where("id is not null").checkpoint()
    groups = known.join(components(_links(known, max_bits)), "id", "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group, that of the smallest id.

    Ids may be of any type, repeat or be null; a row without one is kept only where
    no other row of its group has one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Only stored rows keep their keys from one reading to the next.
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = near_duplicates(rows, shingle_words, max_bits, "_row", text_col)
    kept = found.join(rows.select("_row", F.col(id_col).alias("_id")), "_row").groupBy("component_id") \
        .agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)
