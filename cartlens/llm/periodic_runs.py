"""Stretches of text that repeat themselves: the same few words again and again, with no gap between.

A run with period q is a stretch whose words equal those q places on, and that no
neighbouring word extends.  Let u be what two places i < j of a text have in
common; if neither a word more on the left nor one on the right agrees, (i, j) is
a maximal pair, and where j - i is no longer than u the two copies touch: the
stretch from i to the end of the second copy is a run, and nothing has to be
extended.  Every run is found so.

The pairs come from the intervals of the suffix array whose suffixes share a
prefix, taken from the longest prefix up.  An interval keeps its places in order,
and the word on the left puts each place into a class; only places of different
classes pair up.  Copies of u that touch lie in equal steps and all but the first
have the same word on their left, so the next place on either side is enough.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import slices, with_text

#: Up to so many places are put into an interval's list one by one; more are sorted in.
FEW = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The places of a sequence in the order of what follows them; ranks of windows of doubling length are sorted."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    while True:
        later = np.zeros(n, np.int64)
        later[:max(n - width, 0)] = rank[width:]
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == n:
            return order
        width *= 2


def shared_prefixes(symbols: list[int], order: list[int]) -> list[int]:
    """How many symbols each place of the suffix order shares with the one before it (0 for the first)."""
    n, shared = len(order), 0
    before, lengths = [-1] * n, [0] * n
    for previous, place in zip(order, order[1:]):
        before[place] = previous
    for place in range(n):
        other = before[place]
        if other < 0:
            shared = 0
            continue
        end = n - max(place, other)
        while shared < end and symbols[place + shared] == symbols[other + shared]:
            shared += 1
        lengths[place] = shared
        shared -= shared > 0
    return [lengths[place] for place in order]


def runs_of(words: list[bytes], min_words: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_words`` words and two periods, in that order."""
    n = len(words)
    least = max(-(-min_words // 2), 1)  # words that the two copies of the shortest run have in common
    if n < max(min_words, 2) or len(set(zip(*(words[k:] for k in range(least))))) == n - least + 1:
        return []
    numbers: dict[bytes, int] = {}
    symbols = [numbers.setdefault(word, len(numbers)) for word in words]
    order = suffix_order(np.array(symbols)).tolist()
    found: dict[tuple[int, int], int] = {}

    def join(parts: list[list[int]], shared: int) -> list[int]:
        """One list of an interval's places, from those of its parts; the runs between them are noted."""
        parts.sort(key=len)
        places, added = parts[-1], [p for part in parts[:-1] for p in part]
        if len(added) > FEW:
            places += added
            places.sort()
        for p in added:
            at = bisect_left(places, p)
            if len(added) <= FEW:
                places.insert(at, p)
        for p in added:
            at = bisect_left(places, p)
            for i, j in zip(places[max(at - 1, 0):at + 1], places[max(at, 1):at + 2]):
                period = j - i
                if (period <= shared and shared + period >= min_words and (not i or symbols[i - 1] != symbols[j - 1])
                        and (j + shared == n or symbols[i + shared] != symbols[j + shared])):
                    key = i, shared + period
                    found[key] = min(period, found.get(key, period))
        return places

    open_intervals: list[tuple[int, list[list[int]]]] = []  # shared words and parts, the longest prefix last
    for place, shared in zip(order, [*shared_prefixes(symbols, order)[1:], 0]):
        part = [place]
        while open_intervals and open_intervals[-1][0] > shared:
            length, parts = open_intervals.pop()
            part = join([*parts, part], length)
        if shared < least:
            continue
        if open_intervals and open_intervals[-1][0] == shared:
            open_intervals[-1][1].append(part)
        else:
            open_intervals.append((shared, [part]))
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [word for word, kept in zip(words, keep.tolist()) if kept] if runs else words


def find_runs(docs: DataFrame, min_words: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``runs`` (start, length and period in words, ordered) and ``collapsed``.

    Words stand between ASCII white space and are numbered from 0.  ``collapsed``
    is the text with each run cut to its first period, its words joined by single
    spaces.  A null or empty text has no runs and stays empty.  Repeated rows and
    null ids stay; other columns of ``docs`` are not read.  A text of any length is
    taken whole; memory grows with the longest one.
    """
    rows = with_text(docs, id_col, text_col=text_col)
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches):
        for batch in slices(batches):
            runs, texts = [], []
            for text in batch["text"]:
                words = text.as_py().encode().split()
                found = runs_of(words, min_words)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                texts.append(b" ".join(without_repeats(words, found)).decode())
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                                             names=[id_col, "runs", "collapsed"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(search, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """What :func:`find_runs` found, in one line a text, to compare two versions of a corpus.

    Replaces ``runs`` and ``collapsed`` by ``n_runs``, the longest run (``start``,
    ``length``, ``period``, ``exponent_milli``: thousandths of a repetition; nulls
    without a run; ties go to the earlier start, then the shorter period) and the
    SHA-256 digests of both.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    kept = [c for c in found.columns if c not in ("runs", "collapsed")]
    return found.withColumn("_longest", longest).select(
        *kept, F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
