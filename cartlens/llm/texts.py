"""Helpers shared by the text operators: Arrow batches of bounded size, words and shippable files."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once inside a task; one longer text is a slice of its own.
SLICE_BYTES = 8 << 20

#: White space as the tokenizers' split patterns see it, to stand between [ and ].
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def whole_text(column: str = "text") -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + size, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


#: A space before other white space or the end, and one between two characters that are no white space.
_RUN, _LONE = re.compile(rf" (?:[{WHITE}]|\Z)"), re.compile(rf"(?<=[^{WHITE}]) (?=[^{WHITE}])")


class SpacePieces(dict):
    """Per-text results of a tokenizer, computed once for each distinct piece between spaces.

    The split pattern of byte-level tokenizers never joins a space to what stands
    before it, save for runs of white space.  So a text may be cut before every
    space that has no white space on one side at least, and the tokens of the
    pieces are the tokens of the text.  :meth:`of` gives the results of such
    pieces; a text that holds one of ``specials`` is encoded as a whole.

    ``encode`` turns a string into a result.  At most ``remember`` results, and
    those of one more text, are held.
    """

    def __init__(self, encode: Callable[[str], object], specials: tuple[str, ...] = (), remember: int = 1_000_000):
        super().__init__()
        self.encode, self.remember = encode, remember
        self.specials = specials

    def __missing__(self, piece: str):
        self[piece] = result = self.encode(" " + piece)
        return result

    def of(self, text: str) -> list:
        if any(special in text for special in self.specials):
            return [self.encode(text)]
        if len(self) > self.remember:
            self.clear()
        first, *rest = _LONE.split(text) if _RUN.search(text) else text.split(" ")
        return [self.encode(first), *map(self.__getitem__, rest)]


def with_text(docs: DataFrame, *keep: str, text_col: str = "text") -> DataFrame:
    """The named columns and the whole text as ``text``, and nothing else."""
    return docs.select(*[F.col(c) for c in keep], whole_text(text_col).alias("text"))
