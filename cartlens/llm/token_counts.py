"""Exact token counts of texts under a byte-pair vocabulary, without producing any token ids.

A text is split by the vocabulary's pattern; in every part the adjacent pair of
lowest rank is merged again and again.  A heap holds the pairs and a linked list
the symbols, so a part of n bytes takes n log n steps however long it is.  The
count is the number of bytes less the number of merges.
"""

from __future__ import annotations

import json
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cartlens.llm.texts import WHITE, SpacePieces, slices, with_text

#: The split pattern of byte-level vocabularies.
PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
           rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes
    stand for themselves, the others for the letters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenCounter:
    """Counts tokens as the vocabulary file (in the format of the tokenizers library) defines them.

    Strings of its added tokens inside a text count as one token each.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        ids = spec["model"]["vocab"]
        self.start = [ids[letter] for _, letter in sorted(_byte_letters().items())]
        self.ranks, self.made = {}, []  # a pair's rank, and what the pair of a rank becomes
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[ids[a], ids[b]] = rank
            self.made.append(ids[a + b])
        self.specials = tuple(t["content"] for t in spec["added_tokens"])
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))) \
            if self.specials else None
        self.parts = regex.compile(PATTERN)

    def merged(self, part: bytes) -> int:
        """Tokens of one part: its bytes less the merges made."""
        symbols, rank = [self.start[b] for b in part], self.ranks.get
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = [*map(rank, zip(symbols, symbols[1:])), None]  # of the pair that starts at each symbol
        heap = [r * n + i for i, r in enumerate(ranks) if r is not None]  # by rank, then from the left
        heapify(heap)
        while heap:
            r, i = divmod(heappop(heap), n)
            if ranks[i] != r:
                continue  # a merge has changed this pair
            j = after[i]
            symbols[i], ranks[j] = self.made[r], None
            left -= 1
            after[i] = k = after[j]
            ranks[i] = None
            if k < n:
                before[k] = i
                ranks[i] = r = rank((symbols[i], symbols[k]))
                if r is not None:
                    heappush(heap, r * n + i)
            h = before[i]
            if h >= 0:
                ranks[h] = r = rank((symbols[h], symbols[i]))
                if r is not None:
                    heappush(heap, r * n + h)
        return left

    def ordinary(self, text: str) -> int:
        return sum(self.merged(m[0].encode()) for m in self.parts.finditer(text))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not self.special:
            return self.ordinary(text)
        total, at = 0, 0
        for m in self.special.finditer(text):
            total, at = total + self.ordinary(text[at:m.start()]) + 1, m.end()
        return total + self.ordinary(text[at:])


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    A null text counts as empty (no bytes, no tokens).  Repeated rows stay, a null
    id stays null, and other columns of ``docs`` are not read.  The vocabulary file
    is read where the job is defined and sent along; its size is that of the
    vocabulary, not of the data.
    """
    rows = with_text(docs, id_col, text_col=text_col)
    file = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())

    def count(batches):
        counter = TokenCounter(file.value)
        pieces = SpacePieces(counter.count, counter.specials)
        for batch in slices(batches):
            tokens = np.array([sum(pieces.of(t)) for t in batch["text"].to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
