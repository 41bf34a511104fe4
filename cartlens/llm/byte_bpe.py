"""Byte-level BPE encoding of whole texts, and decoding back to the exact bytes."""

from __future__ import annotations

import base64
import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import SpacePieces, slices, with_text

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are cut before white space that follows other text; no match of the pattern crosses such a place.
LONG_TEXT = 1 << 16
_CUT = regex.compile(r"(?<=\S)(?=\s)")


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line), without special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding(f"ranks-{len(table)}", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length."""
    ids, at = [], 0
    while len(text) - at > LONG_TEXT:
        cut = _CUT.search(text, at + LONG_TEXT)
        if not cut:
            break
        ids += encoding.encode_ordinary(text[at:cut.start()])
        at = cut.start()
    return ids + encoding.encode_ordinary(text[at:])


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``tokens`` (array of ids).

    A null or empty text has no tokens.  Repeated rows and null ids stay; other
    columns of ``docs`` are not read.  The rank file is read where the job is
    defined and sent along.
    """
    rows = with_text(docs, id_col, text_col=text_col)
    file = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    def encode(batches):
        encoding = load_encoding(file.value)
        pieces = SpacePieces(lambda text: np.array(encode_text(encoding, text), np.int32).tobytes())
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch[0], _tokens(pieces, batch["text"])], names=[id_col, "tokens"])

    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, tokens array<int>")


def _tokens(pieces: SpacePieces, texts: pa.Array) -> pa.Array:
    """Token ids of each text as a list array."""
    ids = [b"".join(pieces.of(t)) for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_tokens(encoded: DataFrame, ranks_path: str, tokens_col: str = "tokens") -> DataFrame:
    """Replace the tokens column by ``bytes``, the exact bytes that the tokens stand for.

    Bytes, not text: a cut inside a character leaves its bytes as they are.  Null
    tokens give null, an id that the rank file lacks fails the job; all other columns
    stay.  Rows are decoded one by one in the JVM, by a look at the table of tokens.
    """
    ranks = [line.split() for line in Path(ranks_path).read_bytes().splitlines() if line]
    known = {int(rank): base64.b64decode(token).hex() for token, rank in ranks}
    table = F.split(F.lit(" ".join(known.get(i, "?") for i in range(max(known) + 1))), " ")
    found = F.transform(tokens_col, lambda token: F.element_at(table, token + 1))
    return encoded.withColumn("bytes", F.to_binary(F.array_join(found, ""), F.lit("hex"))).drop(tokens_col)
