"""BPE encoding of lower-cased words, cut first where no token of the vocabulary can reach across.

A merge joins two symbols into a token, so the bytes on both sides of the joint
stand next to each other in that token.  Two bytes that are neighbours in no
token are therefore never joined: between them every text can be cut, each
fragment encoded by itself, and the token ids put one after another.  White space
is such a place in any text.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cartlens.llm.texts import slices, with_text

#: Results remembered for distinct pieces between white space, and for distinct words in them; and their longest key.
REMEMBERED, SHORT = 1_000_000, 64


class Remembered(dict):
    """Results of a function for short texts; forgotten all at once when there are too many."""

    def __init__(self, function: Callable, most: int = REMEMBERED):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        result = self.function(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) <= SHORT:
            self[key] = result
        return result


class FragmentEncoder:
    """Token ids (as bytes of int32) under a vocabulary file of the tokenizers library.

    The file's normaliser must lower-case letters and its pre-tokenizer split by a
    pattern, then turn bytes into letters.  Strings of added tokens inside a text
    become their ids, as the library has it.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        library, model = Tokenizer.from_str(vocabulary.decode()), spec["model"]
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = models.BPE(model["vocab"], merges)
        self.last = models.BPE(model["vocab"], merges, end_of_word_suffix=model["end_of_word_suffix"])
        self.neighbours = {a + b for token in model["vocab"] for a, b in zip(token, token[1:])}
        self.plain = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"], regex.ASCII)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.of_piece, self.of_word = Remembered(self._piece), Remembered(self._word)

    def fragments(self, word: str) -> list[str]:
        """A word cut between all bytes that are neighbours in no token."""
        if self.neighbours.issuperset(map(add, word, word[1:])):
            return [word]
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _word(self, word: str) -> bytes:
        *inner, last = self.fragments(word)
        tokens = [t for fragment in inner for t in self.inner.tokenize(fragment)] + self.last.tokenize(last)
        return array("i", [t.id for t in tokens]).tobytes()

    def _words(self, text: str) -> bytes:
        if text.isascii() and text.isprintable():
            words = self.plain.findall(text.lower())
        else:
            words = [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return b"".join(map(self.of_word.__getitem__, words))

    def _piece(self, piece: bytes) -> bytes:
        text = piece.decode()
        if not any(added in text for added in self.added):
            return self._words(text)
        return b"".join(array("i", [self.added[part]]).tobytes() if part in self.added else self._words(part)
                        for part in self.special.split(text) if part)

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text."""
        return b"".join(map(self.of_piece.__getitem__, text.encode().split()))


def encode_words(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id and ``tokens`` (array of ids), without tokens for the start or end of a text.

    A null or empty text, or one of white space alone, has no tokens.  Repeated rows
    and null ids stay; other columns of ``docs`` are not read.  The vocabulary file
    is read where the job is defined and sent along.
    """
    rows = with_text(docs, id_col, text_col=text_col)
    file = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())

    def encode(batches):
        encoder = FragmentEncoder(file.value)
        for batch in slices(batches):
            ids = [encoder.encode(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)]) // 4
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([batch[0], tokens], names=[id_col, "tokens"])

    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, tokens array<int>")


def decoded_words(tokens: Column, vocabulary_path: str) -> Column:
    """The text that token ids stand for: the vocabulary's strings with single spaces between, word ends marked.

    This is how the library decodes under a vocabulary that names no decoder.  Lower
    case, white space and the letters for bytes stay.  No tokens give an empty text.
    """
    spec = json.loads(Path(vocabulary_path).read_bytes())
    strings = {**{i: token for token, i in spec["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in spec["added_tokens"]}}
    table = F.split(F.lit(" ".join(strings[i] for i in range(len(strings)))), " ")
    return F.array_join(F.transform(tokens, lambda token: F.get(table, token)), " ")
