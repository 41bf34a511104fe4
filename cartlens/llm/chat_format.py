"""Chat transcripts as training windows of bounded length, with a mask of the text to learn.

Every window starts with the conversation's system turn and as much of the turns
before it as the history allows; only turns that no earlier window had are new.
The loss covers the new assistant texts, so each is learnt once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import SpacePieces, slices, whole_text
from cartlens.llm.token_counts import TokenCounter

#: A turn is "### role: text</turn>\n"; a backslash stands before each of these characters inside role and text.
_CONTROL = re.compile(r"[\\#:<]")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
_WINDOW = "window int, text string, new_from int, loss array<struct<start:int,stop:int>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def write_turn(role: str, text: str) -> str:
    return f"### {escape(role)}: {escape(text)}</turn>\n"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class _Windows:
    """Cuts one conversation, turn by turn, where the running sum of its tokens has used up the budget."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.held: list[tuple[str, str, int]] = []  # role, formatted turn, tokens of all turns before it
        self.new, self.total, self.number = 0, 0, 0  # held turns that are repeated; tokens so far; windows so far
        self.system, self.system_tokens = "", 0  # repeated in every window but the first, which has it as a new turn

    def add(self, role: str, turn: str, tokens: int) -> Iterator[tuple]:
        stop = self.total + tokens
        repeated = self.system_tokens if self.number else 0
        if len(self.held) > self.new and stop - self.held[0][2] + repeated > self.budget:
            yield self.window()
            self.held = [(r, t, start) for r, t, start in self.held
                         if start >= self.system_tokens and self.total - start <= self.history
                         and stop - start + self.system_tokens <= self.budget]
            self.new = len(self.held)
        if role == "system" and not self.total:
            self.system, self.system_tokens = turn, tokens
        self.held.append((role, turn, self.total))
        self.total = stop

    def window(self) -> tuple:
        text, new_from, loss = self.system if self.number else "", 0, []
        for i, (role, turn, _) in enumerate(self.held):
            if i == self.new:
                new_from = len(text)
            if i >= self.new and role == "assistant":
                loss.append({"start": len(text) + len("### assistant: "), "stop": len(text) + len(turn) - len("</turn>\n")})
            text += turn
        self.number += 1
        return self.number - 1, text, new_from, loss


def format_conversations(turns: DataFrame, vocabulary_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``new_from`` (where its new
    turns begin) and ``loss`` (the parts to learn), all in characters.  A window
    holds at most ``budget`` tokens of turns, or one new turn that is longer.
    Tokens are those of the vocabulary.  A null text or role counts as empty;
    turns with equal numbers follow role and text, and repeated rows are turns of
    their own.  Rows with a null conversation id form one conversation.  Tokens are
    counted where the rows lie, so a long conversation shares that work out; then a
    task reads its conversations turn by turn and holds one window at a time.
    """
    file = turns.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_bytes())
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), whole_text().alias("text"))

    def count(batches):
        counter = TokenCounter(file.value)
        pieces = SpacePieces(counter.count, counter.specials)
        for batch in slices(batches):
            written = map(write_turn, batch["role"].to_pylist(), batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([sum(pieces.of(t)) for t in written], pa.int64())],
                                             names=[*batch.schema.names, "tokens"])

    def run(batches):
        current, open_ = None, None
        for batch in batches:
            out = []
            for conv, _, role, text, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if open_ is None or conv != current:
                    if open_:
                        out.append((current, *open_.window()))
                    current, open_ = conv, _Windows(budget, history)
                out += [(current, *w) for w in open_.add(role, write_turn(role, text), tokens)]
            yield _batch(out)
        if open_:
            yield _batch([(current, *open_.window())])

    def _batch(found):
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*found) if found else [[]] * 5, kinds)],
                                          names=["conv_id", "window", "text", "new_from", "loss"])

    kinds = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))]
    counted = rows.mapInArrow(count, rows.withColumn("tokens", F.lit(0).cast("long")).schema)
    return counted.repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, f"conv_id long, {_WINDOW}")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read back from their text, to compare with the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline
    of each new turn), ``loss_chars`` and ``loss_sha256`` (the text under the mask,
    unescaped) and ``formatted_chars``.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches):
        conv, state = None, None

        def row():
            n, turns, chars, loss, formatted = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted

        for batch in batches:
            out = []
            for own, _, text, new_from, spans in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or own != conv:
                    if state:
                        out.append(row())
                    conv, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_turns(text[new_from:]):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learnt = unescape(text[span["start"]:span["stop"]])
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                state[4] += len(text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*out), kinds)], names=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), kinds)], names=names)

    return windows.select("conv_id", "window", "text", "new_from", "loss").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "window") \
        .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
