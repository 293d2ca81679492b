"""Formats conversations into training windows of a token budget.

A window starts with the conversation's system turn and some of the latest history,
both repeated from earlier windows, and goes on with new turns.  Prefix sums of the
turns' tokens choose how many whole turns fit.  Only new assistant turns are under the
loss mask, so each is learnt once.

A turn reads ``### role``, a line break, the text and ``</turn>``.  Backslashes keep
these strings from occurring inside roles and texts, and can be taken out again.

Tokens are counted where the turns are read.  Then conversations are streamed in turn
order, so memory holds one window, however long the conversation is.  A single turn beyond the budget gets a window of its own.

Defined results: null roles and texts count as empty.  Turns are ordered by number, then
role and text; null numbers come first, and repeated rows are repeated turns.  A null id
is a conversation of its own.  Extra columns are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickflow.llm.common import whole_text
from tickflow.llm.packing import encoder, read_ranks

OPEN, CLOSE = "### ", "</turn>\n"
_TURN = re.compile(r"### ((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.DOTALL)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def escape(text: str) -> str:
    """Break up the control strings: no ``##`` and no ``</`` is left."""
    return re.sub(r"\\|(?<=#)#|(?<=<)/", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def write_turn(role: str, text: str) -> tuple[str, str]:
    """The head of a formatted turn, and its text with the closing mark."""
    return OPEN + escape(role).replace("\n", "\\\n") + "\n", escape(text) + CLOSE


@dataclass(frozen=True)
class Turn:
    """A formatted turn, its tokens, and the part of it that holds the text."""

    role: str
    written: str
    tokens: int
    text_from: int


@dataclass(frozen=True)
class Window:
    """Formatted text, its number of repeated turns, and the spans under the loss mask."""

    text: str
    repeated: int
    loss: list[tuple[int, int]]


def write_window(repeated: list[Turn], new: list[Turn]) -> Window:
    ends = list(accumulate(len(t.written) for t in repeated + new))
    loss = [
        (end - len(t.written) + t.text_from, end - len(CLOSE))
        for t, end in zip(new, ends[len(repeated) :])
        if t.role == "assistant"
    ]
    return Window("".join(t.written for t in repeated + new), len(repeated), loss)


def latest(turns: list[Turn], room: int) -> list[Turn]:
    """The latest turns that fit the room together."""
    sums = list(accumulate(t.tokens for t in reversed(turns)))
    return turns[len(turns) - bisect_right(sums, room) :]


def windows_of(turns: Iterable[Turn], budget: int, history: int) -> Iterator[Window]:
    """Cut one conversation into windows of at most ``budget`` tokens, up to ``history`` of them repeated."""
    system: list[Turn] = []
    repeated: list[Turn] = []
    new: list[Turn] = []
    used = 0
    for number, turn in enumerate(turns):
        if new and used + turn.tokens > budget:
            yield write_window(repeated, new)
            past = [t for t in repeated + new if not any(t is s for s in system)]
            head = system if sum(t.tokens for t in system) + turn.tokens <= budget else []
            room = budget - turn.tokens - sum(t.tokens for t in head)
            repeated, new = head + latest(past, min(history, room)), []
            used = sum(t.tokens for t in repeated)
        if number == 0 and turn.role == "system":
            system = [turn]
        new.append(turn)
        used += turn.tokens
    yield write_window(repeated, new)


def format_windows(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    budget: int = 2048,
    history: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Windows of all conversations: conv_id, window, text, repeated turns and loss spans."""
    ranks = conversations.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    @pandas_udf("long")
    def tokens(roles: pd.Series, texts: pd.Series) -> pd.Series:
        encode = encoder(ranks.value).encode_ordinary
        return pd.Series([len(encode("".join(write_turn(*turn)))) for turn in zip(roles, texts)], dtype="int64")

    rows = conversations.select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        whole_text(role_column).alias("role"),
        whole_text(text_column).alias("text"),
        tokens(whole_text(role_column), whole_text(text_column)).alias("tokens"),
    )

    def written(role: str, text: str, tokens: int) -> Turn:
        head, rest = write_turn(role, text)
        return Turn(role, head + rest, tokens, len(head))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "role", "text", "tokens"))))
        for conv_id, own in groupby(turns, lambda row: row[0]):
            for number, window in enumerate(windows_of((written(*turn) for _, *turn in own), budget, history)):
                loss = [{"start": a, "end": b} for a, b in window.loss]
                values = ([conv_id], [number], [window.text], [window.repeated], [loss])
                yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

    names = ["conv_id", "window", "text", "repeated", "loss"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), _SPANS]
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(
        write, "conv_id long, window long, text string, repeated long, loss array<struct<start: long, end: long>>"
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts that were written into a window."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read conversations back from their windows and digest their turns and learnt texts."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "text", "repeated", "loss"))))
        for conv_id, own in groupby(rows, lambda row: row[0]):
            turns, learnt = sha256(), sha256()
            n_turns = loss_chars = formatted = 0
            for _, text, repeated, loss in own:
                formatted += len(text)
                for role, said in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    learnt.update(said.encode())
                    loss_chars += len(said)
            values = (conv_id, n_turns, turns.hexdigest(), loss_chars, learnt.hexdigest(), formatted)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.mapInArrow(read, schema)
