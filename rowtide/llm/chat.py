"""Conversations as training texts: turns between control marks, with a loss mask.

A conversation becomes ``<|im_start|>role\\ntext<|im_end|>\\n`` for each turn. Control
marks inside roles and texts are escaped with one more backslash between ``<`` and
``|``, so reading back gives exactly what went in. The texts of a batch are laid
out at once: from the lengths of all segments come their places in one buffer,
and headers and contents are copied there by index.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import text_bytes

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
#: Stands for a line break inside a role.
ROLE_BREAK = "<|nl|>"
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.S)
_ESCAPED = re.compile(r"<(\\*)\\\|")


def _escape(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _copy(out: np.ndarray, to: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copies every piece of ``data`` between ``offsets`` to its place in ``out``."""
    out[np.repeat(to - offsets[:-1], np.diff(offsets)) + np.arange(len(data))] = data


def layout(conversations: np.ndarray, roles: pa.Array, texts: pa.Array, n: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formats turns, given the number of each one's conversation (0 to n - 1, ascending).

    Returns the formatted conversations and, for every turn, the code points at
    which its text starts and ends within its conversation.
    """
    roles = pc.replace_substring(_escape(roles), "\n", ROLE_BREAK)
    (role, role_at), (text, text_at) = text_bytes(roles), text_bytes(_escape(texts))
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (START, BREAK, END)]
    turns = len(conversations)
    lengths = np.empty((turns, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = map(len, fixed)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths).reshape(turns, 5)
    places = ends - lengths
    out = np.empty(int(lengths.sum()), np.uint8)
    for column, mark in zip((0, 2, 4), fixed, strict=True):
        out[places[:, column, None] + np.arange(len(mark))] = mark
    _copy(out, places[:, 1], role, role_at)
    _copy(out, places[:, 3], text, text_at)
    bounds = np.searchsorted(conversations, np.arange(n + 1))
    starts = np.append(places[:, 0], len(out))[bounds]
    formatted = pa.LargeStringArray.from_buffers(n, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(out))
    chars = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
    base = chars[starts[conversations]] if turns else np.empty(0, np.int64)
    return formatted.cast(pa.string()), chars[places[:, 3]] - base, chars[ends[:, 3]] - base


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            turns = part.column("turns")
            number, turn = pc.list_parent_indices(turns).to_numpy(), turns.flatten()
            roles = turn.field("role")
            formatted, start, end = layout(number, roles, turn.field("text"), part.num_rows)
            taught = pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False)
            bounds = np.searchsorted(number[taught], np.arange(part.num_rows + 1)).astype(np.int32)
            spans = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays([start[taught], end[taught]], fields=list(span)))
            yield pa.record_batch([part.column("conv_id"), formatted, spans], names=["conv_id", "formatted", "loss_spans"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation, from ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` are the code points (end exclusive) a model learns from: the
    text of each assistant turn. Turns are ordered by ``turn``; ties by role and
    text, repeated rows stay, null turns come first. Null roles and texts are
    empty. Rows without a conversation id are conversations of one turn each.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("one"))
    grouped = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    single = rows.filter("conv_id is null").select("conv_id", F.array("one").alias("turns"))
    return grouped.union(single).mapInArrow(_format, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted conversation was made from."""
    return [(unescape(role.replace(ROLE_BREAK, "\n")), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            turns = read_turns(formatted)
            learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
            digest = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{role}\n{text}\n" for role, text in turns), learned)]
            rows.append((conv_id, len(turns), digest[0], len(learned), digest[1], len(formatted)))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=[x.split()[0] for x in DIGESTS.split(", ")])


def chat_digests(turns: DataFrame) -> DataFrame:
    """What each formatted conversation gives when it is read back: turns and learned text, as digests."""
    return format_chats(turns).mapInArrow(_digest, DIGESTS)
