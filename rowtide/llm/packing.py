"""Token sequences of a fixed length, filled by vector best-fit.

Documents are tokenised and cut into pieces. What a piece needs (tokens, one place,
the square of its length for attention) depends on its length only, so the
packing is worked out on the counts of the lengths: many sequences that are
filled alike are one entry with a number of copies. The result is a list of
placements, as long for a million pieces as for a billion, which every piece
looks up by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.bpe import ByteBpe
from rowtide.llm.memory import tidy
from rowtide.llm.words import text_slices
from rowtide.operators.numbering import number_rows
from rowtide.session import stored
from rowtide.sources.tables import read_table

PACKED = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
PIECES = "doc_id long, piece int, start long, length long, ids binary"


@tidy
def _cut(batches: Iterable[pa.RecordBatch], ranks: str, most: int, end: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document. A longer document's first piece takes the remainder, all others are full."""
    bpe = ByteBpe.load(ranks)
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, first = bpe.encode(part.column("text"), end)
            sizes = np.diff(first)
            number = -(-sizes // most)
            doc = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
            head = (sizes - (number - 1) * most)[doc]
            start = np.where(piece == 0, 0, head + (piece - 1) * most)
            length = np.where(piece == 0, head, most)
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), _binary(ids.astype(bpe.id_type), np.append(first[doc] + start, first[-1]))],
                names=["doc_id", "piece", "start", "length", "ids"],
            )


def _binary(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    offsets = (first * ids.itemsize).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())


@tidy
def _widen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns the token ids that moved between steps into 32-bit ones."""
    for batch in batches:
        ids, length = batch.column("ids").to_pylist(), batch.column("length").to_numpy()
        width = len(ids[0]) // int(length[0]) if ids else 4
        wide = _binary(np.frombuffer(b"".join(ids), f"<u{width}").astype("<u4"), np.concatenate(([0], np.cumsum(length))))
        yield pa.record_batch([*(batch.column(k) for k in PACKED), wide], names=[*PACKED, "ids"])


def plan_sequences(counts: dict[int, int], room: tuple[float, float, float], weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm") -> list[tuple[int, int, int, int, int]]:
    """Places pieces, given as {length: count}, from long to short.

    ``room`` is what a sequence can take of tokens, pieces and attention cost.
    Among the open sequences in which a piece fits under every limit, the best is
    the one with the smallest weighted norm of what stays free (``rule`` "norm")
    or the largest weighted product of free room and need ("dot"). Returns
    placements (length, first rank, number, first sequence, offset): so many
    pieces of that length go to as many consecutive sequences.
    """
    scale = np.array(weights) / np.square(room)
    free = np.empty((64, 3))
    first, copies = np.empty(64, np.int64), np.zeros(64, np.int64)
    used = sequences = 0
    out = []
    for length in sorted(counts, reverse=True):
        need, left, rank = np.array([length, 1, length * length], float), counts[length], 0
        if (need > np.array(room)).any():
            raise ValueError(f"a piece of {length} tokens is over a sequence's limits")
        while left:
            fits = np.flatnonzero((copies[:used] > 0) & (free[:used] >= need).all(1))
            if len(fits):
                rest = free[fits] - need
                score = -(rest * rest) @ scale if rule == "norm" else free[fits] @ (need * scale)
                at = int(fits[score.argmax()])
                number = min(left, int(copies[at]))
                begin, offset, after = int(first[at]), int(room[0] - free[at, 0]), free[at] - need
                first[at] += number
                copies[at] -= number
            else:
                many = int(min(np.array(room) // need))
                number = -(-left // many)
                begin, offset, after = sequences, 0, np.array(room) - need
                sequences += number
            out.append((length, rank, number, begin, offset))
            left, rank = left - number, rank + number
            spare = np.flatnonzero(copies[:used] == 0)
            at = int(spare[0]) if len(spare) else used
            if at == used:
                used += 1
                if used > len(copies):
                    free, first, copies = np.concatenate((free, free)), np.concatenate((first, first)), np.concatenate((copies, copies * 0))
            free[at], first[at], copies[at] = after, begin, number
    return out


@tidy
def _place(batches: Iterable[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    placements = plan.value
    keys = placements[:, 0] << 40 | placements[:, 1]
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
        row = placements[np.searchsorted(keys, length << 40 | rank, side="right") - 1]
        yield pa.record_batch(
            [*(batch.column(k) for k in ("doc_id", "piece", "start", "length", "_key")), pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
            names=["doc_id", "piece", "start", "length", "_key", "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame, ranks: str, tokens: int = 1024, pieces: int | None = None, attention: float | None = None, end: int = 2, weights: tuple[float, float, float] = (1.0, 0.0, 0.0), rule: str = "norm"
) -> DataFrame:
    """Packs whole documents (``doc_id``, ``text``) into sequences of at most ``tokens`` tokens.

    ``ranks`` is the path of a byte-level BPE's rank file; ``end`` is put after
    each document. Only documents longer than a sequence are cut. ``pieces`` and
    ``attention`` (sum of squared piece lengths) limit a sequence further; by
    default they allow whatever fits. Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit tokens),
    ``sequence_id`` and ``offset``.

    Null and empty texts are the end token alone. Repeated rows and rows without
    an id are packed like all others.
    """
    room = (tokens, pieces or tokens, attention or float(tokens) ** 2)
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    cut = stored(rows.mapInArrow(partial(_cut, ranks=ranks, most=tokens, end=end), PIECES).withColumn("_key", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    plan = np.array(plan_sequences(counts, room, weights, rule), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    ranked = number_rows(cut.drop("ids"), ["length"], [F.col("_key")], "_rank")
    placed = ranked.mapInArrow(partial(_place, plan=docs.sparkSession.sparkContext.broadcast(plan)), "doc_id long, piece int, start long, length long, _key long, sequence_id long, offset long")
    packed = placed.join(cut.select("_key", "ids"), "_key").select(*PACKED, "ids")
    return packed.mapInArrow(_widen, packed.schema)


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``data_dir`` in sequences of up to 1,024 tokens; token ids as a checksum."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), rank_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
