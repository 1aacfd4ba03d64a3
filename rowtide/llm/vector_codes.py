"""Vectors compressed to short codes: one codebook entry for each part of a vector.

Vectors become integers and are cut into equal parts. Every part position has a
codebook, trained by moving each entry to the mean of the parts nearest to it.
All sums are whole numbers, so the result doesn't depend on how Spark deals the rows.

The nearest entry is found by Orchard's search. Every entry has a list of all
others, nearest first. A part walks along the list of the best entry found so
far, jumps to the list of any better one, and stops at the first neighbour that
is more than twice as far from the best entry as the part itself: by the
triangle inequality nothing beyond it can be nearer to the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from rowtide.session import configure, stored
from rowtide.sources.tables import read_table

#: Scaled components are kept within this, so that squared distances fit a long.
LIMIT = 1 << 24


class NeighbourLists:
    """The codebook of one part position with every entry's neighbours, nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(2)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        ends = np.full((len(entries), 1), np.iinfo(np.int64).max)
        self.gaps = np.hstack([np.take_along_axis(gaps, self.order, 1), ends])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lowest of equally near ones, and its squared distance."""
        best = np.zeros(len(points), np.int64)
        error = ((points - self.entries[0]) ** 2).sum(1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[:, 0] = True
        place = np.zeros(len(points), np.int64)
        open_ = np.arange(len(points))
        while True:
            # Distances are squared, so twice the distance is four times the number.
            open_ = open_[self.gaps[best[open_], place[open_]] <= 4 * error[open_]]
            if not len(open_):
                return best, error
            entry = self.order[best[open_], place[open_]]
            place[open_] += 1
            new = ~seen[open_, entry]
            point, entry = open_[new], entry[new]
            seen[point, entry] = True
            far = ((points[point] - self.entries[entry]) ** 2).sum(1)
            better = (far < error[point]) | ((far == error[point]) & (entry < best[point]))
            point = point[better]
            best[point], error[point], place[point] = entry[better], far[better], 0


def _whole_numbers(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Leaves out vectors that are null or hold null or non-finite components, and scales the others."""
    for batch in batches:
        kept, data = [], []
        for i, vector in enumerate(batch.column("embedding")):
            if vector.is_valid and not vector.values.null_count:
                values = vector.values.to_numpy(zero_copy_only=False)
                if np.isfinite(values).all():
                    kept.append(i)
                    data.append(np.floor(np.clip(values * scale, -LIMIT, LIMIT)).astype(np.int32).tobytes())
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.record_batch([rows.column("vec_id"), rows.column("label"), pa.array(data, pa.binary())], names=["vec_id", "label", "whole"])


def _parts(column: pa.Array, books: np.ndarray) -> np.ndarray:
    """Vectors as an array of (part, vector, component), filled up with zeros."""
    parts, _, width = books.shape
    out = np.zeros((len(column), parts * width), np.int64)
    for i, data in enumerate(column.to_pylist()):
        values = np.frombuffer(data, np.int32)
        out[i, : len(values)] = values
    return out.reshape(len(column), parts, width).transpose(1, 0, 2)


def _sums(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One task's sums and counts of the parts nearest to each entry."""
    lists = [NeighbourLists(book) for book in books]
    sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        for part, points in enumerate(_parts(batch.column("whole"), books)):
            code, _ = lists[part].nearest(points)
            np.add.at(sums[part], code, points)
            counts[part] += np.bincount(code, minlength=books.shape[1])
    part, entry = np.nonzero(counts)
    values = np.concatenate([counts[part, entry][:, None], sums[part, entry]], axis=1)
    at = np.tile(np.arange(values.shape[1]), len(part))
    yield pa.record_batch([np.repeat(part, values.shape[1]), np.repeat(entry, values.shape[1]), at, values.ravel()], names=["part", "entry", "at", "value"])


def _codes(batches: Iterable[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    lists = [NeighbourLists(book) for book in books]
    for batch in batches:
        if not batch.num_rows:
            continue
        found = [lists[part].nearest(points) for part, points in enumerate(_parts(batch.column("whole"), books))]
        codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
        error = np.sum([far for _, far in found], axis=0, dtype=np.int64)
        yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), error], names=["vec_id", "label", "code", "error"])


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the scaled, floored components of every vector that can be coded."""
    configure(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>"))
    schema = rows.select("vec_id", "label").schema.add("whole", "binary")
    return stored(rows.mapInArrow(partial(_whole_numbers, scale=scale), schema), "whole-vectors")


def train_codebooks(whole: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), from the output of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids. In each round
    every entry moves to the floored mean of the parts nearest to it; an entry
    without any stays. Only sums per entry reach the driver.
    """
    longest = whole.agg(F.max(F.length("whole"))).first()[0] or 0
    width = -(-longest // (4 * parts))
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").toArrow().column("whole").combine_chunks()
    books = np.ascontiguousarray(_parts(first, np.empty((parts, 0, width))))
    for _ in range(rounds if len(first) else 0):
        sums = whole.select("whole").mapInArrow(partial(_sums, books=books), "part long, entry long, at long, value long")
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for part, entry, at, value in sums.groupBy("part", "entry", "at").agg(F.sum("value")).collect():
            total[part, entry, at] = value
        used = total[:, :, 0] > 0
        books = books.copy()
        books[used] = total[used][:, 1:] // total[used][:, :1]
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte per part) and ``error`` (squared distances summed over the parts)."""
    schema = whole.select("vec_id", "label").schema.add("code", "binary").add("error", "long")
    return whole.mapInArrow(partial(_codes, books=books), schema)


def decode(codes: DataFrame, books: np.ndarray, scale: int = 256) -> DataFrame:
    """``codes`` with the approximate ``embedding`` that each code stands for."""

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate([books[part, entry] for part, entry in enumerate(code)]) / scale for code in batch.column("code").to_pylist()]
            yield batch.append_column("embedding", pa.array(found, pa.list_(pa.float64())))

    return codes.mapInArrow(vectors, codes.select("*").schema.add("embedding", ArrayType(DoubleType())))


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (see ``encode``) and the codebooks they refer to.

    Takes ``vec_id``, ``embedding`` (array of numbers) and ``label``; other columns
    are ignored. ``entries`` may be 256 at most.

    * Vectors that are null or hold null or non-finite components are left out.
    * Vectors shorter than the longest, and lengths that ``parts`` doesn't divide, are filled up with zeros.
    * Repeated rows are coded each. With fewer vectors than ``entries`` the codebooks are as short.
    * Components whose scaled value is beyond 2^24 either way count as that limit.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook may have 1 to 256 entries")
    whole = whole_vectors(vectors, scale)
    books = train_codebooks(whole, parts, entries, rounds)
    return encode(whole, books), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers with commas between, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings of ``data_dir``, with their errors and those summed over equal labels."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
