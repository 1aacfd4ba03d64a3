"""Benchmark passages in training texts, found with a positional inverted index.

``build_index`` stores the postings of whole texts in segments: for every word of
a segment, the places where it stands. ``find_passages`` cuts the benchmark into
windows of words and looks each window up from its rarest word: the places of
that word, moved back by its offset in the window, are the possible starts, and
the postings of the next rarest words, moved likewise, are intersected with them.
Segments are searched where they lie, so frequent words and passages that many
documents share move no postings and gather nowhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.memory import tidy
from rowtide.llm.tables import free_name, looked_up, numbered, rows_per_batch
from rowtide.llm.words import ALPHANUMERIC, text_slices, words_of
from rowtide.session import stored
from rowtide.sources.tables import read_table

INDEX = "row_ids binary, doc_ids array<long>, first binary, terms binary, counts binary, places binary"
MATCHES = "doc_id long, n_words long, row_id long, passages array<struct<item_id:string,first_word:int,n_words:int,exact:boolean>>"
#: Words of benchmark items that are looked up in one pass over the index.
BLOCK_WORDS = 4_000_000
SEGMENT_BYTES = 4 << 20
#: Segments of the index, each of some megabytes, that a task holds at once.
SEGMENTS = 2
#: Possible starts of windows that are compared at once.
STARTS = 1 << 19
#: How far a word of a proximity match may stand from its place.
SLACK = 2


@tidy
def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text", SEGMENT_BYTES):
            words = words_of(part.column("text"), ALPHANUMERIC)
            terms, where = np.unique(words.hashes(), return_inverse=True)
            places = np.argsort(where, kind="stable").astype(np.int32)
            ids = part.column("doc_id")
            yield pa.record_batch(
                [
                    pa.array([part.column("row_id").to_numpy().tobytes()], pa.binary()),
                    pa.ListArray.from_arrays([0, len(ids)], ids),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (words.first.astype(np.int32), terms, np.bincount(where, minlength=len(terms)).astype(np.int32), places)),
                ],
                names=["row_ids", "doc_ids", "first", "terms", "counts", "places"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """Stores the positional index of ``doc_id`` (long) and ``text`` and returns its segments."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row_id"))
    return stored(rows.mapInArrow(_index, INDEX), "phrase-index")


class Windows:
    """Windows of one block of items: word hashes (one row a window, short ones padded), lengths and item numbers."""

    def __init__(self, ids: list[str | None], texts: list[str | None], width: int):
        self.ids = ids
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC)
        hashes, rows, items = words.hashes(), [], []
        for item, (lo, n) in enumerate(zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True)):
            for at in range(lo, lo + max(n - width, 0) + 1 if n else lo):
                rows.append((at, min(n, width)))
                items.append(item)
        starts, self.lengths = np.array(rows, np.int64).reshape(-1, 2).T
        self.items = np.array(items, np.int64)
        self.words = hashes[np.minimum(starts[:, None] + np.arange(width), max(len(hashes) - 1, 0))] if len(starts) else np.empty((0, width), np.uint64)


@tidy
def _search(batches: Iterable[pa.RecordBatch], windows, slack: int, fewest: float) -> Iterator[pa.RecordBatch]:
    w: Windows = windows.value
    width = w.words.shape[1]
    inside = np.arange(width) < w.lengths[:, None]
    for batch in batches:
        for row in batch.to_pylist():
            first, terms, counts, places = (np.frombuffer(row[k], t) for k, t in (("first", np.int32), ("terms", np.uint64), ("counts", np.int32), ("places", np.int32)))
            begins = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            at = np.minimum(np.searchsorted(terms, w.words), max(len(terms) - 1, 0))
            known = (terms[at] == w.words) & inside if len(terms) else np.zeros_like(inside)
            often = np.where(known, counts[at] if len(terms) else 0, 0)
            often[~inside] = np.iinfo(np.int32).max
            order = np.argsort(often, axis=1, kind="stable")
            found = []
            for near in (False, True) if slack else (False,):
                need = np.ceil(w.lengths * fewest).astype(np.int64) if near else w.lengths
                usable = np.flatnonzero((known.sum(1) >= need) & (w.lengths > (2 if near else 0)))
                found.append((not near, *_lookup(w, usable, need, order, often, at, begins, places, first, slack if near else 0)))
            yield _passages(row, first, w, found)


def _lookup(w: Windows, usable, need, order, often, at, begins, places, first, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows, with start and end words, at which enough of a window's words stand within ``slack`` of their place.

    A window may reach over the ends of a text with words that it may miss.
    """
    out = [(usable[:0],) * 3]
    keys = np.repeat(np.arange(len(begins) - 1, dtype=np.int64), np.diff(begins)) << 32 | places if len(usable) else None
    # Some word among the rarest (length - need + 1) known or missing ones must be present.
    missed = w.lengths - need
    for turn in range(int(missed[usable].max(initial=-1)) + 1):
        seeds = usable[missed[usable] >= turn]
        total = np.cumsum(often[seeds, order[seeds, turn]], dtype=np.int64)
        for mine in np.split(seeds, np.flatnonzero(np.diff(total // STARTS)) + 1):
            column = order[mine, turn]
            times = often[mine, column].astype(np.int64)
            window = np.repeat(mine, times)
            offset = np.repeat(column, times)
            within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            seed = places[np.repeat(begins[at[mine, column]], times) + within].astype(np.int64)
            row = np.searchsorted(first, seed, side="right") - 1
            start, hits = seed - offset, np.ones(len(seed), np.int64)
            for step in range(w.words.shape[1]):
                if step == turn or not len(start):
                    continue
                column = order[window, step]
                live = np.flatnonzero(column < w.lengths[window])
                own, column = window[live], column[live]
                term = np.where(often[own, column] > 0, at[own, column], -1)
                place = start[live] + column
                target = (term << 32) + np.maximum(place - slack, first[row[live]])
                spot = np.minimum(np.searchsorted(keys, target), len(keys) - 1)
                hits[live] += (term >= 0) & (keys[spot] >= target) & (keys[spot] <= (term << 32) + np.minimum(place + slack, first[row[live] + 1] - 1))
                left = w.lengths[window] - 1 - step if step > turn else w.lengths[window] - 2 - step
                keep = hits + np.maximum(left, 0) >= need[window]
                window, start, hits, row = window[keep], start[keep], hits[keep], row[keep]
            keep = hits >= need[window]
            window, start, row = window[keep], start[keep], row[keep]
            out.append((window, np.maximum(start, first[row]), np.minimum(start + w.lengths[window], first[row + 1])))
    window, start, end = (np.concatenate(x) for x in zip(*out, strict=True))
    return window, start, end


def _passages(row: dict, first: np.ndarray, w: Windows, found) -> pa.RecordBatch:
    """Joins overlapping windows of one item and kind into passages, by document."""
    parts = []
    for exact, window, start, end in found:
        doc = np.searchsorted(first, start, side="right") - 1
        parts.append(np.stack([doc, w.items[window], np.full(len(start), exact), start - first[doc], end - first[doc]], 1))
    spans = np.concatenate(parts).astype(np.int64)
    spans = spans[np.lexsort(spans.T[::-1])]
    out = [[] for _ in row["doc_ids"]]
    held = None
    for doc, item, exact, lo, hi in spans.tolist():
        if held and held[:3] == [doc, item, exact] and lo <= held[4]:
            held[4] = max(held[4], hi)
        else:
            held = [doc, item, exact, lo, hi]
            out[doc].append(held)
    passages = [[{"item_id": w.ids[i], "first_word": lo, "n_words": hi - lo, "exact": bool(exact)} for _, i, exact, lo, hi in x] for x in out]
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("exact", pa.bool_())]))
    return pa.record_batch(
        [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(first).astype(np.int64)), pa.array(np.frombuffer(row["row_ids"], np.int64)), pa.array(passages, kind)],
        names=["doc_id", "n_words", "row_id", "passages"],
    )


def _blocks(items: DataFrame, most: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Ids and texts of items in blocks of about ``most`` words, one block at a time on the driver."""
    ids, texts, size = [], [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text or "") // 5 + 1
        if size >= most:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_passages(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0, fewest: float = 0.8, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of benchmark ``items`` (item_id, text) in the documents of an index.

    A window is ``width`` consecutive words of an item; an item of fewer words is
    one window, one without words none. Words are lower-cased letters and digits.
    Returns a row per document: ``doc_id``, ``n_words``, ``passages``, an array of
    (item_id, first_word, n_words, exact). With ``slack`` above 0, proximity
    matches are reported besides exact ones (``exact`` false): windows of which
    at least the share ``fewest`` stands within ``slack`` words of its place.

    * Null and empty texts have no words and no passages.
    * Repeated documents and rows without an id are all reported, each by itself.
    * Items without an id are looked up too and reported under a null id.
    """
    context = index.sparkSession.sparkContext
    parts = [
        index.mapInArrow(partial(_search, windows=context.broadcast(Windows(ids, texts, width)), slack=slack, fewest=fewest), MATCHES)
        for ids, texts in _blocks(items, block_words)
    ]
    if len(parts) == 1:
        return parts[0].drop("row_id")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("passages")).alias("passages")).drop("row_id")


def contaminated_words(index: DataFrame, items: DataFrame, width: int = 10, slack: int = SLACK) -> DataFrame:
    """How many words of each document stand in benchmark passages, and of which items.

    ``n_hit``, ``item_ids`` and the columns made of them tell of exact passages.
    ``n_near`` counts the words that stand in proximity matches only, and
    ``near_ids`` lists the items that were found in no other way.
    """
    of = lambda exact: F.filter("passages", lambda p: p.exact == exact)
    places = lambda found: F.array_distinct(F.flatten(F.transform(found, lambda p: F.sequence(p.first_word, p.first_word + p.n_words - 1))))
    exact, near = of(True), of(False)
    found = find_passages(index, items, width, slack).select(
        "doc_id",
        "n_words",
        F.size(places(exact)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(exact.item_id)).alias("item_ids"),
        F.size(F.array_except(places(near), places(exact))).cast("long").alias("n_near"),
        F.array_sort(F.array_except(near.item_id, exact.item_id)).alias("near_ids"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids",
        "n_near",
        "near_ids",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words found in every document of ``data_dir``."""
    return contaminated_words(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))


def without_passages(docs: DataFrame, items: DataFrame, width: int = 10, slack: int = SLACK, in_files: bool = False) -> DataFrame:
    """The documents that hold no window of any item, exactly or nearly, with all their columns.

    Every row is judged by itself, also if its id is missing or repeated.
    ``in_files`` tells that ``docs`` is read straight from Parquet files, which
    spares a copy of it.
    """
    rows, number = numbered(docs, in_files)
    name = free_name(rows, "hit")
    found = contaminated_words(build_index(rows.select(F.col(number).alias("doc_id"), "text")), items, width, slack)
    with rows_per_batch(docs.sparkSession, SEGMENTS):
        hit = stored(found.filter("n_hit + n_near > 0").select(F.col("doc_id").alias(name)), "contaminated-documents")
    return rows.join(looked_up(hit), F.col(number) == F.col(name), "left_anti").drop(number)
