"""Near-duplicate documents: an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. Each document becomes the set of its distinct word shingles and a MinHash
   signature. Equal sets are one class from here on.
2. The forest: each tree sorts all classes by its own rotation of the signature.
   Neighbours that share the first ``DEPTH`` values are candidates; where very
   many share them, the region is descended further, value by value, until its
   parts are small. Candidates whose signatures agree well enough are put into
   one region.
3. Regions are only supersets of what may be linked. The texts of each region are
   read again and every pair in it that shares shingles is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components, joined
from rowtide.llm.memory import give_back, tidy
from rowtide.llm.tables import free_name, in_pair_blocks, looked_up, numbered
from rowtide.llm.words import NON_SPACE, mix, shingle_sets, text_slices, words_of
from rowtide.session import stored
from rowtide.sources.tables import read_table

DEPTH = 4
#: Chance that the forest misses a pair exactly at the threshold.
MISS = 1e-6
#: Candidates of one region that are compared with each other before it is descended.
REGION = 1024


def trees_for(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** DEPTH))


@tidy
def _signatures(batches: Iterable[pa.RecordBatch], width: int, trees: int) -> Iterator[pa.RecordBatch]:
    n = trees * DEPTH
    factors = mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    masks = mix(np.arange(n + 1, 2 * n + 1, dtype=np.uint64))
    for batch in batches:
        for part in text_slices(batch, "text"):
            grams, offsets = shingle_sets(words_of(part.column("text"), NON_SPACE), width)
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            lows = np.zeros((len(sizes), n), np.uint64)
            keys = np.zeros((len(sizes), 2), np.uint64)
            if len(full):
                starts = offsets[:-1][full]
                for k in range(n):
                    lows[full, k] = np.minimum.reduceat((grams ^ masks[k]) * factors[k], starts)
                for k in range(2):
                    keys[full, k] = np.add.reduceat(mix(grams ^ masks[k]), starts)
            lows = mix(lows)
            bands = lows.reshape(len(sizes), trees, DEPTH)
            tops = bands[:, :, 0].copy()
            for k in range(1, DEPTH):
                tops = mix(tops * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            tops = pa.ListArray.from_arrays(np.arange(0, tops.size + 1, trees, dtype=np.int32), tops.view(np.int64).ravel())
            keys = pa.array([x.tobytes() if s else None for x, s in zip(keys, sizes, strict=True)], pa.binary())
            sketches = pa.array([x.tobytes() for x in (lows & np.uint64(255)).astype(np.uint8)], pa.binary())
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), keys, tops, sketches], names=["doc_id", "n_shingles", "set_key", "tops", "sketch"])


def _agreeing(sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    a, b = [], []
    for i in range(0, len(sketches), 64):
        x, y = np.nonzero((sketches[i : i + 64, None, :] == sketches[None, :, :]).sum(2) >= least)
        a.append(x + i)
        b.append(y)
    return np.concatenate(a), np.concatenate(b)


def _descend(sketches: np.ndarray, depth: int, least: int) -> np.ndarray:
    """Labels for one sorted region: rows with one label may be linked.

    Parts of a region that is too large to compare as a whole are all tied to
    each other, which costs later comparisons but can't lose a link.
    """
    n = len(sketches)
    if n <= REGION:
        return joined(n, *_agreeing(sketches, least))
    label = np.arange(n)
    cuts = np.arange(0, n, REGION) if depth == sketches.shape[1] else np.flatnonzero(np.diff(sketches[:, depth], prepend=-1))
    for lo, hi in zip(cuts, [*cuts[1:], n], strict=True):
        own = _descend(sketches[lo:hi], depth + 1, least) + lo
        label[lo:hi] = np.where(own == lo, 0, own)
    return label


@tidy
def _regions(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Edges between candidates in one sorted part of the forest.

    A run of equal tops may go on in the parts before and after this one. Its
    first row is then also reported with the run itself (``top`` not null).
    """

    def runs(table: pa.Table) -> pa.RecordBatch:
        ids = table.column("node").to_numpy()
        tree, top = table.column("tree").to_numpy(), table.column("top").to_numpy()
        width = table.column("sketch")[0].as_py().__len__()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, width)
        cuts = np.flatnonzero(np.concatenate(([True], (top[1:] != top[:-1]) | (tree[1:] != tree[:-1]))))
        sizes = np.diff(np.append(cuts, len(ids)))
        two = cuts[sizes == 2]
        two = two[(sketches[two] == sketches[two + 1]).sum(1) >= least]
        a, b = [ids[two]], [ids[two + 1]]
        for lo, n in zip(cuts[sizes > 2], sizes[sizes > 2], strict=True):
            low = _descend(sketches[lo : lo + n], 0, least)
            far = low != np.arange(n)
            a.append(ids[lo : lo + n][far])
            b.append(ids[lo : lo + n][low[far]])
        return edges(np.concatenate(a), np.concatenate(b))

    def edges(a, b, tree=None, top=None):
        none = pa.nulls(len(a), pa.int64())
        return pa.record_batch([pa.array(a), none if b is None else pa.array(b), none.cast(pa.int32()) if tree is None else pa.array(tree), none if top is None else pa.array(top)], names=["a", "b", "tree", "top"])

    def mark(row: pa.Table) -> pa.RecordBatch:
        return edges(row.column("node").to_numpy(), None, row.column("tree").to_numpy(), row.column("top").to_numpy())

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is None:
            yield mark(table.slice(0, 1))
        else:
            table = pa.concat_tables([held, table])
        tree, top = table.column("tree").to_numpy(), table.column("top").to_numpy()
        last = int(np.flatnonzero((tree != tree[-1]) | (top != top[-1]))[-1]) + 1 if (tree[0], top[0]) != (tree[-1], top[-1]) else 0
        if last:
            yield runs(table.slice(0, last))
        held = table.slice(last)
        if held.num_rows > 64 * REGION:  # a run without end: its parts are tied through their first rows
            yield runs(held)
            yield mark(held.slice(0, 1))
            held = held.slice(held.num_rows - 1)
            yield mark(held)
    if held is not None:
        yield runs(held)
        yield mark(held.slice(0, 1))


def _spans(starts: np.ndarray, sizes: np.ndarray, limit: int = 1 << 21) -> Iterator[np.ndarray]:
    """Positions of several ranges one after another, in pieces of about ``limit``."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        own = sizes[at:to]
        yield np.arange(own.sum()) + np.repeat(starts[at:to] - np.cumsum(own) + own, own)
        at = to


def linked_groups(grams: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Labels of sets that are linked, directly or over others, by an intersection of ``percent`` of their union or more.

    Two such sets share one of their rarest members, so a set is compared only with
    those that it meets there. Of these, sets already in its group are left out: in a
    dense group the first set ties nearly all, and hardly any comparison is left.
    """
    n, sizes = len(offsets) - 1, np.diff(offsets)
    label = np.arange(n)
    members, ids, often = np.unique(grams, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    rarest = np.lexsort((ids, often[ids], owner))
    place = np.arange(len(ids)) - np.repeat(offsets[:-1], sizes)
    rare = rarest[place < np.repeat(sizes + (-percent * sizes) // 100 + 1, sizes)]
    own_rare, first_rare = ids[rare], np.searchsorted(owner[rare], np.arange(n + 1))
    meets, begin, until = np.empty(0, np.int64), np.zeros(len(members), np.int64), np.zeros(len(members), np.int64)
    mark = np.zeros(len(members), bool)
    for a in range(n):
        if a & (a - 1) == 0 or a % 512 == 0:  # forget members whose sets are all in one group by now
            left = np.flatnonzero(owner[rare] >= a)
            left = left[np.argsort(own_rare[left], kind="stable")]
            cuts = np.flatnonzero(np.diff(own_rare[left], prepend=-1))
            meets, groups = owner[rare][left], label[owner[rare][left]]
            begin[:], until[:] = 0, 0
            if len(left):
                mixed = np.minimum.reduceat(groups, cuts) != np.maximum.reduceat(groups, cuts)
                begin[own_rare[left][cuts[mixed]]] = cuts[mixed]
                until[own_rare[left][cuts[mixed]]] = np.append(cuts[1:], len(left))[mixed]
        rows = own_rare[first_rare[a] : first_rare[a + 1]]
        near = np.zeros(n, bool)
        for at in _spans(begin[rows], until[rows] - begin[rows]):
            near[meets[at]] = True
        near[: a + 1] = False
        others = np.flatnonzero(near & (label != label[a]))
        if not len(others):
            continue
        mark[ids[offsets[a] : offsets[a + 1]]] = True
        shared = np.zeros(len(others), np.int64)
        for lo in range(0, len(others), 256):
            some = others[lo : lo + 256]
            hits = np.concatenate([mark[at_ids] for at_ids in (ids[at] for at in _spans(offsets[some], sizes[some]))])
            shared[lo : lo + 256] = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
        mark[ids[offsets[a] : offsets[a + 1]]] = False
        tied = others[100 * shared >= percent * (sizes[a] + sizes[others] - shared)]
        if len(tied):
            joint = np.unique(np.append(label[tied], label[a]))
            label[np.isin(label, joint)] = joint[0]
    return label


def _confirm(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Edges of one work unit's exact links, shortened to one per document."""
    table = table.combine_chunks()
    grams, offsets = shingle_sets(words_of(table.column("text"), NON_SPACE), width)
    low = linked_groups(grams, offsets, percent)
    far = np.flatnonzero(low != np.arange(table.num_rows))
    ids = table.column("node").to_numpy()
    del grams, offsets
    give_back()
    return pa.table({"a": ids[far], "b": ids[low[far]]})


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups documents linked by shingle sets that overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Words are
    lower-cased and stand between white space. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether that is its own id).

    * Null text and text without words have no shingles and are linked with nothing.
    * A text of fewer than ``width`` words is one shingle.
    * Rows repeated under one id get the same answer; different texts under one
      id belong together.
    * A row without an id is linked with nothing: ``component_id`` is null and
      ``kept`` true.
    """
    trees = trees_for(percent)
    share = percent / 100
    # Five standard deviations below the expected agreement.
    least = math.floor(trees * DEPTH * (share - 5 * math.sqrt(share * (1 - share) / (trees * DEPTH))))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(
        docs.mapInArrow(partial(_signatures, width=width, trees=trees), "doc_id long, n_shingles long, set_key binary, tops array<long>, sketch binary"), "signatures"
    )
    named = found.filter("set_key is not null and doc_id is not null")
    classes = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("tops").alias("tops"), F.first("sketch").alias("sketch")), "classes")

    n = trees * DEPTH
    forest = classes.select("node", "sketch", F.posexplode("tops").alias("tree", "top")).selectExpr(
        "tree",
        "top",
        f"concat(substring(sketch, (tree + 1) * {DEPTH} % {n} + 1, {n}), substring(sketch, 1, (tree + 1) * {DEPTH} % {n})) as sketch",
        "node",
    )
    order = ["tree", "top", "sketch", "node"]
    near = stored(forest.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(partial(_regions, least=least), "a long, b long, tree int, top long"), "candidates")
    ties = near.filter("b is null").select("a", "tree", "top")
    ties = ties.join(ties.groupBy("tree", "top").agg(F.min("a").alias("b")), ["tree", "top"]).select("a", "b")
    regions = stored(connected_components(near.filter("b is not null").select("a", "b").union(ties)), "regions")

    # A long text counts as several rows, one for about 64 words.
    weighed = docs.withColumn("weight", F.floor(F.length("text") / 400) + 1)
    texts = weighed.join(looked_up(regions), docs.doc_id == regions.node).select("node", "text", "weight", F.col("component").alias("region"))
    units = in_pair_blocks(texts, "region", "node", floor=128, weight="weight").drop("weight")
    links = units.groupBy("bin", "left", "right").applyInArrow(lambda unit: _confirm(unit, width, percent), "a long, b long")
    groups = connected_components(links)

    answers = stored(classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id")), "answers")
    out = found.select("doc_id", "n_shingles", "set_key").join(answers, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, in_files: bool = False) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: the one with the smallest id.

    Every row is a document of its own, also if its id is missing or repeated.
    Rows without words are in no group and stay. ``in_files`` tells that ``docs`` is
    read straight from Parquet files, which spares a copy of it.
    """
    rows, number = numbered(docs, in_files)
    groups = near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), percent, width).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select(F.col(number).alias("row"), F.col("doc_id").alias("id")).join(groups, "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    kept = ids.groupBy("component_id").agg(F.min(order)["row"].alias("kept"))
    name = free_name(rows, "dropped")
    dropped = stored(ids.join(kept, "component_id").filter("row != kept").select(F.col("row").alias(name)), "dropped-documents")
    return rows.join(looked_up(dropped), F.col(number) == F.col(name), "left_anti").drop(number)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of every document of ``data_dir``, linked from 85 % overlap."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
