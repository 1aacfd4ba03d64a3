"""Near-duplicate vectors: random-hyperplane sign hashing in several tables, confirmed by exact cosine.

Equal vectors of one label are one class. Every table gives each class a bucket,
the signs of its products with random hyperplanes; classes that share a bucket
are compared exactly in blocks. A pair that meets in several tables is counted in
the first of them, which both sides' bucket numbers tell. Buckets narrow as the
input grows, and the number of tables follows so that the chance of missing a
pair at the threshold stays the same.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components, joined
from rowtide.llm.tables import in_pair_blocks
from rowtide.session import stored
from rowtide.sources.tables import read_table

#: Chance that no table holds a pair exactly at the threshold.
MISS = 1e-6
HASHED = "vec_id long, label string, vector binary, same binary, buckets array<long>"


def tables_for(rows: int, cosine: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables."""
    planes = max(6, math.ceil(math.log2(max(rows, 1) / 4096)))
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - meet))


def _hash(batches: Iterable[pa.RecordBatch], planes: int, tables: int) -> Iterator[pa.RecordBatch]:
    drawn: dict[int, np.ndarray] = {}
    powers = 1 << np.arange(planes, dtype=np.int64)
    for batch in batches:
        rows = []
        labels = batch.column("label").to_pylist()
        for label, values in zip(labels, batch.column("embedding"), strict=True):
            vector = None
            if label is not None and values.is_valid and not values.values.null_count:
                vector = values.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                with np.errstate(over="ignore"):
                    norm = np.sqrt(vector @ vector) if len(vector) else 0.0
                vector = vector if np.isfinite(norm) and norm > 0 else None
            if vector is None:
                rows.append((None, None, None))
                continue
            size = len(vector)
            if size not in drawn:
                drawn[size] = np.random.default_rng(size).standard_normal((planes * tables, size))
            signs = (drawn[size] @ (vector / norm) >= 0).reshape(tables, planes)
            data = vector.tobytes()
            rows.append((data, hashlib.blake2b(data + label.encode(), digest_size=16).digest(), signs @ powers))
        vectors, same, buckets = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.record_batch(
            [batch.column("vec_id"), batch.column("label"), pa.array(vectors, pa.binary()), pa.array(same, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            names=["vec_id", "label", "vector", "same", "buckets"],
        )


def _compare(key: tuple, unit: pa.Table, cosine: float) -> pa.Table:
    """Links of one work unit: for each class, how many vectors it meets here, and one it is tied to."""
    left, right = key[1].as_py(), key[2].as_py()
    unit = unit.combine_chunks().sort_by("bucket")
    ids, copies, table, bucket, block = (unit.column(k).to_numpy() for k in ("node", "copies", "table", "bucket", "block"))
    buckets = np.stack(unit.column("buckets").to_pylist())
    vectors = unit.column("vector").to_pylist()
    labels = unit.column("label").to_numpy()
    links = np.zeros(len(ids), np.int64)
    a, b = [], []
    cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    for lo, hi in zip(cuts, np.append(cuts[1:], len(ids)), strict=True):
        if hi - lo < 2:
            continue
        own = np.stack([np.frombuffer(v) for v in vectors[lo:hi]])
        norms = np.sqrt((own * own).sum(1))
        for at in range(0, hi - lo, 1024):
            x, y = np.nonzero(own[at : at + 1024] @ own.T >= cosine * norms[at : at + 1024, None] * norms)
            x, y = x + at + lo, y + lo
            fit = (x < y) & (labels[x] == labels[y])
            if left != right:
                fit &= block[x] != block[y]
            x, y = x[fit], y[fit]
            first = (buckets[x] == buckets[y]).argmax(1) == table[x]
            np.add.at(links, x[first], copies[y[first]])
            np.add.at(links, y[first], copies[x[first]])
            a.append(x)
            b.append(y)
    low = joined(len(ids), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(ids))
    out = np.flatnonzero((links > 0) | (low != np.arange(len(ids))))
    return pa.table({"node": ids[out], "links": links[out], "tied": ids[low[out]]})


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links vectors of one label whose cosine is ``cosine`` or more.

    Takes ``vec_id`` (long), ``embedding`` (array of numbers) and ``label``.
    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (whether that is its own).

    * A null label, and a vector that is null, empty or zero or has null or
      non-finite components, link with nothing. Vectors of different lengths
      don't link.
    * Repeated rows are vectors of their own that link with each other.
    * A row without an id counts as a partner; its own component is null unless
      it has an equal vector with an id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    planes, tables = tables_for(rows.count(), cosine)
    hashed = stored(rows.mapInArrow(partial(_hash, planes=planes, tables=tables), HASHED), "vector-hashes")
    classes = hashed.filter("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("label", "vector", "buckets")]
    )
    classes = stored(classes, "vector-classes")
    met = classes.filter("node is not null").select("node", "copies", "label", "vector", "buckets", F.posexplode("buckets").alias("table", "key"))
    met = met.withColumn("bucket", F.xxhash64("label", F.length("vector"), "table", "key")).drop("key")
    units = in_pair_blocks(met, "bucket", "node", floor=256)
    links = stored(units.groupBy("bin", "left", "right").applyInArrow(lambda key, unit: _compare(key, unit, cosine), "node long, links long, tied long"), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("tied").alias("b")))
    partners = links.groupBy("node").agg(F.sum("links").alias("links"))
    answers = classes.join(partners, "node", "left").join(groups, "node", "left")
    answers = stored(answers.select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "answers")
    component = F.coalesce("component_id", "vec_id")
    return hashed.select("vec_id", "same").join(answers, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked vectors among all embeddings of ``data_dir``."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
