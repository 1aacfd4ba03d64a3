"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import stored


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with edges a-b: the smallest node each one reaches."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def _shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each batch's edges by one edge from every node to its smallest known companion."""
    for batch in batches:
        ends = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        at = at.reshape(ends.shape)
        low = joined(len(nodes), at[0], at[1])
        far = low != np.arange(len(nodes))
        yield pa.record_batch([nodes[far], nodes[low[far]]], names=["a", "b"])


def _stars(links: DataFrame) -> bool:
    """Whether every node points to one smaller node at most, and none of those points on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in"))
    return (nodes.agg(F.max(F.col("out") + F.col("in"))).first()[0] or 0) <= 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (long columns a and b) to the smallest node it reaches.

    Returns ``node`` and ``component``. Each turn points all neighbours of a node
    to the smallest of them, first the larger neighbours, then the smaller ones,
    until only stars are left; turns grow with the logarithm of the longest path.
    A node with very many neighbours is never gathered: its minimum is
    pre-aggregated and joined back from a stored table, so that Spark can split
    the join. Nulls and loops are ignored.
    """
    plain = edges.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a != b")
    links = stored(plain.mapInArrow(_shorten, "a long, b long").distinct(), "links")
    while not _stars(links):
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "links")
        larger = stored(both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "links")
        smaller = larger.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(low.select("a", F.col("low").alias("b"))).distinct(), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
