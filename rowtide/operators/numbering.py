"""Gapless row numbers over sorted rows, without a single-partition step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import stored


def number_rows(rows: DataFrame, groups: list[str], order: list[Column], out: str) -> DataFrame:
    """Numbers the rows of every group from 0 in ``order``.

    Rows are sorted by range over the cluster and stored together with their
    range and their place in it. A group's number in a range then starts at its
    count in all earlier ranges. That table of counts has at most one row per
    range plus one per group. Groups may be null; rows equal in ``order`` are
    numbered either way round.
    """
    keys = [F.col(g) for g in groups]
    ranged = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_range"), *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_from"))
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(
        F.col("_range").alias("_r"),
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_from")).alias("_shift"),
    )
    same = part == F.col("_r")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(first, same).select(*rows.columns, (F.col("_place") + F.col("_shift")).alias(out))
