"""Plan fences for long chains of derived columns.

Catalyst pushes a filter below a projection by substituting each referenced
column with its defining expression. After the many small projections of
decoding and conforming, that substitution copies the same large expressions
into the filter over and over, which can exhaust the driver while planning. A
projection that holds a non-deterministic expression is never crossed by filter
pushdown, so re-emitting the key outcome columns behind a cheap
non-deterministic guard keeps later filters right above the stage that made
them, where they reference finished columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame, *columns: str) -> DataFrame:
    guard = F.spark_partition_id() >= 0
    return df.withColumns({c: F.when(guard, F.col(c)) for c in columns})
