"""Reading landed files whose columns were never declared.

Such files each carry the types that were inferred from their own rows: the same
column is a number in one file, base64 text or a scale and value in another,
and an integer where every value was null. Files of equal shape are read
together, and their rows are converted by the rules for row images in change
messages.
"""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.operators.conform import conform
from rowtide.session import configure
from rowtide.specs import TableSpec, bronze_schema

META = ["_op", "_ingested_at"]


def files_by_shape(spark: SparkSession, locations: list[str], readers: int = 16) -> list[DataFrame]:
    """One DataFrame for each set of Parquet files with equal columns and types.

    Only footers are read here, by ``readers`` threads; like any file listing, the
    paths pass through the driver.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    paths = sorted(r.path for r in listed.load(locations).select("path").collect())
    with ThreadPoolExecutor(readers) as pool:
        shapes = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    groups = defaultdict(list)
    for path, shape in zip(paths, shapes):
        groups[shape.json()].append(path)
    return [spark.read.schema(T.StructType.fromJson(json.loads(shape))).parquet(*files) for shape, files in groups.items()]


def _value(field: T.StructField) -> Column:
    """A column as landed; inference stores a missing whole number as NaN."""
    value = F.col(f"`{field.name}`")
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value


def typed_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one shape with the declared columns of ``spec``, ``_op``, ``_ingested_at`` and ``fits``.

    Absent columns are null. A value that doesn't convert is null too, and its row
    has ``fits`` false; no row is left out. An ingest time that isn't one is null.
    """
    image = F.struct(*[_value(f).alias(f.name) for f in df.schema if f.name not in META])
    rows = df.select(F.to_variant_object(image).alias("image"), "_op", F.col("_ingested_at").try_cast("timestamp").alias("_ingested_at"))
    typed = conform(rows, spec, keep=META)
    return typed.select(*[c.name for c in spec.columns], *META, F.col("_conform_ok").alias("fits"))


def read_mixed_files(spark: SparkSession, locations: list[str], spec: TableSpec) -> DataFrame:
    """All rows of the Parquet files at ``locations`` (files or folders) as one typed table."""
    shapes = files_by_shape(configure(spark), locations)
    if not shapes:
        columns = [f for f in bronze_schema(spec) if f.name in {c.name for c in spec.columns} | set(META)]
        return spark.createDataFrame([], T.StructType([*columns, T.StructField("fits", T.BooleanType())]))
    return reduce(DataFrame.unionByName, [typed_rows(df, spec) for df in shapes])
