"""Groups cut into pieces that one task can hold, and rows that are told apart without an id."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import stored

#: Rows that one task holds of a group at most, twice.
BLOCK = 4096
#: Rows of a few numbers that are sent to every task at most.
SENT = 1_000_000


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, in_files: bool = False) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for every row, and the name of that column.

    With ``in_files``, for a table read straight from Parquet files, the number is
    made of the file's and the row's place in it. Otherwise the rows are stored once more.
    """
    name = free_name(docs, "row_number")
    if not in_files:
        return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name
    path, number = free_name(docs, "file_path"), free_name(docs, "file_number")
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    places = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], f"`{path}` string, `{number}` long")
    rows = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(name)).join(F.broadcast(places), path)
    return rows.select(*docs.columns, (F.col(number) + F.col(name)).alias(name)), name


def looked_up(side: DataFrame) -> DataFrame:
    """A stored table of a few numbers a row as one side of a join: sent to every task if it is small, else shuffled and hashed."""
    return F.broadcast(side) if side.count() <= SENT else side.hint("shuffle_hash")


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand ``rows`` rows at once to Python; for tables with very large rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_pair_blocks(rows: DataFrame, group: str, spread: str, floor: int, weight: str | None = None) -> DataFrame:
    """Adds ``bin``, ``left``, ``right`` and ``block``: work units in which every pair of a group meets.

    Groups of up to ``floor`` rows stay whole, several to a bin. A larger group is
    cut into blocks by a hash of ``spread``, and every pair of blocks becomes a
    unit of its own; its rows are repeated once per block. There are at most 16
    blocks until a block reaches 4,096 rows, more beyond that, so a unit never
    holds more than about 8,192 rows. ``block`` is a row's own block. A column
    ``weight`` makes a row count as several.
    """
    sizes = stored(rows.groupBy(group).agg(F.sum(F.lit(1) if weight is None else F.col(weight)).alias("count")), "group-sizes")
    total = sizes.agg(F.sum("count")).first()[0] or 0
    size = F.least(F.lit(BLOCK), F.greatest(F.lit(floor), F.ceil(F.col("count") / 16)))
    large = stored(
        sizes.filter(F.col("count") > floor).select(F.col(group).alias("_group"), F.ceil(F.col("count") / size).cast("int").alias("_blocks")),
        "large-groups",
    )
    out = rows.join(large, F.col(group) == F.col("_group"), "left")
    out = out.withColumn("block", F.when(F.col("_blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64(spread), F.col("_blocks"))).cast("int"))
    others = F.when(F.col("_blocks").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return out.withColumn("_other", F.explode(others)).select(
        *rows.columns,
        F.when(F.col("_blocks").isNull(), F.pmod(F.xxhash64(group), F.lit(total // floor + 1))).otherwise(F.xxhash64(F.lit("large"), group)).alias("bin"),
        F.least("block", "_other").alias("left"),
        F.greatest("block", "_other").alias("right"),
        "block",
    )
