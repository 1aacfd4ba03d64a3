"""Layout of landed data: Bronze rows by hour, and what is kept of every message by day.

Bronze lies in ``<root>/bronze/<table>/year=YYYY/month=MM/day=DD/hour=HH/write=<id>/``
with zero-padded text levels taken from the UTC ingest time. The commit list
(``commits.py``) says which of these folders are in force, so rows are read with
``bronze_scan`` and not by listing the folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.sources.commits import Commits, values_of
from rowtide.specs import TABLES, bronze_schema

HOUR_PARTS = ["year", "month", "day", "hour"]
#: One row per landed message, whichever side it went to.
OUTCOMES = "topic string, partition int, offset bigint, table_name string, accepted boolean, op string, error_code string, ingested_at timestamp"
DEAD_LETTERS = "dlq_topic string, partition int, offset bigint, value binary, error_code string, headers array<struct<key: string, value: binary>>"
UNDECLARED = "topic string, table_name string, image string, _op string, _ingested_at timestamp, _partition int, _offset bigint"
ARCHIVED = "topic string, partition int, offset bigint, table_name string, error_reason string, raw_value string, raw_base64 string, archived_at timestamp"
#: Tables kept by day beside Bronze, with their columns.
DAILY = {"outcomes": OUTCOMES, "dead_letters": DEAD_LETTERS, "undeclared": UNDECLARED, "archived": ARCHIVED}


def hour_folders(ts: Column) -> dict[str, Column]:
    """Zero-padded UTC year, month, day and hour of ``ts``."""
    return {"year": F.date_format(ts, "yyyy"), "month": F.date_format(ts, "MM"), "day": F.date_format(ts, "dd"), "hour": F.date_format(ts, "HH")}


def day_folders(ts: Column) -> dict[str, Column]:
    return {name: c for name, c in hour_folders(ts).items() if name != "hour"}


def between(folders: Iterable[str], first: str, last: str) -> list[str]:
    """The day or hour folders from one hour to another, both written like ``2025013107``."""
    times = {f: "".join(values_of(f)) for f in folders}
    return [f for f, t in times.items() if first[: len(t)] <= t <= last[: len(t)]]


def bronze_table(table: str) -> str:
    return f"bronze/{table}"


def stored_schema(name: str) -> StructType:
    """Columns of a stored table: ``bronze/<table>`` or one of ``DAILY``."""
    return StructType.fromDDL(DAILY[name]) if name in DAILY else bronze_schema(TABLES[name.removeprefix("bronze/")])


def bronze_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted rows of one table with the Bronze columns, from ``ingest.parse`` output."""
    return parsed.filter(F.col(f"row_{table}").isNotNull()).select(
        *[F.col(f"row_{table}.{c}").alias(c) for c in TABLES[table].column_names],
        "_op",
        "_ingested_at",
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
    )


def writers(df: DataFrame) -> int:
    """Tasks that write many small folders. Without a number, Spark merges small partitions and one task makes all folders in turn."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def write_hourly(df: DataFrame, path: str, ts: Column, batch: str, fmt: str = "parquet", drop: tuple[str, ...] = (), **options: str) -> None:
    """Writes ``df`` under hour folders of ``ts`` and a ``batch=<batch>`` folder, one file an hour.

    For files that others read directly: a replay of the same batch replaces exactly its own folders.
    A day's hours are written by one task, which makes the folders above them once.
    """
    out = df.withColumns(hour_folders(ts)).withColumn("batch", F.lit(batch)).repartition(writers(df), *HOUR_PARTS[:3]).drop(*drop)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options).partitionBy(*HOUR_PARTS, "batch").format(fmt).save(path)


def bronze_scan(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every Bronze row in force of one table, with its declared columns plus _op, _ingested_at, _partition and _offset."""
    return Commits(spark, root).read(bronze_table(table), bronze_schema(TABLES[table]))


def bronze_records(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bronze rows in the record shape the Silver models take."""
    df = bronze_scan(spark, root, table)
    return df.withColumnRenamed("_partition", "partition").withColumnRenamed("_offset", "offset")
