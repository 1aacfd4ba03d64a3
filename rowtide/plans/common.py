"""Shared building blocks for query jobs: inputs, typed records and Silver models.

All but ``stored_records`` are lazy; a job composes them and Spark plans the whole
query at once, so filters on the topic reach the Parquet scan and only the columns a
query needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import ingest, silver
from rowtide.session import stored
from rowtide.sources import tables
from rowtide.specs import topic_for


def spread(df: DataFrame) -> DataFrame:
    """Spread a source with fewer splits than the cluster has cores.

    A large input already has many splits and is left alone; a small one (a
    single-row-group file) would otherwise be decoded by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(tables.change_messages(spark, data_dir))


def schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.writer_schemas(spark, data_dir)


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change message with its outcome and typed row (see ``ingest.parse``)."""
    return ingest.parse(messages(spark, data_dir), schemas(spark, data_dir))


def records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Accepted typed records of one table, exact copies included."""
    msgs = tables.change_messages(spark, data_dir)
    mine = spread(msgs.filter(F.col("topic") == topic_for(table)))
    return ingest.records(mine, schemas(spark, data_dir), table)


def stored_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """:func:`records`, read by the quick way for plain messages and stored, for histories over very many messages.

    Storing them keeps the plan of the decoding out of the plans of later steps.
    """
    mine = spread(tables.change_messages(spark, data_dir).filter(F.col("topic") == topic_for(table)))
    return stored(ingest.table_rows(ingest.parse_rows(mine, schemas(spark, data_dir)), table), f"{table}-records")


def distinct_records(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Accepted typed records of one table, one per message position."""
    return records(spark, data_dir, table).dropDuplicates(["partition", "offset"]).drop("topic")


def model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Silver model built from the change messages."""
    table, build = silver.MODELS[name]
    return build(records(spark, data_dir, table))


def models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: model(spark, data_dir, name) for name in silver.MODELS}
