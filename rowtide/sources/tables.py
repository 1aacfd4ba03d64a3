"""Reading the input tables.

Every input is one Parquet dataset named ``<name>.parquet`` under a data folder
(a file or a folder of files). Change messages carry Kafka's record columns:
topic, partition, offset, key, value, timestamp and headers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import configure


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def writer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "writer_schemas")


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dead_letters")
