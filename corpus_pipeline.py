"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is
stored before the next one starts, so a lost executor or a restart never repeats
a finished stage. Every stage takes a table that is read straight from Parquet files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.boilerplate import without_repeated_lines
from rowtide.llm.decontamination import without_passages
from rowtide.llm.language import in_known_languages
from rowtide.llm.near_duplicates import without_near_duplicates
from rowtide.llm.packing import pack_documents, rank_file
from rowtide.session import configure, stored
from rowtide.sources.tables import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language is recognised."""
    return in_known_languages(docs)


def no_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes lines that a source repeats on many documents out of their texts."""
    cleaned = without_repeated_lines(docs, host="source")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs, in_files=True)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark"), in_files=True)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents that are left."""
    return pack_documents(docs, rank_file())


#: Documents that a task hands to Python at once. Texts are long, and several such batches are in memory together.
BATCH = 1000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage, run with ``BATCH`` rows a batch for the rest of the session."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH)
        return stage(spark, docs, data_dir)

    return run_stage


STAGES = [
    ("language", in_small_batches(recognised_language)),
    ("lines", in_small_batches(no_repeated_lines)),
    ("near duplicates", in_small_batches(one_of_each_group)),
    ("benchmark", in_small_batches(no_benchmark_passages)),
    ("packing", in_small_batches(packed_sequences)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; null texts, repeated rows and empty tables pass through as each stage defines."""
    docs = read_table(configure(spark), data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
