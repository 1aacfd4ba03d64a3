"""Structured Streaming jobs: continuous ingest, dead-letter archive and live tables.

All jobs read their source from the earliest row, keep their own checkpoint and
write through ``foreachBatch``. The ingest clock is the message timestamp, so how
rows fall into micro-batches never changes a value. Messages may arrive in any
order and more than once, and a micro-batch may run again after a failure: each
message is landed once, since its position is looked up in the lake itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators import decode as D
from rowtide.operators import dlq, ingest
from rowtide.operators.silver import latest_by_key
from rowtide.plans import lake, landing
from rowtide.session import configure, run_folder
from rowtide.sources import tables
from rowtide.sources.commits import Commits

KEY = D.MESSAGE_KEY
#: Consecutive offsets of one partition whose messages are counted in one state row.
OFFSETS = 10_000


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet folder, or nothing before its first batch is written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.schema(schema).parquet(path)


def file_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """A table's Parquet files (``<name>*.parquet``) read as a stream, oldest file first."""
    pattern = f"{data_dir.rstrip('/')}/{name}*.parquet"
    schema = spark.read.parquet(pattern).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], flush_rows: int = 500, flush_after: str = "30s") -> DataFrame:
    """The change topics from the earliest offset (needs the Kafka connector).

    A batch starts once ``flush_rows`` messages wait or ``flush_after`` has
    passed, whichever is first, and takes all that wait.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .option("includeHeaders", "true")
        .option("minOffsetsPerTrigger", flush_rows)
        .option("maxTriggerDelay", flush_after)
        .load()
    )


class IngestWriter:
    """``foreachBatch`` body of the streaming ingest: lands what the lake doesn't hold yet."""

    def __init__(self, schemas: DataFrame, root: str):
        self.schemas = schemas
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lake.land(batch, self.schemas, self.root)


def start_ingest(source: DataFrame, schemas: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the continuous ingest. By default it looks every second whether a flush is due, which the source decides."""
    writer = source.writeStream.foreachBatch(IngestWriter(schemas, root)).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the change messages through the ingest until all are consumed."""
    configure(spark)
    root = run_folder(spark, "ingest_stream")
    q = start_ingest(
        file_stream(spark, data_dir, "change_messages"),
        tables.writer_schemas(spark, data_dir),
        root,
        f"{root}/_checkpoint",
        {"availableNow": True},
    )
    q.awaitTermination()
    return lake.read_outcomes(spark, root)


class ArchiveWriter:
    """``foreachBatch`` body of the dead-letter archive."""

    def __init__(self, root: str, stream_id: str):
        self.root = root
        self.stream_id = stream_id

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = lake.without_landed(batch, Commits(batch.sparkSession, self.root), "archived").dropDuplicates(KEY)
        landing.write_archive(dlq.archive_rows(fresh), self.root, f"{self.stream_id}-{batch_id:012d}")


def dlq_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives dead letters as a second stream with its own checkpoint."""
    configure(spark)
    root = run_folder(spark, "dlq_stream")
    q = (
        file_stream(spark, data_dir, "dead_letters")
        .writeStream.foreachBatch(ArchiveWriter(root, "dlq"))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return landing.read_archive(spark, root)


def stream_table_activity(spark: SparkSession, data_dir: str, lateness: str = "24 hours") -> DataFrame:
    """Hourly accepted and rejected counts per table by change time, kept up to date.

    A one-hour tumbling window on the message timestamp with a watermark of
    ``lateness``; windows stay open until the watermark passes them, so late
    messages within the bound still count. Exact copies count once: each
    window counts distinct message positions, in blocks of consecutive offsets,
    so a busy hour is spread over many small states. Each micro-batch writes the
    blocks it updated; the newest writes of a window's blocks add up to its count.
    """
    configure(spark)
    root = run_folder(spark, "stream_table_activity")
    msgs = file_stream(spark, data_dir, "change_messages")
    parsed = ingest.parse(msgs, tables.writer_schemas(spark, data_dir))
    pos = F.struct("partition", "offset")
    counts = (
        parsed.select("table_name", "timestamp", "partition", "offset", F.col("error_code").isNull().alias("ok"))
        .withWatermark("timestamp", lateness)
        .groupBy("table_name", F.window("timestamp", "1 hour"), "partition", F.floor(F.col("offset") / OFFSETS).alias("block"))
        .agg(
            F.collect_set(F.when(F.col("ok"), pos)).alias("_acc"),
            F.collect_set(F.when(~F.col("ok"), pos)).alias("_rej"),
        )
        .select(
            "table_name",
            F.col("window.start").alias("window_start"),
            "partition",
            "block",
            F.size("_acc").cast("long").alias("accepted"),
            F.size("_rej").cast("long").alias("rejected"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(f"{root}/activity")

    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    updates = spark.read.parquet(f"{root}/activity")
    w = Window.partitionBy("table_name", "window_start", "partition", "block").orderBy(F.col("batch").desc())
    latest = updates.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return latest.groupBy("table_name", "window_start").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


STATE_COLUMNS = [
    "item_id",
    "product_name",
    "current_stock",
    "unit_price",
    "created_at",
    "created_by",
    "modified_at",
    "modified_by",
]


VERSIONS = (
    "item_id bigint, product_name string, current_stock int, unit_price decimal(10,2), created_at timestamp_ntz, created_by string, "
    "modified_at timestamp_ntz, modified_by string, last_seen_at timestamp, _partition int, _offset bigint, _deleted boolean, v bigint"
)


class CurrentStateWriter:
    """``foreachBatch`` body keeping a current-state table of products.

    The table is stored in versions, one folder per micro-batch; each batch
    reads the previous version and keeps per item the newest record by
    (_ingested_at, partition, offset) among the stored row and the batch's
    records. Deleted items stay as marked rows, so that an older record arriving
    later can't bring them back; ``current`` leaves them out. Replaying a batch
    rewrites the same version.
    """

    def __init__(self, schemas: DataFrame, root: str):
        self.schemas = schemas
        self.path = f"{root}/current"

    def version(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The last version, or the last one before a batch."""
        versions = read_if_written(spark, self.path, VERSIONS)
        if versions is not None and before is not None:
            versions = versions.filter(F.col("v") < before)
        last = None if versions is None else versions.agg(F.max("v")).first()[0]
        return None if last is None else versions.filter(F.col("v") == last).drop("v")

    def current(self, spark: SparkSession) -> DataFrame:
        last = self.version(spark)
        rows = spark.createDataFrame([], VERSIONS) if last is None else last
        return rows.filter("NOT _deleted").select(*STATE_COLUMNS, "last_seen_at")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recs = ingest.records(batch.filter(F.col("topic") == "cdc.APP.PRODUCTS"), self.schemas, "products")
        rows = recs.select(
            *[F.col(c) for c in STATE_COLUMNS if c != "current_stock"],
            F.col("quantity").alias("current_stock"),
            F.col("_ingested_at").alias("last_seen_at"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
            (F.col("_op") == "delete").alias("_deleted"),
        )
        previous = self.version(batch.sparkSession, batch_id)
        if previous is not None:
            rows = rows.unionByName(previous)
        newest = latest_by_key(rows, ["item_id"], ["last_seen_at", "_partition", "_offset"])
        out = newest.withColumn("v", F.lit(batch_id).cast("long")).checkpoint(eager=True)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("v").parquet(self.path)


def stream_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live current-state products table, upserted per micro-batch."""
    configure(spark)
    root = run_folder(spark, "stream_current_products")
    writer = CurrentStateWriter(tables.writer_schemas(spark, data_dir), root)
    q = (
        file_stream(spark, data_dir, "change_messages")
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return writer.current(spark)
