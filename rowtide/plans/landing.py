"""Landing jobs: Bronze ingest, dead letters, compaction, replay, Silver refresh and merge.

These jobs write. Each run writes below a fresh folder under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), returns a DataFrame read
back from what it wrote, and never deletes data it did not write itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import decode as D
from rowtide.operators import dlq, ingest, silver
from rowtide.operators.snapshot import snapshot_messages
from rowtide.plans import lake
from rowtide.plans.common import distinct_records, records, schemas
from rowtide.plans.source_jobs import STAGED
from rowtide.session import configure, run_folder, stored
from rowtide.sources import bronze, tables
from rowtide.sources.commits import Commits, sizes_of
from rowtide.sources.mixed_files import read_mixed_files
from rowtide.specs import TABLES, topic_for


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands every change message (Bronze or dead letter) and returns one outcome row per message."""
    root = run_folder(spark, "bronze_ingest")
    lake.land(tables.change_messages(spark, data_dir), schemas(spark, data_dir), root)
    return lake.read_outcomes(spark, root)


def dlq_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter messages for every distinct rejected change message."""
    msgs = D.distinct_messages(tables.change_messages(spark, data_dir))
    rejected = ingest.parse_rows(msgs, schemas(spark, data_dir)).filter("error_code is not null")
    return stored(dlq.publish(rejected), "dlq_publish")


def publish_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends all new dead letters, and the old ones that pass today's rules, to their topics; returns what was sent."""
    configure(spark)
    registry = schemas(spark, data_dir)
    letters = dlq.as_source_messages(D.distinct_messages(tables.dead_letters(spark, data_dir)))
    redriven = ingest.parse(letters, registry).filter("error_code is null")
    sent = f"{run_folder(spark, 'publish_to_topics')}/topics"
    dlq.send(dlq.outgoing(dlq_publish(spark, data_dir), redriven), "parquet", path=sent)
    return spark.read.parquet(sent)


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    letters = D.distinct_messages(tables.dead_letters(spark, data_dir))
    return dlq.archive_rows(letters)


def write_archive(rows: DataFrame, root: str, batch: str) -> None:
    """JSON objects under dlq/<table>/year=/month=/day=/hour= of the archive time, and a log of what they hold.

    Tables are those that occur; there are as many as topics. A batch that is
    written again replaces its own objects; the log takes it in once all are there.
    """
    commits = Commits(rows.sparkSession, root)
    kept = stored(rows, "archive")
    days = bronze.day_folders(F.col("archived_at"))
    sizes = sizes_of(kept, days)
    marks = kept.groupBy("topic", "partition").agg(F.max("offset").alias("last")).collect()

    def write(table: str) -> None:
        part = kept.filter(F.col("table_name") == table).select(
            "topic", "error_reason", "raw_value", dlq.iso_utc(F.col("archived_at")).alias("archived_at"), F.col("archived_at").alias("_at")
        )
        bronze.write_hourly(part, f"{root}/dlq/{table}", F.col("_at"), batch, fmt="json", drop=("_at",), ignoreNullFields="false")

    lake.side_by_side(rows.sparkSession, write, [r["table_name"] for r in kept.select("table_name").distinct().collect()])
    log = commits.write(kept.repartition(bronze.writers(kept), *days.values()), "archived", days, sizes)
    commits.commit(log, marks={f"{r['topic']}/{r['partition']}": r["last"] for r in marks})


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return Commits(spark, root).read("archived", bronze.stored_schema("archived"))


def dlq_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives each distinct dead letter as JSON and returns the archive's log."""
    configure(spark)
    root = run_folder(spark, "dlq_archive")
    write_archive(_archive(spark, data_dir), root, "full")
    return read_archive(spark, root)


def dlq_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _archive(spark, data_dir)
    return a.groupBy("table_name", "error_reason").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.min("archived_at").alias("first_at"),
        F.max("archived_at").alias("last_at"),
    )


def dlq_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-validates dead letters with today's rules and registry; republishes those that pass.

    An empty value counts as zero bytes (the original null is lost).
    """
    root = run_folder(spark, "dlq_redrive")
    letters = D.distinct_messages(tables.dead_letters(spark, data_dir))
    as_messages = dlq.as_source_messages(letters)
    parsed = ingest.parse(as_messages, schemas(spark, data_dir)).persist()
    try:
        passing = parsed.filter(F.col("error_code").isNull()).select("topic", "key", "value", "partition", "offset")
        passing.write.mode("overwrite").parquet(f"{root}/redriven")
        result = parsed.select(
            F.concat(F.lit(dlq.DLQ_PREFIX), F.col("topic")).alias("topic"),
            "partition",
            "offset",
            F.col("topic").alias("source_topic"),
            "error_code",
            F.col("error_code").isNull().alias("redriven"),
        )
        result.write.mode("overwrite").parquet(f"{root}/result")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/result")


def rows_per_hour(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of a Bronze table as they are read back, by hour."""
    return bronze.bronze_scan(spark, root, table).groupBy(F.date_trunc("hour", "_ingested_at").alias("hour")).count()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the change messages in two runs, so that most hours have several files, then compacts every table."""
    configure(spark)
    root = run_folder(spark, "bronze_compaction")
    msgs = tables.change_messages(spark, data_dir)
    for half in (0, 1):
        lake.land(msgs.filter(F.col("offset") % 2 == half), schemas(spark, data_dir), root)

    def compacted(table: str) -> DataFrame:
        before = stored(rows_per_hour(spark, root, table).withColumnRenamed("count", "rows_before"), "hour-sizes")
        lake.compact(spark, root, bronze.bronze_table(table))
        after = rows_per_hour(spark, root, table).withColumnRenamed("count", "rows_after")
        return before.join(after, "hour", "full_outer").select(F.lit(table).alias("table_name"), "hour", "rows_before", "rows_after")

    return reduce(DataFrame.unionByName, lake.side_by_side(spark, compacted, TABLES))


#: Messages up to this time are in the lake before the replay.
REPLAY_AFTER = dt.datetime(2025, 2, 15)


def utc(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def replay_bronze(spark: SparkSession, data_dir: str, before: dt.datetime = REPLAY_AFTER) -> DataFrame:
    """Fills and compacts Bronze up to a time, lands the whole change log again from its start, and returns what Bronze then holds."""
    configure(spark)
    root = run_folder(spark, "replay_bronze")
    msgs, registry = tables.change_messages(spark, data_dir), schemas(spark, data_dir)
    lake.land(msgs.filter(F.col("timestamp") < utc(before)), registry, root)
    lake.side_by_side(spark, lambda table: lake.compact(spark, root, bronze.bronze_table(table)), TABLES)
    lake.land(msgs, registry, root)
    landed = [
        bronze.bronze_records(spark, root, t).select(F.lit(topic_for(t)).alias("topic"), "partition", "offset", F.col("_op").alias("op"), F.col("_ingested_at").alias("ingested_at"))
        for t in TABLES
    ]
    return reduce(DataFrame.unionByName, landed)


def bronze_read_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products from landed files that each have their own columns and types, as one typed table."""
    files = [tables.table_path(data_dir, f"bronze_products_{origin}") for origin in ("json", "scaled", "avro")]
    return read_mixed_files(spark, files, TABLES["products"])


SILVER_DATABASE = "silver"


def materialize(spark: SparkSession, df: DataFrame, name: str, schema: str | None, location: str) -> str:
    """Rebuilds ``df`` in full as ``<schema>.<name>``.

    The schema name is trimmed and used without prefix; with no schema the
    current database is used. Only the table's files lie below ``location``.
    """
    db = schema.strip() if schema is not None and schema.strip() else spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    full = f"`{db}`.`{name}`"
    df.write.mode("overwrite").format("parquet").option("path", f"{location}/{db}/{name}").saveAsTable(full)
    return full


def silver_refresh(spark: SparkSession, data_dir: str, schema: str = SILVER_DATABASE) -> DataFrame:
    """Lands the messages, rebuilds the five Silver tables from Bronze and stores them."""
    configure(spark)
    root = run_folder(spark, "silver_refresh")
    lake.land(tables.change_messages(spark, data_dir), schemas(spark, data_dir), root)
    counts = []
    for name, (table, build) in silver.MODELS.items():
        full = materialize(spark, build(bronze.bronze_records(spark, root, table)), name, schema, f"{root}/warehouse")
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


CUTOFF = dt.datetime(2025, 2, 15, 0, 0, 0)


def merge_latest(current: DataFrame, changes: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Upserts the newest change per key into a current-state table.

    ``current`` rows carry their version in ``last_seen_at``; a winning delete
    removes the key, any other winning change replaces or adds it. At equal times
    the change wins. A null key is a key like any other.
    """
    rows = [*columns, "_ingested_at", "_op", *silver.VERSION[1:]]
    base = current.withColumnsRenamed({"last_seen_at": "_ingested_at"}).withColumns({"_op": F.lit("r"), "partition": F.lit(-1), "offset": F.lit(-1).cast("long")})
    return silver.current_state(base.select(*rows).unionByName(changes.select(*rows)), key, columns)


def silver_incremental_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Builds Silver products from records before ``cutoff``, stores it, then upserts the rest."""
    configure(spark)
    root = run_folder(spark, "silver_incremental_merge")
    recs = records(spark, data_dir, "products")
    t = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").cast("timestamp")
    old = silver.stg_products(recs.filter(F.col("_ingested_at") < t))
    full = materialize(spark, old, "stg_products", SILVER_DATABASE + "_merge", f"{root}/warehouse")
    changes = recs.filter(F.col("_ingested_at") >= t).withColumnRenamed("quantity", "current_stock")
    columns = ["item_id", "product_name", "current_stock", "unit_price", "created_at", "created_by", "modified_at", "modified_by"]
    merged = merge_latest(spark.table(full), changes, ["item_id"], columns).checkpoint(eager=True)
    materialize(spark, merged, "stg_products", SILVER_DATABASE + "_merge", f"{root}/merged")
    return spark.table(full)


def snapshot_to_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the five staged tables as an op='r' JSON change message."""
    configure(spark)
    parts = [
        snapshot_messages(tables.read_table(spark, data_dir, name), TABLES[src].topic_table).withColumn(
            "source_table", F.lit(name)
        )
        for name, src in STAGED.items()
    ]
    return reduce(DataFrame.unionByName, parts).select("source_table", "topic", "value")


def land_redriven(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Lands the dead letters that pass today's rules, each once however often this runs; returns them parsed.

    A dead letter has its own position on the dead-letter topic. In the lake its
    partition p becomes -1 - p, which no message of the change topics has.
    """
    letters, registry = dlq.as_source_messages(D.distinct_messages(tables.dead_letters(spark, data_dir))), schemas(spark, data_dir)
    lake.land(letters.withColumn("partition", -1 - F.col("partition")), registry, root, rejects=False)
    return ingest.parse(letters, registry).filter("error_code is null")


def silver_after_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products from the change history completed by the recovered dead letters.

    At equal times a recovered record wins. ``recovered`` tells whether the row
    shown came from a dead letter.
    """
    configure(spark)
    passing = land_redriven(spark, data_dir, run_folder(spark, "silver_after_redrive"))
    late = ingest.table_rows(passing.filter(F.col("topic") == topic_for("products")), "products").withColumn("recovered", F.lit(True))
    known = records(spark, data_dir, "products").drop("topic").withColumn("recovered", F.lit(False))
    newest = silver.latest_by_key(known.unionByName(late), ["item_id"], ["_ingested_at", "recovered", "partition", "offset"])
    columns = [F.col(c).alias("current_stock" if c == "quantity" else c) for c in silver.PRODUCT_COLUMNS]
    return silver.drop_deletes(newest).select(*columns, F.col("_ingested_at").alias("last_seen_at"), "recovered")


def erase_deleted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands customers and orders, erases the deleted customers, and returns the customers' history."""
    configure(spark)
    root = run_folder(spark, "erase_deleted_customers")
    mine = F.col("topic").isin(*[topic_for(t) for t in lake.PERSONAL])
    lake.land(tables.change_messages(spark, data_dir).filter(mine), schemas(spark, data_dir), root)
    lake.erase_customers(spark, root)
    return bronze.bronze_records(spark, root, "customers").select("partition", "offset", *silver.CUSTOMER_COLUMNS, "_op", "_ingested_at")


#: When the extract of the orders was taken.
EXTRACT_TAKEN = dt.datetime(2025, 3, 29)
#: Partition number of corrections. It is beyond all others, so that a correction comes last among equal times.
CORRECTIONS = 2**31 - 1


def correct_orders(spark: SparkSession, root: str, extract: DataFrame, taken: dt.datetime) -> None:
    """Lands what an extract of all orders corrects in the lake, missed deletes included.

    A correction bears the time of the extract, so any later change stays the newest
    record of its order. Orders that already are as the extract has them get
    none, so a second run, or one after an interruption, lands nothing twice.
    """
    columns = silver.ORDER_COLUMNS
    known = bronze.bronze_records(spark, root, "orders").filter("order_id is not null")
    newest = silver.latest_by_key(known, ["order_id"]).filter(F.col("_ingested_at") <= utc(taken))
    later = known.filter(F.col("_ingested_at") > utc(taken)).select("order_id").distinct()
    ours = newest.filter("_op is distinct from 'delete'").select(F.col("order_id").alias("id"), F.struct(*columns).alias("ours"))
    theirs = extract.join(later, "order_id", "left_anti").select(F.col("order_id").alias("id"), F.struct(*columns).alias("theirs"))
    wrong = ours.join(theirs, "id", "full_outer").filter(~F.col("ours").eqNullSafe(F.col("theirs")))
    meta = [
        F.when(F.col("theirs").isNull(), "delete").otherwise("r").alias("_op"),
        utc(taken).alias("_ingested_at"),
        F.lit(CORRECTIONS).alias("_partition"),
        F.col("id").alias("_offset"),
    ]
    lake.land_rows(spark, root, "orders", wrong.select(F.coalesce("theirs", "ours").alias("row"), *meta).select("row.*", "_op", "_ingested_at", "_partition", "_offset"))


def resync_orders(spark: SparkSession, data_dir: str, taken: dt.datetime = EXTRACT_TAKEN) -> DataFrame:
    """Current orders after the lake was corrected by a source extract; ``decided_by`` tells whether the log or the extract has the last word."""
    configure(spark)
    root = run_folder(spark, "resync_orders")
    mine = tables.change_messages(spark, data_dir).filter(F.col("topic") == topic_for("orders"))
    lake.land(mine, schemas(spark, data_dir), root)
    correct_orders(spark, root, tables.read_table(spark, data_dir, "shop_orders_next"), taken)
    newest = silver.latest_by_key(bronze.bronze_records(spark, root, "orders").filter("order_id is not null"), ["order_id"])
    decided = F.when(F.col("_ingested_at") > utc(taken), "log").otherwise("extract").alias("decided_by")
    return newest.filter("_op is distinct from 'delete'").select(*silver.ORDER_COLUMNS, decided)
