"""Message-level jobs: decoding stages, ingest outcomes and topic diagnostics.

"Distinct message" means one row per (topic, partition, offset): rows equal on
those are copies of one message. Deduplication is done on the narrowest rows
that still answer the question, so the exchange carries outcome columns rather
than message payloads wherever possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.functions import variant as V
from rowtide.operators import decode as D
from rowtide.operators import ingest
from rowtide.plans.common import distinct_records, messages, parsed, schemas

KEY = D.MESSAGE_KEY


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = D.split_frames(messages(spark, data_dir))
    return frames.select(*KEY, "format", "schema_id", "body").dropDuplicates(KEY)


def resolve_writer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = D.split_frames(messages(spark, data_dir)).filter(F.col("format") == "avro")
    out = D.resolve_writer_schemas(frames, schemas(spark, data_dir))
    return out.select(*KEY, "schema_id", "known", "subject", "version").dropDuplicates(KEY)


def _decoded(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    frames = D.split_frames(messages(spark, data_dir)).filter(F.col("format") == fmt)
    frames = D.resolve_writer_schemas(frames, schemas(spark, data_dir))
    return D.decode_envelopes(frames).filter(F.col("envelope").isNotNull())


def decode_avro_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    env = F.col("envelope")
    out = _decoded(spark, data_dir, "avro").select(
        *KEY,
        "schema_id",
        F.try_variant_get(env, "$.op", "string").alias("op"),
        F.variant_get(env, "$.before", "variant").alias("before"),
        F.variant_get(env, "$.after", "variant").alias("after"),
    )
    return out.dropDuplicates(KEY)


def decode_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _decoded(spark, data_dir, "json").select(
        *KEY, (V.kind(F.col("envelope")) == "object").alias("is_object"), "envelope"
    )
    return out.dropDuplicates(KEY)


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).select(*KEY, "error_code", "error_reason").dropDuplicates(KEY)


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(spark, data_dir).filter(F.col("error_code").isNull())
    return p.select(*KEY, "table_name", "_op", "image_from", "_ingested_at").dropDuplicates(KEY)


def _conform_columns(table: str) -> list[str]:
    from rowtide.specs import TABLES

    return ["partition", "offset", *TABLES[table].column_names, "_op", "_ingested_at"]


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(spark, data_dir, "customers").select(*_conform_columns("customers"))


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(spark, data_dir, "orders").select(*_conform_columns("orders"))


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(spark, data_dir, "products").select(*_conform_columns("products"))


def conform_categories_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    cats = distinct_records(spark, data_dir, "product_categories").select(
        "partition",
        "offset",
        F.lit("product_categories").alias("table_name"),
        "category_id",
        F.lit(None).cast("long").alias("item_id"),
        "category_name",
        "created_at",
        "created_by",
        "modified_at",
        "modified_by",
        "_op",
        "_ingested_at",
    )
    links = distinct_records(spark, data_dir, "products_x_category").select(
        "partition",
        "offset",
        F.lit("products_x_category").alias("table_name"),
        "category_id",
        "item_id",
        F.lit(None).cast("string").alias("category_name"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("string").alias("created_by"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.lit(None).cast("string").alias("modified_by"),
        "_op",
        "_ingested_at",
    )
    return cats.unionByName(links)


def bronze_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids with more than one landed record (redeliveries and deletes count)."""
    recs = distinct_records(spark, data_dir, "customers")
    return recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outcome rows plus wire format, schema id and message time."""
    p = ingest.parse_rows(messages(spark, data_dir), schemas(spark, data_dir))
    out = p.select(
        "topic",
        "partition",
        "offset",
        "table_name",
        F.col("error_code").isNull().alias("accepted"),
        F.col("_op").alias("op"),
        "error_code",
        F.col("_ingested_at").alias("ingested_at"),
        "format",
        "schema_id",
        "timestamp",
        "key",
    )
    return out.dropDuplicates(KEY)


def change_volume_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _outcomes(spark, data_dir).filter("accepted")
    return o.groupBy("table_name", "op").agg(F.count(F.lit(1)).alias("changes"))


def ingest_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _outcomes(spark, data_dir)
    agg = o.groupBy("table_name", F.date_trunc("hour", "ingested_at").alias("hour")).agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    return agg.withColumn("reject_rate", F.col("rejected") / (F.col("accepted") + F.col("rejected")))


def schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    o = _outcomes(spark, data_dir)
    return o.groupBy("topic", "format", "schema_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def approx_changed_keys_daily(spark: SparkSession, data_dir: str, exact_below: int = 2000) -> DataFrame:
    """Distinct changed keys per table and day, by HyperLogLog sketch.

    Days whose estimate is under ``exact_below`` are recounted exactly; those
    days hold few keys, so the recount moves little data.
    """
    o = _outcomes(spark, data_dir).filter("accepted").select(
        "table_name", F.to_date("ingested_at").alias("day"), "key"
    )
    approx = o.groupBy("table_name", "day").agg(F.approx_count_distinct("key", 0.01).alias("approx_keys"))
    small = approx.filter(F.col("approx_keys") < exact_below).select("table_name", "day")
    exact = (
        o.join(small, ["table_name", "day"], "left_semi")
        .groupBy("table_name", "day")
        .agg(F.count_distinct("key").alias("exact_keys"))
    )
    out = approx.join(exact, ["table_name", "day"], "left")
    return out.select(
        "table_name",
        "day",
        F.coalesce(F.col("exact_keys").cast("double"), F.col("approx_keys").cast("double")).alias("approx_keys"),
    )


def _distinct_slim(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return messages(spark, data_dir).select(*KEY, *cols).dropDuplicates(KEY)


def hot_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (topic, key) pairs with the most messages and their share of all messages."""
    counts = _distinct_slim(spark, data_dir, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("total"))
    top = counts.filter(F.col("key").isNotNull()).orderBy(F.col("messages").desc(), "topic", "key").limit(k)
    return top.crossJoin(total).select(
        "topic", "key", "messages", (F.col("messages") / F.col("total")).alias("share")
    ).orderBy(F.col("messages").desc(), "topic", "key")


def approx_heavy_keys(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """(topic, key) pairs holding at least ``threshold`` of all messages.

    Counts per pair are exact (partial aggregation keeps the exchange to one row
    per pair and task), which is within any approximation bound.
    """
    counts = _distinct_slim(spark, data_dir, "key").groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("total"))
    shares = counts.crossJoin(total).select(
        "topic", "key", (F.col("messages") / F.col("total")).alias("approx_share")
    )
    return shares.filter((F.col("approx_share") >= threshold) & F.col("key").isNotNull())


def redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries of the same key and payload on one topic partition.

    One exchange on (topic, partition, key, value) serves both the removal of
    exact copies and the per-payload window.
    """
    m = messages(spark, data_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    grouped = m.select(*KEY, "key", "value").repartition("topic", "partition", "key", "value")
    distinct = grouped.dropDuplicates(KEY)
    w = Window.partitionBy("topic", "partition", "key", "value")
    first = distinct.withColumn("original_offset", F.min("offset").over(w))
    return first.filter(F.col("offset") > F.col("original_offset")).select(*KEY, "original_offset")


def late_changes(spark: SparkSession, data_dir: str, bucket_size: int = 1_000_000) -> DataFrame:
    """Messages with a change time earlier than some message at a lower offset.

    The running maximum of earlier timestamps is computed without putting a
    whole topic partition in one task: offsets are cut into ranges of
    ``bucket_size``; each range gets the maximum time of all earlier ranges
    from a small per-range table, and within a range a bounded window supplies
    the maximum of earlier offsets.
    """
    m = _distinct_slim(spark, data_dir, "timestamp").withColumn(
        "_bucket", F.floor(F.col("offset") / bucket_size)
    )
    part = ["topic", "partition"]
    per_bucket = m.groupBy(*part, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*part, "_bucket", F.max("_bucket_max").over(before).alias("_prior_max"))
    inside = Window.partitionBy(*part, "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = m.withColumn("_local_max", F.max("timestamp").over(inside))
    joined = local.join(prefix, [*part, "_bucket"], "left")
    prior = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    late = joined.filter(prior > F.col("timestamp"))
    seconds = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / 1_000_000.0
    return late.select(*KEY, "timestamp", seconds.alias("lateness_seconds"))


# Reference SQL (DuckDB, tables as views under their own names) for the topic
# diagnostics: busiest keys, late messages and redeliveries.
BUSIEST_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM change_messages),
tot AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT topic, "partition", "offset" FROM d))
SELECT topic, "key", COUNT(*) AS messages, COUNT(*)::DOUBLE / (SELECT n FROM tot) AS share
FROM d WHERE "key" IS NOT NULL
GROUP BY topic, "key" ORDER BY messages DESC, topic, "key" LIMIT 10
"""

LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_messages),
w AS (
  SELECT *, MAX("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS prior
  FROM d
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(prior) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM w WHERE prior > "timestamp"
"""

REDELIVERIES_SQL = """
WITH d AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM change_messages
  WHERE "key" IS NOT NULL AND "value" IS NOT NULL
),
g AS (SELECT *, MIN("offset") OVER (PARTITION BY topic, "partition", "key", "value") AS original_offset FROM d)
SELECT topic, "partition", "offset", original_offset FROM g WHERE "offset" > original_offset
"""
