"""Dead letters: publishing rejected messages and archiving them as JSON.

A dead letter keeps the original bytes (a null value becomes zero bytes) and
carries its rejection reason in the header ``kafka_dlt-exception-message``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import binary
from rowtide.operators.decode import table_of

REASON_HEADER = "kafka_dlt-exception-message"
DLQ_PREFIX = "dlq."


def publish(rejected: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Dead-letter messages for rejected messages; the message key is dropped. Columns named in ``keep`` stay."""
    header = F.struct(F.lit(REASON_HEADER).alias("key"), F.encode(F.col("error_reason"), "UTF-8").alias("value"))
    return rejected.select(
        F.concat(F.lit(DLQ_PREFIX), F.col("topic")).alias("dlq_topic"),
        "partition",
        "offset",
        F.coalesce(F.col("value"), F.lit(b"").cast("binary")).alias("value"),
        "error_code",
        F.array(header).alias("headers"),
        *(keep or []),
    )


def reason_of(headers: Column) -> Column:
    """Text of the last reason header (exact key), or 'unknown' when absent or null."""
    last = F.try_element_at(F.filter(headers, lambda h: h["key"] == REASON_HEADER), F.lit(-1))
    return F.coalesce(binary.utf8_or_replacement(last["value"]), F.lit("unknown"))


def archive_rows(dead_letters: DataFrame) -> DataFrame:
    """One archive row per dead letter: topic, reason, readable payload and time."""
    v = F.col("value")
    readable = F.when(v.isNotNull() & (F.length(v) > 0), binary.utf8_or_replacement(v))
    return dead_letters.select(
        "topic",
        "partition",
        "offset",
        table_of(F.col("topic")).alias("table_name"),
        reason_of(F.col("headers")).alias("error_reason"),
        readable.alias("raw_value"),
        F.when(readable.isNotNull(), binary.base64_flat(v)).alias("raw_base64"),
        F.col("timestamp").alias("archived_at"),
    )


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC, with microseconds and offset."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def as_source_messages(dead_letters: DataFrame) -> DataFrame:
    """Dead letters as change messages of their source topic, for redelivery."""
    return dead_letters.withColumn(
        "topic", F.regexp_replace(F.col("topic"), r"^dlq\.", "")
    )


def outgoing(dead_letters: DataFrame, redriven: DataFrame) -> DataFrame:
    """Rows as the message broker takes them: ``topic``, ``key``, ``value`` and ``headers``.

    Takes the output of ``publish`` and messages to send back to their source topic,
    whose headers stay except for the reason of the rejection. Keys are null.
    """
    key = F.lit(None).cast("binary").alias("key")
    back = F.filter("headers", lambda h: ~h["key"].eqNullSafe(F.lit(REASON_HEADER))).alias("headers")
    return dead_letters.select(F.col("dlq_topic").alias("topic"), key, "value", "headers").unionByName(redriven.select("topic", key, "value", back))


def send(messages: DataFrame, target: str = "kafka", **options: str) -> None:
    """Sends rows of ``outgoing`` unchanged, each to its own topic.

    For Kafka, pass ``**{"kafka.bootstrap.servers": ..., "includeHeaders": "true"}``
    (needs the connector). Any other target is a data source to append to.
    """
    messages.write.format(target).mode("append").options(**options).save()
