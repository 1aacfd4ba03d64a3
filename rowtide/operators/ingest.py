"""Message-level ingest: outcome per message and typed records per table.

``parse`` runs every stage that needs no shuffle (frame split, registry lookup,
decode, envelope rules, conform) in one pass over the messages. The ingest
clock is the message timestamp, so a replayed or re-batched message always gets
the same ``_ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.fences import fence
from rowtide.operators import conform as C
from rowtide.operators import decode as D
from rowtide.operators import plain
from rowtide.specs import TABLES, topic_for

OUTCOME_COLUMNS = [
    "topic",
    "partition",
    "offset",
    "table_name",
    "accepted",
    "op",
    "error_code",
    "ingested_at",
]


def parse(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every message with its outcome and, when accepted, its typed row struct."""
    decoded = D.decode_messages(messages, schemas).withColumn("_ingested_at", F.col("timestamp"))
    return C.conform_all(decoded)


def parse_rows(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """:func:`parse` without the decoded envelope, for jobs that need outcomes and typed rows; much faster on large inputs.

    Plain messages are read at once (see ``plain``), all others by the full rules.
    ``image`` is kept for tables without a declared shape only.
    """
    split = D.split_frames(messages).drop("body")
    ahead = plain.read_plain(split.withColumn("_value", F.col("value")), schemas)
    parsed = parse(ahead.withColumnsRenamed({"format": "_format", "schema_id": "_schema_id"}), schemas)
    left = F.col("_plain").isNull()
    parsed = fence(parsed.withColumn("error_code", F.when(left, F.col("error_code"))), "error_code")
    rows = {
        f"row_{t}": F.when(left, F.col(f"row_{t}")).when(F.col("table_name") == t, F.struct(*plain.typed_columns(spec))) for t, spec in TABLES.items()
    }
    return parsed.select(
        *[F.col("_value" if c == "value" else c).alias(c) for c in messages.columns],
        "table_name",
        F.col("_format").alias("format"),
        F.col("_schema_id").alias("schema_id"),
        "_ingested_at",
        "error_code",
        F.when(left, F.col("error_reason")).alias("error_reason"),
        F.when(left, F.col("_op")).otherwise(F.col("_plain.op")).alias("_op"),
        F.when(~F.col("table_name").isin(*TABLES), F.col("image")).alias("image"),
        *[c.alias(name) for name, c in rows.items()],
    )


def outcomes(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "table_name",
        F.col("error_code").isNull().alias("accepted"),
        F.col("_op").alias("op"),
        "error_code",
        F.col("_ingested_at").alias("ingested_at"),
    )


def table_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted rows of one table: message position, typed columns, _op, _ingested_at."""
    return parsed.filter(F.col(f"row_{table}").isNotNull()).select(
        "partition", "offset", f"row_{table}.*", "_op", "_ingested_at"
    )


def validated(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Envelope rules only (no conform), with ``_ingested_at``."""
    return D.decode_messages(messages, schemas).withColumn("_ingested_at", F.col("timestamp"))


def records(messages: DataFrame, schemas: DataFrame, table: str) -> DataFrame:
    """Typed records of one table, straight from that table's change topic.

    The topic filter reaches the Parquet scan, so other tables' messages are
    never decoded. Rows whose image does not fit the declared types are left
    out (they are ``bad_payload`` rejects). Exact copies of a message are kept;
    callers that count messages deduplicate by position.
    """
    spec = TABLES[table]
    mine = messages.filter(F.col("topic") == topic_for(table))
    valid = validated(mine, schemas).filter(F.col("error_code").isNull())
    typed = C.conform(valid, spec, keep=["topic", "partition", "offset", "_op", "_ingested_at"])
    return typed.filter("_conform_ok").drop("_conform_ok")


def distinct_records(messages: DataFrame, schemas: DataFrame, table: str) -> DataFrame:
    """:func:`records` with exact copies of a message counted once."""
    return records(messages, schemas, table).dropDuplicates(["partition", "offset"]).drop("topic")
