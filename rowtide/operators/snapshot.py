"""Snapshot capture: existing table rows as op='r' change messages.

Each row becomes ``{"op":"r","before":null,"after":{...}}`` with upper-case
column names, timestamps as integer microseconds (zoneless values read as UTC),
decimals as JSON numbers and text unescaped, on topic
``<prefix>.<TABLE>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.specs import TOPIC_PREFIX


def _wire_value(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp"))
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c)
    return c


def snapshot_messages(rows: DataFrame, topic_table: str, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """(topic, value) per row; a narrow projection, no shuffle."""
    after = F.struct(*[_wire_value(f).alias(f.name.upper()) for f in rows.schema.fields])
    envelope = F.struct(
        F.lit("r").alias("op"),
        F.lit(None).cast("string").alias("before"),
        after.alias("after"),
    )
    text = F.to_json(envelope, {"ignoreNullFields": "false"})
    return rows.select(
        F.lit(f"{prefix}.{topic_table}").alias("topic"),
        F.encode(text, "UTF-8").alias("value"),
    )
