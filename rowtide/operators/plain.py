"""Quick reading of plain change messages.

Most messages are an ordinary change of a declared table: a known operation and
an image that holds declared columns in their plain types. Their values need no
conversion, so one look at each message gives its typed row. All others are left
to the rules of ``decode`` and ``conform``, which are slower; a message
read here gets the row that those rules would give it.
"""

from __future__ import annotations

import base64
import json
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import avro as avro_codec
from rowtide.operators import decode as D
from rowtide.specs import TABLES, TableSpec

#: Longer messages, and numbers with more digits in a row, are left to the JVM's parser, which has limits of its own.
LONGEST = 10_000
MANY_DIGITS = re.compile(rb"[0-9]{300}")
#: Smallest and largest value of whole-number columns. Timestamps are microseconds, prices are cents.
RANGES = {
    "long": (-(2**63), 2**63 - 1),
    "int": (-(2**31), 2**31 - 1),
    "timestamp": (-62135596800000000, 253402300799999999),
    "decimal": (1 - 10**10, 10**10 - 1),
}
PLAIN = {s.name: {c.name.upper(): RANGES.get(c.kind) for c in s.columns} for s in TABLES.values()}
PRICES = {c.name.upper() for s in TABLES.values() for c in s.columns if c.kind == "decimal"}
KINDS = {c.name.upper(): c.kind for s in TABLES.values() for c in s.columns}
_IMAGE = T.StructType([T.StructField(n, T.StringType() if kind == "string" else T.LongType()) for n, kind in KINDS.items()])
_RESULT = T.StructType([T.StructField("op", T.StringType()), T.StructField("image", _IMAGE)])
_ARROW = pa.struct([("op", pa.string()), ("image", pa.struct([(n, pa.string() if kind == "string" else pa.int64()) for n, kind in KINDS.items()]))])


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def _cents(price: Any) -> Any:
    """A price as a whole number of cents, from the forms that change messages use; others come back as they are."""
    if type(price) is str:
        unscaled = base64.b64decode(price)
        if 0 < len(unscaled) <= 8 and base64.b64encode(unscaled).decode() == price:
            return int.from_bytes(unscaled, "big", signed=True)
    elif isinstance(price, avro_codec._Decimal) and price.value.as_tuple().exponent == -2:
        return int(price.value.scaleb(2))
    return price if price is None else ""


def plain_change(envelope: Any, columns: dict[str, tuple[int, int] | None]) -> dict[str, Any] | None:
    """Operation and image of a decoded message if all of it is plain, else nothing."""
    if type(envelope) is not dict:
        return None
    op = envelope.get("op")
    image = envelope.get("before" if op == "d" else "after")
    if type(op) is not str or not op or type(image) is not dict or not image or not image.keys() <= columns.keys():
        return None
    for name in PRICES & image.keys():
        image[name] = _cents(image[name])
    for name, value in image.items():
        if value is not None:
            span = columns[name]
            if type(value) is not (str if span is None else int) or span is not None and not span[0] <= value <= span[1]:
                return None
    return {"op": "delete" if op == "d" else op, "image": image}


@F.arrow_udf(_RESULT)
def _plain_changes(table: pa.Array, body: pa.Array, schema_json: pa.Array) -> pa.Array:
    readers: dict[str, Any] = {}
    parser = json.JSONDecoder(parse_constant=_refuse)

    def read(name: str, value: bytes | None, schema: str | None) -> dict[str, Any] | None:
        columns = PLAIN.get(name)
        if columns is None or value is None or len(value) > LONGEST or b"\\ud" in value or b"\\uD" in value:
            return None
        try:
            if schema is not None:
                if schema not in readers:
                    readers[schema] = avro_codec.compile_schema(json.loads(schema))
                return plain_change(avro_codec.decode(readers[schema], value), columns)
            if len(value) > 1000 and (MANY_DIGITS.search(value) or value.count(b"[") + value.count(b"{") > 500):
                return None
            return plain_change(parser.decode(value.decode()), columns)
        except Exception:  # whatever is wrong with it, the full rules name it
            return None

    return pa.array([read(*m) for m in zip(table.to_pylist(), body.to_pylist(), schema_json.to_pylist(), strict=True)], _ARROW)


def read_plain(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """Adds ``_plain``, the operation and image of plain messages, and leaves ``value`` to the others only."""
    frames = D.resolve_writer_schemas(D.split_frames(messages), schemas)
    readable = (F.col("format") == "json") | F.col("known")
    change = _plain_changes(D.table_of(F.col("topic")), F.when(readable, F.col("body")), F.col("schema_json"))
    found = frames.withColumn("_plain", change).select(*messages.columns, "_plain")
    return found.withColumn("value", F.when(F.col("_plain").isNull(), F.col("value")))


def typed_columns(spec: TableSpec) -> list[Column]:
    """The columns of ``spec`` from ``_plain``."""

    def typed(name: str, kind: str) -> Column:
        v = F.col(f"_plain.image.{name.upper()}")
        if kind == "timestamp":
            return F.timestamp_add("MICROSECOND", v, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        return v.cast("decimal(20,0)") / 100 if kind == "decimal" else v

    return [typed(c.name, c.kind).cast(c.spark_type).alias(c.name) for c in spec.columns]
