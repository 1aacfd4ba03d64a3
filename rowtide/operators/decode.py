"""From raw change messages to a decoded, validated and unwrapped envelope.

Every function takes and returns a DataFrame and adds columns; none changes the
number of rows, so each message lands on exactly one side later. Rules:

* A value whose first byte is 0x00 is an Avro frame: bytes 2-5 are the writer
  schema id (unsigned big-endian) and the rest is the body. Any other value is
  JSON text.
* JSON is parsed in the JVM into a variant, accepting NaN and Infinity and
  letting a repeated key keep its last value. Only one JSON value followed by
  white space is accepted.
* Avro bodies are decoded by each message's own writer schema in an Arrow
  batch UDF (the only step that leaves the JVM) and then parsed the same way.
* The envelope rules then give each message at most one rejection code.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import avro as avro_codec
from rowtide.functions import binary
from rowtide.functions.fences import fence
from rowtide.functions import variant as V

# Rejection codes, in rule order.
NULL_VALUE = "null_value"
PARSE_ERROR = "parse_error"
NOT_OBJECT = "not_object"
MISSING_BEFORE = "missing_before"
MISSING_AFTER = "missing_after"
BAD_PAYLOAD = "bad_payload"

MESSAGE_KEY = ["topic", "partition", "offset"]


def table_of(topic: Column) -> Column:
    """Last dot-separated part of a topic, lower-cased."""
    return F.lower(F.substring_index(topic, ".", -1))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); rows equal on those are copies."""
    return messages.dropDuplicates(MESSAGE_KEY)


def split_frames(messages: DataFrame) -> DataFrame:
    """Adds ``format``, ``schema_id`` and ``body``."""
    v = F.col("value")
    n = F.length(v)
    first = F.substring(v, 1, 1)
    fmt = (
        F.when(v.isNull() | (n == 0), F.lit(None).cast("string"))
        .when(first == F.unhex(F.lit("00")), "avro")
        .otherwise("json")
    )
    sid = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    return messages.withColumns(
        {
            "format": fmt,
            "schema_id": F.when((fmt == "avro") & (n >= 5), sid),
            "body": F.when(fmt == "json", v).when((fmt == "avro") & (n >= 5), F.substring(v, 6, 2147483647)),
        }
    )


def resolve_writer_schemas(frames: DataFrame, schemas: DataFrame) -> DataFrame:
    """Attaches ``known``, ``subject``, ``version`` and ``schema_json`` to Avro frames.

    The registry is a small dimension; the planner broadcasts it by its size
    statistics, so no exchange of the message side is needed.
    """
    reg = schemas.select(
        F.col("schema_id").alias("_sid"),
        "subject",
        "version",
        "schema_json",
    )
    joined = frames.join(reg, frames["schema_id"] == reg["_sid"], "left")
    return joined.withColumn("known", F.col("_sid").isNotNull()).drop("_sid")


_AVRO_RESULT = T.StructType(
    [T.StructField("json", T.StringType()), T.StructField("error", T.StringType())]
)


@F.pandas_udf(_AVRO_RESULT)
def _decode_avro_udf(body: pd.Series, schema_json: pd.Series) -> pd.DataFrame:
    cache: dict = {}
    texts, errors = [], []
    for b, s in zip(body, schema_json):
        if b is None or s is None:
            texts.append(None)
            errors.append(None)
            continue
        reader = cache.get(s)
        if reader is None:
            try:
                import json

                reader = avro_codec.compile_schema(json.loads(s))
            except Exception as e:  # a broken registry entry rejects its messages
                reader = avro_codec.AvroError(f"bad writer schema: {e}")
            cache[s] = reader
        if isinstance(reader, avro_codec.AvroError):
            texts.append(None)
            errors.append(str(reader))
            continue
        try:
            texts.append(avro_codec.to_json_text(avro_codec.decode(reader, bytes(b))))
            errors.append(None)
        except Exception as e:
            texts.append(None)
            errors.append(f"{type(e).__name__}: {e}")
    return pd.DataFrame({"json": texts, "error": errors})


#: Parser options for JSON text.
STRICT = {"allowSingleQuotes": "false"}


def _is_single(text: Column, listed: Column) -> Column:
    """Whether ``text`` holds exactly one JSON value and white space; ``listed`` is the text parsed as a list's content.

    The JVM parser stops at the end of the first value. Only a text with a ']' can
    close the list early; such a text is also parsed as an object's field, which
    no ']' can close.
    """
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "variant", STRICT)
    one = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.coalesce(one, F.lit(False)) & F.when(F.contains(text, F.lit("]")), field.isNotNull()).otherwise(True)


def decode_envelopes(frames: DataFrame) -> DataFrame:
    """Adds ``envelope`` (variant) and ``decode_error`` (ParseError detail).

    Expects the columns of :func:`split_frames` and :func:`resolve_writer_schemas`.
    Each text is parsed in a projection of its own, so once however often it is used.
    """
    fmt = F.col("format")
    known = (fmt == "avro") & F.col("known")
    df = frames.withColumn("_avro", _decode_avro_udf(F.when(known, F.col("body")), F.when(known, F.col("schema_json"))))
    utf8_text = F.when(binary.is_utf8(F.col("body")), F.col("body").cast("string"))
    df = df.withColumn("_text", F.when(fmt == "avro", F.col("_avro.json")).when(fmt == "json", utf8_text))
    text, listed = F.col("_text"), F.col("_listed")
    df = df.withColumn("_listed", F.from_json(F.concat(F.lit("["), text, F.lit("]")), "variant", STRICT))
    df = df.withColumn("envelope", F.when(_is_single(text, listed), F.variant_get(listed, "$[0]", "variant")))
    undecoded = F.col("envelope").isNull()
    error = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(fmt.isNull(), F.lit("index out of range"))
        .when((fmt == "avro") & F.col("schema_id").isNull(), "unpack requires a buffer of 4 bytes")
        .when((fmt == "avro") & ~F.col("known"), F.format_string("unknown writer schema id %d", F.col("schema_id")))
        .when(fmt == "avro", F.coalesce(F.col("_avro.error"), F.when(undecoded, "undecodable Avro body")))
        .when(text.isNull(), "invalid UTF-8")
        .when(undecoded, "invalid JSON text")
    )
    return df.withColumn("decode_error", error).drop("_avro", "_text", "_listed")


def validate_envelopes(decoded: DataFrame) -> DataFrame:
    """Adds ``error_code``, ``error_reason``, ``_op``, ``image_from`` and ``image``.

    The first matching rule wins: null value, parse error, not an object, a
    delete without a before image, then the after image. Images that are not
    objects are ``bad_payload``. Valid messages get their landed ``_op``
    ('delete' for op 'd', otherwise the op as sent, missing or empty becoming
    'r') and the chosen ``image``.
    """
    env, op, op_kind = F.col("envelope"), F.col("_op_v"), F.col("_op_kind")
    df = decoded.withColumns({"_is_object": V.is_object(env), "_op_v": F.variant_get(env, "$.op", "variant")})
    df = df.withColumn("_op_kind", V.kind(op))
    df = df.withColumns({"_op_text": V.text_of(op, op_kind), "_op_empty": V.is_empty(op, op_kind)})
    df = df.withColumn("_is_delete", F.coalesce((op_kind == "string") & (F.col("_op_text") == "d"), F.lit(False)))
    is_delete, picked, kind = F.col("_is_delete"), F.col("_picked"), F.col("_picked_kind")
    # Only the image that may be landed is looked at.
    df = df.withColumn("_picked", F.when(is_delete, F.variant_get(env, "$.before", "variant")).otherwise(F.variant_get(env, "$.after", "variant")))
    df = df.withColumn("_picked_type", F.schema_of_variant(picked))
    df = df.withColumn("_picked_kind", V.kind_of_type(F.col("_picked_type")))
    empty = F.when(kind == "object", F.col("_picked_type") == "OBJECT<>").otherwise(V.is_empty(picked, kind))
    code = (
        F.when(F.col("value").isNull(), NULL_VALUE)
        .when(F.col("decode_error").isNotNull() | env.isNull(), PARSE_ERROR)
        .when(~F.col("_is_object"), NOT_OBJECT)
        .when(empty, F.when(is_delete, MISSING_BEFORE).otherwise(MISSING_AFTER))
        .when(kind != "object", BAD_PAYLOAD)
    )
    df = fence(df.withColumn("error_code", code), "error_code")
    c = F.col("error_code")
    reason = (
        F.when(c == NULL_VALUE, "null message value")
        .when(c == PARSE_ERROR, F.concat(F.lit("ParseError: "), F.coalesce(F.col("decode_error"), F.lit("undecodable value"))))
        .when(c == NOT_OBJECT, F.format_string("envelope is not a dict (got %s)", V.python_type_name(V.kind(env))))
        .when(c == MISSING_BEFORE, "delete op missing 'before' payload")
        .when(c == MISSING_AFTER, F.format_string("no 'after' payload for op='%s'", F.col("_op_text")))
        .when(c == BAD_PAYLOAD, "row image is not an object")
    )
    valid = c.isNull()
    landed_op = F.when(is_delete, "delete").when(F.col("_op_empty"), "r").otherwise(F.col("_op_text"))
    return df.withColumns(
        {
            "error_reason": reason,
            "_op": F.when(valid, landed_op),
            "image_from": F.when(valid, F.when(is_delete, "before").otherwise("after")),
            "image": F.when(valid, picked),
        }
    ).drop("_is_object", "_op_v", "_op_kind", "_op_text", "_op_empty", "_is_delete", "_picked", "_picked_type", "_picked_kind")


def decode_messages(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """split, resolve, decode and validate in one narrow pass (no shuffle)."""
    frames = split_frames(messages)
    frames = resolve_writer_schemas(frames, schemas)
    return validate_envelopes(decode_envelopes(frames)).withColumn("table_name", table_of(F.col("topic")))
