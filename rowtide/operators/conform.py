"""Typed, lower-case Bronze rows from variant row images.

Image fields match declared columns ignoring case; absent fields give null and
undeclared fields are dropped. Conversions:

* integer columns take an integral JSON number, an Avro int or long, or a
  ``{"scale": 0, "value": <base64 big-endian two's complement>}`` object;
* the decimal column takes base64 of the big-endian unscaled value at scale 2,
  an Avro decimal or a JSON number;
* timestamp columns take integer microseconds since the epoch, read as UTC
  wall time;
* text columns take a string unchanged.

A value of another kind, a fraction for an integer or a value outside the
column's range makes the whole row unconvertible (``_conform_ok`` false).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import binary
from rowtide.functions.fences import fence
from rowtide.functions import variant as V
from rowtide.specs import TABLES, TableSpec

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
# Microsecond range of the timestamp type (years 0001 to 9999).
_MICROS_MIN, _MICROS_MAX = -62135596800000000, 253402300799999999


def upper_keys(image_map: Column) -> Column:
    """The image map with upper-cased field names.

    When two names differ only by case, names are kept as sent and only the
    exact upper-case spelling matches.
    """
    keys = F.map_keys(image_map)
    clash = F.size(F.array_distinct(F.transform(keys, F.upper))) != F.size(keys)
    return F.when(clash, image_map).otherwise(F.transform_keys(image_map, lambda k, _: F.upper(k)))


def field_of(image_map: Column, name: str) -> Column:
    """The field matching ``name`` in a map made by :func:`upper_keys`."""
    return F.try_element_at(image_map, F.lit(name.upper()))


def _number(v: Column, k: Column) -> Column:
    """A JSON or Avro number as decimal(38,18); null for other kinds."""
    return F.when(k.isin("integer", "decimal", "double"), F.try_variant_get(v, "$", "decimal(38,18)"))


def _scaled_struct(v: Column, k: Column) -> Column:
    """The integer in a ``{"scale": 0, "value": <base64>}`` object, else null."""
    return F.when(
        (k == "object") & (V.kind(F.try_variant_get(v, "$.scale", "variant")) == "integer") & (F.try_variant_get(v, "$.scale", "long") == 0),
        binary.base64_signed_integer(F.try_variant_get(v, "$.value", "string")),
    )


def convert(v: Column, k: Column, num: Column, kind: str) -> Column:
    """Typed value of image field ``v`` of JSON kind ``k``; ``num`` is its
    :func:`_number`. Null when the field is missing or does not convert."""
    if kind == "string":
        return F.when(k == "string", F.variant_get(v, "$", "string"))
    if kind in ("long", "int", "timestamp"):
        lo, hi = {
            "long": (_LONG_MIN, _LONG_MAX),
            "int": (_INT_MIN, _INT_MAX),
            "timestamp": (_MICROS_MIN, _MICROS_MAX),
        }[kind]
        whole = F.when((num == F.floor(num)) & num.between(lo, hi), num.cast("long"))
        n = whole if kind == "timestamp" else F.coalesce(whole, _scaled_struct(v, k))
        return _in_range(n, kind)
    if kind == "decimal":
        unscaled = binary.base64_signed_integer(F.when(k == "string", F.variant_get(v, "$", "string")))
        x = F.coalesce(num, unscaled.cast("decimal(38,18)") / 100)
        return F.when((F.abs(x) < 10**8) & (F.round(x, 2) == x), x.cast("decimal(10,2)"))
    raise ValueError(f"unknown column kind {kind}")


#: How ``schema_of_variant`` writes the types that need no conversion, and the type to read them as.
_USUAL = {
    "string": ("STRING|VOID", "string"),
    "long": ("BIGINT|VOID", "bigint"),
    "int": ("BIGINT|VOID", "bigint"),
    "timestamp": ("BIGINT|VOID", "bigint"),
    "decimal": (r"STRING|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID", "variant"),
}


def _usual_image(kinds: dict[str, str]) -> Column:
    """The image as one struct if it holds nothing but declared upper-case fields of their plain types, else null."""
    fields = "|".join(f"{n.upper()}: (?:{_USUAL[kind][0]})" for n, kind in kinds.items())
    usual = F.schema_of_variant("image").rlike(f"^OBJECT<(?:(?:{fields})(?:, |>$))+$")
    return F.when(usual, F.try_variant_get("image", "$", f"struct<{', '.join(f'{n.upper()}: {_USUAL[kind][1]}' for n, kind in kinds.items())}>"))


def _in_range(n: Column, kind: str) -> Column:
    """A whole number as a value of an integer or timestamp column; null outside its range."""
    if kind == "int":
        return F.when(n.between(_INT_MIN, _INT_MAX), n.cast("int"))
    if kind == "timestamp":
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.when(n.between(_MICROS_MIN, _MICROS_MAX), F.timestamp_add("MICROSECOND", n, epoch))
    return n


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _checked(value: Column, missing: Column) -> Column:
    return F.struct(value.alias("value"), F.coalesce(missing | value.isNotNull(), F.lit(False)).alias("ok"))


def _converted(field: Column, kind: str) -> Column:
    """A field's typed ``value``, and ``ok``: false if there is a value that doesn't convert."""

    def typed(v: Column, k: Column) -> Column:
        value = _let(_number(v, k), lambda num: convert(v, k, num, kind))
        return _let(value, lambda x: _checked(x, v.isNull() | (k == "null")))

    return _let(field, lambda v: _let(V.kind(v), lambda k: typed(v, k)))


def _typed_fields(df: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Adds ``_fields``: the ``value`` and ``ok`` of every column of ``specs`` (see :func:`_converted`), null if the image isn't an object.

    Most images have plain types throughout; they are read as one struct, and only
    the others field by field.
    """
    kinds = {c.name: c.kind for spec in specs for c in spec.columns}
    df = df.withColumn("_usual", _usual_image(kinds))

    def plain(n: str, kind: str) -> Column:
        v = F.col(f"_usual.{n.upper()}")
        if kind == "decimal":
            return F.when(v.isNotNull(), _converted(v, kind)).otherwise(_checked(F.lit(None).cast("decimal(10,2)"), F.lit(True)))
        return _checked(_in_range(v, kind), v.isNull())

    def each(fields: Column) -> Column:
        return F.when(fields.isNotNull(), F.struct(*[_converted(field_of(fields, n), kind).alias(n) for n, kind in kinds.items()]))

    one_by_one = _let(upper_keys(F.try_variant_get(F.col("image"), "$", "map<string,variant>")), each)
    usual = F.struct(*[plain(n, kind).alias(n) for n, kind in kinds.items()])
    return df.withColumn("_fields", F.when(F.col("_usual").isNotNull(), usual).when(F.col("image").isNotNull(), one_by_one)).drop("_usual")


def _row_ok(spec: TableSpec) -> Column:
    ok = F.col("_fields").isNotNull()
    for c in spec.columns:
        ok = ok & F.col(f"_fields.{c.name}.ok")
    return ok


def _typed_columns(spec: TableSpec) -> list[Column]:
    return [F.col(f"_fields.{c.name}.value").cast(c.spark_type).alias(c.name) for c in spec.columns]


def conform(valid: DataFrame, spec: TableSpec, keep: list[str] | None = None) -> DataFrame:
    """Typed columns of ``spec`` from ``image`` plus ``_conform_ok``.

    ``keep`` lists input columns to carry along (default: the message key,
    ``_op`` and ``_ingested_at``).
    """
    keep = keep if keep is not None else ["partition", "offset", "_op", "_ingested_at"]
    df = _typed_fields(valid, [spec])
    cols = [F.col(k) for k in keep] + _typed_columns(spec)
    return fence(df.select(*cols, _row_ok(spec).alias("_conform_ok")), "_conform_ok")


def conform_all(decoded: DataFrame) -> DataFrame:
    """Adds ``row_<table>`` (a struct of typed columns, set on that table's
    valid rows only) and turns unconvertible valid rows into ``bad_payload``."""
    specs = list(TABLES.values())
    on_valid = F.col("error_code").isNull()
    df = _typed_fields(decoded, specs)
    ok_expr = F.lit(True)
    for spec in reversed(specs):
        ok_expr = F.when(F.col("table_name") == spec.name, _row_ok(spec)).otherwise(ok_expr)
    df = df.withColumn("_conform_ok", F.when(on_valid, ok_expr).otherwise(True))
    bad = on_valid & ~F.col("_conform_ok")
    df = df.withColumns(
        {
            "error_code": F.when(bad, "bad_payload").otherwise(F.col("error_code")),
            "error_reason": F.when(bad, "row image does not fit the declared column types").otherwise(
                F.col("error_reason")
            ),
            "_op": F.when(bad, F.lit(None)).otherwise(F.col("_op")),
            "image_from": F.when(bad, F.lit(None)).otherwise(F.col("image_from")),
        }
    )
    df = fence(df, "error_code")
    good = F.col("error_code").isNull()
    rows = {}
    for spec in specs:
        rows[f"row_{spec.name}"] = F.when(good & (F.col("table_name") == spec.name), F.struct(*_typed_columns(spec)))
    df = df.withColumns(rows)
    return df.drop("_conform_ok", "_fields")
