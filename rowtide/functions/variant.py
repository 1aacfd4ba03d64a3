"""Column expressions over semi-structured (variant) values.

They restate the Python notions the change envelope rules are written in
(truthiness, ``type(x).__name__``) as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


# Leading word of ``schema_of_variant`` -> coarse JSON kind.
_KIND_OF_TYPE = {
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "TINYINT": "integer",
    "SMALLINT": "integer",
    "INT": "integer",
    "BIGINT": "integer",
    "DECIMAL": "decimal",
    "DOUBLE": "double",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "DATE": "other",
    "TIMESTAMP": "other",
    "TIMESTAMP_NTZ": "other",
    "BINARY": "other",
    "UUID": "other",
}


def kind(v: Column) -> Column:
    """Coarse JSON kind of a variant: null, object, array, string, integer,
    decimal, double, boolean or other. SQL NULL (a missing field) gives null.

    ``v`` appears once in the expression, so the optimizer never copies it.
    """
    return kind_of_type(F.schema_of_variant(v))


def kind_of_type(type_text: Column) -> Column:
    """:func:`kind` from the text that ``schema_of_variant`` gives."""
    lookup = F.create_map(*[F.lit(x) for kv in _KIND_OF_TYPE.items() for x in kv])
    return F.try_element_at(lookup, F.regexp_extract(type_text, r"^[A-Z_]+", 0))


def is_object(v: Column) -> Column:
    """Whether a variant is an object, without a look at its fields' types."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def python_type_name(k: Column) -> Column:
    """The Python type a JSON value of kind ``k`` decodes to."""
    return (
        F.when(k == "object", "dict")
        .when(k == "array", "list")
        .when(k == "string", "str")
        .when(k == "integer", "int")
        .when(k.isin("decimal", "double"), "float")
        .when(k == "boolean", "bool")
        .when(k == "null", "NoneType")
        .otherwise("object")
    )


def is_empty(v: Column, k: Column) -> Column:
    """Python falsiness: missing, null, {}, [], '', 0 or false."""
    return (
        F.when(v.isNull() | (k == "null"), True)
        .when(k == "object", F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 0)
        .when(k == "array", F.size(F.try_variant_get(v, "$", "array<variant>")) == 0)
        .when(k == "string", F.try_variant_get(v, "$", "string") == "")
        # A number too wide for the cast isn't zero.
        .when(k.isin("integer", "decimal"), F.coalesce(F.try_variant_get(v, "$", "decimal(38,10)") == 0, F.lit(False)))
        .when(k == "double", F.try_variant_get(v, "$", "double") == 0.0)
        .when(k == "boolean", ~F.try_variant_get(v, "$", "boolean"))
        .otherwise(False)
    )


def text_of(v: Column, k: Column) -> Column:
    """Python ``str(x)`` of a scalar JSON value of kind ``k``, 'None' for null or missing."""
    return (
        F.when(v.isNull() | (k == "null"), "None")
        .when(k == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
        .when(k == "string", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )
