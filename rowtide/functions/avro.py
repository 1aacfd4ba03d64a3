"""Avro binary decoding inside Spark tasks.

The cluster image has no ``spark-avro`` package, so Avro-framed change messages
are decoded with ``mapInArrow``: each task receives Arrow batches of
``(body, schema_json)`` and returns the decoded envelope as JSON text, which the
JVM then parses into a variant. Each writer schema is compiled once per task
into a chain of small reader closures.

Covered: null, boolean, int, long, float, double, bytes, string, record, enum,
array, map, fixed, unions and named-type references, plus the ``decimal``
logical type on bytes and fixed.
"""

from __future__ import annotations

import base64
import json
import math
import struct
from decimal import Decimal
from typing import Any, Callable


class AvroError(Exception):
    pass


class _Buf:
    __slots__ = ("data", "pos")

    def __init__(self, data: bytes):
        self.data = data
        self.pos = 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.data):
            raise AvroError("unexpected end of data")
        out = self.data[self.pos : self.pos + n]
        self.pos += n
        return out

    def varint(self) -> int:
        shift = 0
        acc = 0
        data = self.data
        while True:
            if self.pos >= len(data):
                raise AvroError("unexpected end of data")
            b = data[self.pos]
            self.pos += 1
            acc |= (b & 0x7F) << shift
            if not b & 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        return (acc >> 1) ^ -(acc & 1)


class _Decimal:
    """A decoded Avro decimal; serialised as an exact JSON number."""

    __slots__ = ("value",)

    def __init__(self, value: Decimal):
        self.value = value


Reader = Callable[[_Buf], Any]

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def compile_schema(schema: Any) -> Reader:
    named: dict[str, Reader] = {}
    return _compile(schema, None, named)


def _compile(schema: Any, namespace: str | None, named: dict[str, Reader]) -> Reader:
    if isinstance(schema, list):
        branches = [_compile(s, namespace, named) for s in schema]

        def read_union(buf: _Buf) -> Any:
            i = buf.varint()
            if i < 0 or i >= len(branches):
                raise AvroError(f"union index {i} out of range")
            return branches[i](buf)

        return read_union
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return _primitive(schema, None)
        full = _full_name(schema, namespace)
        for key in (full, schema):
            if key in named:
                return lambda buf, key=key: named[key](buf)
        raise AvroError(f"unknown type {schema}")
    if not isinstance(schema, dict):
        raise AvroError(f"bad schema {schema!r}")
    t = schema.get("type")
    if t in _PRIMITIVES:
        return _primitive(t, schema)
    if t == "record" or t == "error":
        name = _full_name(schema["name"], schema.get("namespace", namespace))
        ns = name.rsplit(".", 1)[0] if "." in name else None
        fields: list[tuple[str, Reader]] = []

        def read_record(buf: _Buf) -> dict:
            return {fname: reader(buf) for fname, reader in fields}

        named[name] = read_record
        for f in schema["fields"]:
            fields.append((f["name"], _compile(f["type"], ns, named)))
        return read_record
    if t == "enum":
        name = _full_name(schema["name"], schema.get("namespace", namespace))
        symbols = list(schema["symbols"])

        def read_enum(buf: _Buf) -> str:
            i = buf.varint()
            if i < 0 or i >= len(symbols):
                raise AvroError(f"enum index {i} out of range")
            return symbols[i]

        named[name] = read_enum
        return read_enum
    if t == "fixed":
        name = _full_name(schema["name"], schema.get("namespace", namespace))
        size = int(schema["size"])
        if schema.get("logicalType") == "decimal":
            scale = int(schema.get("scale", 0))

            def read_fixed(buf: _Buf) -> Any:
                return _decimal(buf.take(size), scale)

        else:

            def read_fixed(buf: _Buf) -> Any:
                return buf.take(size)

        named[name] = read_fixed
        return read_fixed
    if t == "array":
        item = _compile(schema["items"], namespace, named)

        def read_array(buf: _Buf) -> list:
            out = []
            while True:
                n = buf.varint()
                if n == 0:
                    return out
                if n < 0:
                    buf.varint()
                    n = -n
                for _ in range(n):
                    out.append(item(buf))

        return read_array
    if t == "map":
        value = _compile(schema["values"], namespace, named)

        def read_map(buf: _Buf) -> dict:
            out = {}
            while True:
                n = buf.varint()
                if n == 0:
                    return out
                if n < 0:
                    buf.varint()
                    n = -n
                for _ in range(n):
                    k = _read_string(buf)
                    out[k] = value(buf)

        return read_map
    if isinstance(t, (dict, list)):
        return _compile(t, namespace, named)
    if isinstance(t, str):
        return _compile(t, namespace, named)
    raise AvroError(f"unsupported type {t!r}")


def _read_string(buf: _Buf) -> str:
    n = buf.varint()
    try:
        return buf.take(n).decode("utf-8")
    except UnicodeDecodeError as e:
        raise AvroError(str(e)) from e


def _decimal(raw: bytes, scale: int) -> _Decimal:
    unscaled = int.from_bytes(raw, "big", signed=True) if raw else 0
    return _Decimal(Decimal(unscaled).scaleb(-scale))


def _primitive(t: str, schema: dict | None) -> Reader:
    if t == "null":
        return lambda buf: None
    if t == "boolean":

        def read_bool(buf: _Buf) -> bool:
            b = buf.take(1)[0]
            if b > 1:
                raise AvroError("bad boolean")
            return b == 1

        return read_bool
    if t in ("int", "long"):
        return _Buf.varint
    if t == "float":
        return lambda buf: struct.unpack("<f", buf.take(4))[0]
    if t == "double":
        return lambda buf: struct.unpack("<d", buf.take(8))[0]
    if t == "string":
        return _read_string
    if t == "bytes":
        if schema is not None and schema.get("logicalType") == "decimal":
            scale = int(schema.get("scale", 0))
            return lambda buf: _decimal(buf.take(buf.varint()), scale)
        return lambda buf: buf.take(buf.varint())
    raise AvroError(f"unsupported primitive {t}")


def decode(reader: Reader, body: bytes) -> Any:
    """Decode one body; every byte must be consumed."""
    buf = _Buf(body)
    value = reader(buf)
    if buf.pos != len(body):
        raise AvroError(f"{len(body) - buf.pos} bytes left over")
    return value


def to_json_text(value: Any) -> str:
    """JSON text for a decoded value; decimals stay exact, bytes become base64."""
    parts: list[str] = []
    _emit(value, parts)
    return "".join(parts)


def _emit(v: Any, out: list[str]) -> None:
    if v is None:
        out.append("null")
    elif v is True:
        out.append("true")
    elif v is False:
        out.append("false")
    elif isinstance(v, int):
        out.append(str(v))
    elif isinstance(v, float):
        if math.isnan(v):
            out.append("NaN")
        elif math.isinf(v):
            out.append("Infinity" if v > 0 else "-Infinity")
        else:
            out.append(repr(v))
    elif isinstance(v, _Decimal):
        out.append(format(v.value, "f"))
    elif isinstance(v, str):
        out.append(json.dumps(v, ensure_ascii=False))
    elif isinstance(v, (bytes, bytearray)):
        out.append(json.dumps(base64.b64encode(bytes(v)).decode("ascii")))
    elif isinstance(v, dict):
        out.append("{")
        first = True
        for k, item in v.items():
            if not first:
                out.append(",")
            first = False
            out.append(json.dumps(k, ensure_ascii=False))
            out.append(":")
            _emit(item, out)
        out.append("}")
    elif isinstance(v, list):
        out.append("[")
        for i, item in enumerate(v):
            if i:
                out.append(",")
            _emit(item, out)
        out.append("]")
    else:
        raise AvroError(f"cannot serialise {type(v).__name__}")


# Encoding, used to build Avro frames in tests and in the snapshot emitter.


def encode_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)
