"""Byte-level column expressions: UTF-8 text, base64 and big-endian integers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_or_replacement(b: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def is_utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def base64_flat(b: Column) -> Column:
    """Standard base64 on one line."""
    return F.regexp_replace(F.base64(b), r"[\r\n]", "")


def signed_be_integer(b: Column) -> Column:
    """Big-endian two's-complement bytes as a long; zero bytes read as 0.

    Redundant sign bytes are dropped, the rest is sign-extended to 16 hex
    digits and read by ``conv`` as a signed 64-bit number. Null when the value
    needs more than eight bytes.
    """
    h = F.regexp_replace(F.hex(b), r"^(?:00)+(?=[0-7])|^(?:FF)+(?=[89A-F])", "")
    sign = F.when(h.substr(1, 1).isin(*"89ABCDEF"), "F").otherwise("0")
    return F.when(F.length(h) <= 16, F.conv(F.lpad(h, 16, sign), 16, -10).cast("long"))


def base64_signed_integer(text: Column) -> Column:
    """Base64 text of big-endian two's-complement bytes as a long; null if not base64."""
    return signed_be_integer(F.try_to_binary(text, F.lit("base64")))
