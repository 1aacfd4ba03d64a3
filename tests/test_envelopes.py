"""Envelope rules, one case per row of the decision table and each odd input."""

import datetime as dt
import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import avro
from rowtide.operators import decode as D
from rowtide.operators import ingest

TS = dt.datetime(2025, 1, 1, 0, 0, 0)
MSG_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"
REGISTRY_SCHEMA = "schema_id long, subject string, version int, schema_json string, registered_at timestamp"

def _change(**envelope):
    return json.dumps(envelope).encode()


def _lamp(**fields):
    """An invented product image; ``fields`` replace its own."""
    return {"ITEM_ID": 9001, "PRODUCT_NAME": "Lámpa", "QUANTITY": 4} | fields


# Values that count as no image, and values that are an image of the wrong kind.
EMPTY = [None, {}, [], "", 0, 0.0, False]
MISSHAPEN = [[_lamp()], "lamp", 7, -0.5, True, 10**32]


def _cases():
    """(value, error code, start of the reason, landed op), built from the rules in their order. All input is invented."""
    yield None, "null_value", "null message value", None
    for text in (b"", b"lamp", b"{", _change(op="u", after=_lamp())[:-1], b"{'op': 'u', 'after': {'ITEM_ID': 1}}", b"\x00\x00"):
        yield text, "parse_error", "ParseError: ", None
    for tail in (b"]", b"}", b",", b" {}", b"0"):
        yield _change(op="u", after=_lamp()) + tail, "parse_error", "ParseError: ", None
    yield _change(op="u", after=_lamp()).replace(b"4", b'"\xc3("'), "parse_error", "ParseError: ", None
    for value, name in (([_lamp()], "list"), ("lamp", "str"), (-3, "int"), (2.25, "float"), (False, "bool"), (None, "NoneType")):
        yield json.dumps(value).encode(), "not_object", f"envelope is not a dict (got {name})", None
    for nothing in EMPTY:
        yield _change(op="d", before=nothing, after=_lamp()), "missing_before", "delete op missing 'before' payload", None
        yield _change(op="u", before=_lamp(), after=nothing), "missing_after", "no 'after' payload for op='u'", None
    yield _change(before=_lamp()), "missing_after", "no 'after' payload for op='None'", None
    for image in MISSHAPEN:
        yield _change(op="d", before=image), "bad_payload", None, None
        yield _change(op="c", after=image), "bad_payload", None, None
    for fields in ({"ITEM_ID": 0.5}, {"ITEM_ID": "9001"}, {"QUANTITY": 2**31}, {"CREATED_AT": {"scale": 0, "value": "AQ=="}}, {"ITEM_ID": {"scale": "0", "value": "AQ=="}}, {"PRODUCT_NAME": 5}):
        yield _change(op="c", after=_lamp(**fields)), "bad_payload", None, None
    yield _change(op="d", before=_lamp(), after=None), None, None, "delete"
    for op, landed in (("r", "r"), ("c", "c"), ("u", "u"), ("m", "m"), ("D", "D"), ("", "r"), (None, "r")):
        yield _change(op=op, after=_lamp()) + b" \t\n", None, None, landed


CASES = list(_cases())


def _registry(spark):
    schema = {
        "type": "record",
        "name": "Envelope",
        "fields": [
            {"name": "before", "type": ["null", {"type": "record", "name": "Value", "fields": [
                {"name": "CUSTOMER_ID", "type": "long"},
                {"name": "FIRST_NAME", "type": ["null", "string"]},
            ]}]},
            {"name": "after", "type": ["null", "Value"]},
            {"name": "op", "type": "string"},
        ],
    }
    return spark.createDataFrame([(1, "customers-value", 1, json.dumps(schema), TS)], REGISTRY_SCHEMA)


def _messages(spark, values, table="CUSTOMERS"):
    rows = [(f"cdc.APP.{table}", 0, i, None, v, TS, []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MSG_SCHEMA)


def test_decision_table(spark):
    parsed = ingest.parse(_messages(spark, [c[0] for c in CASES], "PRODUCTS"), _registry(spark))
    got = {r["offset"]: r for r in parsed.select("offset", "error_code", "error_reason", "_op").collect()}
    assert len(got) == len(CASES)
    for i, (value, code, reason, op) in enumerate(CASES):
        r = got[i]
        assert (r["error_code"], r["_op"]) == (code, op), (value, r)
        assert reason is None or r["error_reason"].startswith(reason), (value, r)


def test_conformed_values(spark):
    images = [_lamp(), {"item_id": 5, "Quantity": None, "COLOUR": "red"}, _lamp(ITEM_ID={"scale": 0, "value": "/w=="}, UNIT_PRICE="AfQ=", CREATED_AT=86_400_000_001)]
    parsed = ingest.parse(_messages(spark, [_change(op="c", after=x) for x in images], "PRODUCTS"), _registry(spark))
    rows = [tuple(r) for r in ingest.table_rows(parsed, "products").orderBy("offset").select("item_id", "product_name", "quantity", F.col("unit_price").cast("string"), "created_at").collect()]
    assert rows == [(9001, "Lámpa", 4, None, None), (5, None, None, None, None), (-1, "Lámpa", 4, "5.00", dt.datetime(1970, 1, 2, 0, 0, 0, 1))]


def test_plain_messages_get_the_rows_of_the_full_rules(spark):
    """Values on both sides of what counts as plain. All images are made up for this test."""
    prices = ["AfQ=", "AfR=", "", "Af", "AfQ", "AQAAAAAAAAAA", "AlQL5AA=", "AlQL4/8=", "/w==", 5, 2.5, "x y"]
    images = [_lamp(UNIT_PRICE=x) for x in prices] + [_lamp(**x) for x in (
        {"QUANTITY": 2**31 - 1}, {"QUANTITY": -(2**31) - 1}, {"QUANTITY": True}, {"QUANTITY": 4.0}, {"ITEM_ID": 2**63}, {"ITEM_ID": None}, {"item_id": 7},
        {"CREATED_AT": -1}, {"CREATED_AT": 253402300800000000}, {"COLOUR": None}, {"CITY": "Pécs"}, {"PRODUCT_NAME": 'a"\\\n\u0000é'}, {"PRODUCT_NAME": "x" * 12_000},
    )]
    texts = [_change(op="c", after=x) for x in images] + [c[0] for c in CASES]
    texts += [b'{"op":"c","after":{"ITEM_ID":1,"ITEM_ID":2}}', b'{"op":"c","after":{"PRODUCT_NAME":"\\ud83d"}}', b'{"op":"c","after":{"ITEM_ID":1},"x":NaN}', b'{"op":"c","after":{"ITEM_ID":1},"x":' + b"1" * 2000 + b"}"]
    given = reduce(DataFrame.union, [_messages(spark, texts, table) for table in ("PRODUCTS", "CUSTOMERS", "LAMPS")])
    columns = ["topic", "offset", "value", "format", "schema_id", "error_code", "error_reason", "_op", "_ingested_at", "row_products", "row_customers"]
    full, quick = (sorted(f(given, _registry(spark)).select(*columns).collect(), key=lambda r: r[:2]) for f in (ingest.parse, ingest.parse_rows))
    assert len(full) == 3 * len(texts)
    assert [(a, b) for a, b in zip(full, quick) if a != b] == []


def _frame(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def _string(s):
    b = s.encode()
    return avro.encode_long(len(b)) + b


@pytest.mark.parametrize("first", ["Győr", None])
def test_avro_frames(spark, first):
    image = avro.encode_long(41) + (avro.encode_long(1) + _string(first) if first else avro.encode_long(0))
    body = avro.encode_long(0) + avro.encode_long(1) + image + _string("c")
    values = [_frame(1, body), _frame(1, body + b"\x00"), _frame(2, body), b"\x00\x00\x00"]
    parsed = ingest.parse(_messages(spark, values), _registry(spark))
    got = {r["offset"]: r for r in parsed.select("offset", "error_code", "_op").collect()}
    assert got[0]["error_code"] is None and got[0]["_op"] == "c"
    assert got[1]["error_code"] == "parse_error"  # a byte left over
    assert got[2]["error_code"] == "parse_error"  # unknown schema id
    assert got[3]["error_code"] == "parse_error"  # too short for an id
    row = ingest.table_rows(parsed, "customers").filter("offset = 0").first()
    assert row["customer_id"] == 41 and row["first_name"] == first


def test_split_frames(spark):
    df = _messages(spark, [None, b"", b"\x00\x00\x00\x00\x65rest", b"\x00\x01", b"{}"])
    got = {r["offset"]: r for r in D.split_frames(df).collect()}
    assert got[0]["format"] is None and got[1]["format"] is None
    assert got[2]["format"] == "avro" and got[2]["schema_id"] == 101 and bytes(got[2]["body"]) == b"rest"
    assert got[3]["format"] == "avro" and got[3]["schema_id"] is None and got[3]["body"] is None
    assert got[4]["format"] == "json" and got[4]["schema_id"] is None


def test_signed_big_endian(spark):
    from rowtide.functions.binary import signed_be_integer

    cases = [b"", b"\x00", b"\x7f", b"\x80", b"\xff", b"\x01\x00", b"\xff\x7f", b"\x00\x80", b"\x80" + b"\x00" * 7, b"\x01" + b"\x00" * 8]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r[0] for r in df.select(signed_be_integer(F.col("b"))).collect()]
    want = [int.from_bytes(c, "big", signed=True) if len(c) <= 8 else None for c in cases]
    assert got == want


def test_each_text_is_parsed_once(spark):
    """Once as a list's content; the second parser call runs only on texts with a ']'."""
    parsed = ingest.parse(_messages(spark, [_change(op="c", after={"ITEM_ID": 1})], "PRODUCTS"), _registry(spark))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 2


def test_a_bracket_does_not_end_a_text_early(spark):
    """The texts are made up for this test."""
    whole = '{"op":"c","after":{"ITEM_ID":1,"PRODUCT_NAME":"a]b"},"list":[1,[2]]} '
    texts = [whole, whole + "]", whole + "] x", whole + "],[1", whole + "}", whole + ",1", "[" + whole + "]"]
    parsed = ingest.parse(_messages(spark, [t.encode() for t in texts], "PRODUCTS"), _registry(spark))
    codes = [r.error_code for r in parsed.orderBy("offset").collect()]
    assert codes == [None, *["parse_error"] * 5, "not_object"]
