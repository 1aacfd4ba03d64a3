"""Landed files of different shapes read as one table. Rows are invented."""

import base64
import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.sources.mixed_files import read_mixed_files
from rowtide.specs import TABLES

STAMP = "2025-03-01T10:20:30.000004+00:00"
SHAPES = {
    "numbers": ("ITEM_ID long, QUANTITY double, UNIT_PRICE decimal(7,2), CREATED_AT long, _op string, _ingested_at string",
                [(1, 7.0, Decimal("12.50"), 1_000_001, "c", STAMP), (2, float("nan"), None, None, "delete", "no time"), (3, 1.5, None, None, "u", None)]),
    "scaled": ("ITEM_ID struct<scale:long,value:string>, QUANTITY long, UNIT_PRICE string, MODIFIED_AT int, EXTRA string, _op string, _ingested_at string",
               [((0, base64.b64encode(b"\x01\x00").decode()), -4, base64.b64encode(b"\x04\xe2").decode(), None, "x", "r", STAMP)]),
}


def test_each_shape_gives_the_declared_columns(spark, tmp_path):
    for name, (schema, rows) in SHAPES.items():
        for part in ("a", "b"):  # two files of each shape, in hour folders
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}/hour={part}")
    df = read_mixed_files(spark, [str(tmp_path)], TABLES["products"])
    assert dict(df.dtypes) == {**{c.name: c.spark_type.simpleString() if hasattr(c.spark_type, "simpleString") else c.spark_type for c in TABLES["products"].columns},
                               "_op": "string", "_ingested_at": "timestamp", "fits": "boolean"}
    micros = F.unix_micros("_ingested_at").alias("at")
    got = [tuple(r) for r in df.select("item_id", "quantity", "unit_price", "created_at", "modified_at", "_op", micros, "fits").orderBy("item_id").collect()]
    at = int(dt.datetime(2025, 3, 1, 10, 20, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + 4
    want = [
        (1, 7, Decimal("12.50"), dt.datetime(1970, 1, 1, 0, 0, 1, 1), None, "c", at, True),
        (2, None, None, None, None, "delete", None, True),
        (3, None, None, None, None, "u", None, False),
        (256, -4, Decimal("12.50"), None, None, "r", at, True),
    ]
    assert got == [row for row in want for _ in range(2)]


def test_no_files(spark, tmp_path):
    assert read_mixed_files(spark, [str(tmp_path)], TABLES["products"]).count() == 0
