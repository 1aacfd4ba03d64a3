"""The commit list, and what it promises: whole writes, every message once, nothing erased left in storage. Input rows are invented."""

import datetime as dt
import json
import threading

import pytest
from pyspark.sql import functions as F

from rowtide.operators import dlq
from rowtide.operators.silver import ORDER_COLUMNS, latest_by_key
from rowtide.plans import lake, landing
from rowtide.session import run_folder
from rowtide.sources import bronze, tables
from rowtide.specs import TABLES, bronze_schema

MESSAGES = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"


@pytest.fixture(scope="module")
def registry(spark, small_dir):
    return tables.writer_schemas(spark, small_dir)


def customers(spark, *rows):
    """Messages of (offset, customer, op, hour); a null op is a tombstone, which is rejected."""
    made = []
    for offset, customer, op, hour in rows:
        image = {"CUSTOMER_ID": customer, "EMAIL": f"{customer}@example.org"}
        envelope = {"op": op, "before" if op == "d" else "after": image}
        made.append(("cdc.APP.CUSTOMERS", 0, offset, None, op and json.dumps(envelope).encode(), dt.datetime(2025, 3, 1, hour), []))
    return spark.createDataFrame(made, MESSAGES)


def landed(spark, root):
    return sorted((r._offset, r.email) for r in bronze.bronze_scan(spark, root, "customers").collect())


def test_an_hour_gets_one_file_however_its_offsets_lie(spark, registry):
    root = run_folder(spark, "test-lake")
    lake.land(customers(spark, *[(i * 1_000_000, i, "c", i % 2) for i in range(40)]), registry, root)
    files = bronze.bronze_scan(spark, root, "customers").select(F.input_file_name().alias("file"))
    assert files.count() == 40 and files.distinct().count() == 2


def test_an_extract_corrects_the_lake_but_no_later_change(spark):
    root = run_folder(spark, "test-resync")
    empty = {c: None for c in ORDER_COLUMNS}
    taken = dt.datetime(2025, 3, 2)

    def row(order, status, op, hour, offset):
        return {**empty, "order_id": order, "order_status": status, "_op": op, "_ingested_at": taken + dt.timedelta(hours=hour), "_partition": 0, "_offset": offset}

    log = [row(1, "A", "c", -2, 0), row(2, "A", "c", -2, 1), row(3, "A", "c", -2, 2), row(4, "A", "c", -2, 3), row(4, "B", "u", 1, 4), row(5, "A", "delete", 1, 5)]
    log += [row(6, "A", "delete", -1, 6), row(7, "A", "u", 0, 7), row(None, "A", "c", -1, 8)]
    lake.land_rows(spark, root, "orders", spark.createDataFrame(log, bronze_schema(TABLES["orders"])))
    source = [(1, "A"), (2, "B"), (4, "A"), (5, "A"), (6, "C"), (7, None), (8, "N")]
    extract = spark.createDataFrame([{**empty, "order_id": i, "order_status": s} for i, s in source], TABLES["orders"].schema)
    for _ in range(2):
        landing.correct_orders(spark, root, extract, taken)
        rows = bronze.bronze_records(spark, root, "orders")
        now = latest_by_key(rows.filter("order_id is not null"), ["order_id"]).filter("_op != 'delete'")
        assert {r.order_id: r.order_status for r in now.collect()} == {1: "A", 2: "B", 4: "B", 6: "C", 7: None, 8: "N"}
        assert sorted(r.offset for r in rows.filter(F.col("partition") == landing.CORRECTIONS).collect()) == [2, 3, 6, 7, 8]


def test_messages_are_sent_unchanged(spark, tmp_path):
    # Made-up headers for the test.
    why, other = ("kafka_dlt-exception-message", b"why"), ("trace", None)
    rejected = spark.createDataFrame([("dlq.t", 0, 1, b"", "null_value", [why])], bronze.DEAD_LETTERS)
    back = spark.createDataFrame([("t", 0, 1, None, b"\x00\xff", None, [why, other]), ("t", 0, 2, b"k", b"v", None, None)], MESSAGES)
    dlq.send(dlq.outgoing(rejected, back), "parquet", path=f"{tmp_path}/sent")
    sent = sorted((r.topic, r.key, bytes(r.value), r.headers) for r in spark.read.parquet(f"{tmp_path}/sent").collect())
    assert sent == [("dlq.t", None, b"", [why]), ("t", None, b"\x00\xff", [other]), ("t", None, b"v", None)]


def test_tables_are_compacted_side_by_side(spark, monkeypatch):
    """Two tables that wait for each other are both compacted."""
    meeting = threading.Barrier(2)

    def compact(spark, root, table):
        if table in ("bronze/customers", "bronze/orders"):
            meeting.wait(60)

    monkeypatch.setattr(landing.tables, "change_messages", lambda *_: spark.createDataFrame([], "offset bigint"))
    monkeypatch.setattr(landing, "schemas", lambda *_: None)
    monkeypatch.setattr(lake, "land", lambda *_: None)
    monkeypatch.setattr(lake, "compact", compact)
    assert landing.bronze_compaction(spark, "").count() == 0


def test_erased_hours_are_written_by_several_tasks(spark, registry):
    """Many small folders, which one task would make in turn."""
    root = run_folder(spark, "test-lake")
    lake.land(customers(spark, *[(i, 1, "c", i) for i in range(20)], (20, 1, "d", 20)), registry, root)
    lake.erase_customers(spark, root)
    names = [f.rsplit("/", 1)[1] for f in bronze.bronze_scan(spark, root, "customers").inputFiles()]
    assert len(names) == 21 and len({name.split("-")[1] for name in names}) > 1
