"""Nothing is lost, doubled or revived: streams in any order, restarts, merges and undeclared tables. Input rows are invented."""

import datetime as dt
import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators import changes
from rowtide.plans import lake, landing
from rowtide.session import run_folder
from rowtide.sources import bronze, tables
from rowtide.streaming import jobs

MESSAGES = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def message(offset, table, hour, **envelope):
    return (f"cdc.APP.{table}", 0, offset, None, json.dumps(envelope).encode(), dt.datetime(2025, 2, 1, hour), [])


@pytest.fixture(scope="module")
def registry(spark, small_dir):
    return tables.writer_schemas(spark, small_dir)


def test_live_products_stay_deleted(spark, registry):
    writer = jobs.CurrentStateWriter(registry, run_folder(spark, "test-live"))
    assert writer.current(spark).count() == 0
    batches = [
        [message(5, "PRODUCTS", 9, op="d", before={"ITEM_ID": 1})],
        [message(2, "PRODUCTS", 3, op="u", after={"ITEM_ID": 1}), message(3, "PRODUCTS", 4, op="c", after={"ITEM_ID": 2})],
        [message(7, "PRODUCTS", 11, op="d", before={"ITEM_ID": 2})],
        [message(9, "PRODUCTS", 12, op="c", after={"ITEM_ID": 1})],
    ]
    seen = []
    for i, rows in enumerate(batches):
        writer(spark.createDataFrame(rows, MESSAGES), i)
        seen.append([r.item_id for r in writer.current(spark).collect()])
    assert seen == [[], [2], [], [1]]


def test_merge_equals_full_build(spark, small_dir):
    from rowtide.plans.common import model

    merged = landing.silver_incremental_merge(spark, small_dir)
    full = model(spark, small_dir, "stg_products")
    assert merged.exceptAll(full).count() == full.exceptAll(merged).count() == 0
    stored = spark.createDataFrame([(None, dt.datetime(2025, 1, 1)), (3, dt.datetime(2025, 1, 1))], "item_id long, last_seen_at timestamp")
    change = spark.createDataFrame([(None, dt.datetime(2025, 1, 2), "u", 0, 1), (3, dt.datetime(2025, 1, 2), "delete", 0, 2)], "item_id long, _ingested_at timestamp, _op string, partition int, offset long")
    assert [r.item_id for r in landing.merge_latest(stored, change, ["item_id"], ["item_id"]).collect()] == [None]


def test_consecutive_keys_over_many_ranges(spark):
    rows = spark.range(400_000).select((F.hash("id") % 1000).alias("a"), "id", F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    got = changes.assign_keys(rows, [F.col("a"), F.col("id")], start=5)
    assert tuple(got.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first()) == (5, 400_004, 400_000)
    first = got.orderBy("new_id").limit(500).collect()
    assert [(r.a, r.id) for r in first] == sorted((r.a, r.id) for r in first)


def test_hours_are_written_by_several_tasks(spark, tmp_path):
    """Ten days with three hours each: many small folders, which one task would make in turn."""
    rows = spark.range(30).withColumn("at", F.expr("timestamp '2025-02-01' + make_interval(0, 0, 0, id div 3, id % 3)"))
    bronze.write_hourly(rows, f"{tmp_path}/out", F.col("at"), "full", fmt="json")
    files = [f.name for f in tmp_path.rglob("part-*.json")]
    assert len(files) == 30
    assert len({name.split("-")[1] for name in files}) > 1
