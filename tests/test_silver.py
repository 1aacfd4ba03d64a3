"""Silver model rules over small change sequences, and against a brute force on real data."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rowtide.operators import silver
from rowtide.plans import common

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _records(spark, rows):
    schema = "customer_id long, city string, _op string, _ingested_at timestamp, partition int, offset long"
    return spark.createDataFrame(rows, schema)


def _cust(spark, seq):
    rows = [(1, city, op, T0 + dt.timedelta(hours=h), 0, off) for off, (city, op, h) in enumerate(seq)]
    out = silver.latest_by_key(_records(spark, rows), ["customer_id"])
    return [(r["city"], r["_op"]) for r in silver.drop_deletes(out).collect()]


def test_update_wins(spark):
    assert _cust(spark, [("A", "r", 0), ("B", "u", 1)]) == [("B", "u")]


def test_delete_drops_and_insert_revives(spark):
    assert _cust(spark, [("A", "r", 0), ("A", "delete", 1)]) == []
    assert _cust(spark, [("A", "r", 0), ("A", "delete", 1), ("C", "c", 2)]) == [("C", "c")]


def test_same_time_breaks_ties_by_offset(spark):
    assert _cust(spark, [("A", "u", 1), ("B", "u", 1)]) == [("B", "u")]


def test_order_history_keeps_statuses_of_deleted_orders(spark):
    schema = "order_id long, customer_id long, product_item_id long, ordered_quantity int, order_status string, city string, country string, street string, additional_info string, created_at timestamp_ntz, created_by string, modified_at timestamp_ntz, modified_by string, _op string, _ingested_at timestamp, partition int, offset long"
    c1 = dt.datetime(2024, 12, 1)
    base = (1, 2, 3, 1)
    rows = [
        (*base, "PENDING", None, None, None, None, None, "APP", None, None, "c", T0, 0, 1),
        (*base, "PENDING", None, None, None, None, c1, "APP", None, None, "u", T0 + dt.timedelta(hours=1), 0, 2),
        (*base, "PROCESSING", None, None, None, None, c1, "APP", None, None, "u", T0 + dt.timedelta(hours=2), 0, 3),
        (*base, "PROCESSING", None, None, None, None, c1, "APP", None, None, "delete", T0 + dt.timedelta(hours=3), 0, 4),
    ]
    out = silver.stg_orders(spark.createDataFrame(rows, schema)).orderBy("status_updated_at").collect()
    assert [r["order_status"] for r in out] == ["PENDING", "PROCESSING"]
    assert out[0]["status_updated_at"] == T0 + dt.timedelta(hours=1)
    assert all(r["order_created_at"] == c1 for r in out)


def test_models_match_brute_force(spark, small_dir):
    """Silver from the change messages equals a pandas reduction of the same records."""
    recs = common.records(spark, small_dir, "products").drop("topic").toPandas()
    recs = recs.sort_values(["_ingested_at", "partition", "offset"])
    latest = recs.groupby("item_id", dropna=False).tail(1)
    want = latest[latest["_op"] != "delete"]
    got = common.model(spark, small_dir, "stg_products").toPandas()
    assert len(got) == len(want)
    w = dict(zip(want["item_id"].fillna(-1), want["quantity"]))
    g = dict(zip(got["item_id"].fillna(-1), got["current_stock"]))
    assert w == g


def test_outcomes_cover_every_distinct_message(spark, small_dir):
    msgs = spark.read.parquet(os.path.join(small_dir, "change_messages.parquet"))
    distinct = msgs.select("topic", "partition", "offset").distinct().count()
    out = common.parsed(spark, small_dir).select("topic", "partition", "offset", "error_code").distinct()
    assert out.count() == distinct
    accepted = out.filter(F.col("error_code").isNull()).count()
    assert 0 < accepted < distinct
