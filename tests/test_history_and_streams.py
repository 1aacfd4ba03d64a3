"""Skew-aware history operators against brute force, and streams against batch."""

from pyspark.sql import functions as F

from rowtide.plans import common
from rowtide.streaming import jobs as streaming


def test_stream_equals_batch(spark, small_dir):
    streamed = streaming.ingest_stream(spark, small_dir)
    batch = common.parsed(spark, small_dir).select(
        "topic", "partition", "offset", F.col("error_code").isNull().alias("accepted"), F.col("_op").alias("op"), "error_code"
    ).dropDuplicates(["topic", "partition", "offset"])
    s = streamed.select("topic", "partition", "offset", "accepted", "op", "error_code")
    assert s.count() == batch.count()
    assert s.exceptAll(batch).count() == 0


def test_live_products_equal_silver(spark, small_dir):
    live = streaming.stream_current_products(spark, small_dir)
    silver = common.model(spark, small_dir, "stg_products")
    assert live.count() == silver.count()
    assert live.exceptAll(silver).count() == 0


def test_live_activity_is_counted_in_small_blocks(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(streaming, "OFFSETS", 3)
    monkeypatch.setattr(streaming, "run_folder", lambda spark, job: str(tmp_path))
    live = streaming.stream_table_activity(spark, small_dir)
    ok = F.col("error_code").isNull().cast("long")
    batch = common.parsed(spark, small_dir).dropDuplicates(["topic", "partition", "offset"])
    want = batch.groupBy("table_name", F.date_trunc("hour", "timestamp").alias("window_start")).agg(F.sum(ok), F.sum(1 - ok))
    assert sorted(map(tuple, live.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{tmp_path}/activity").agg(F.max(F.col("accepted") + F.col("rejected"))).first()[0] <= 3
