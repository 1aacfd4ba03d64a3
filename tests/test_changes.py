"""Set-based change operators: capture and apply, keys, rule checks."""

import os

from pyspark.sql import functions as F

from rowtide.operators import changes as CH
from rowtide.operators import rules
from rowtide.specs import TABLES


def _read(spark, small_dir, name):
    return spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))


def test_capture_then_apply_gives_new_table(spark, small_dir):
    old = _read(spark, small_dir, "shop_orders")
    new = _read(spark, small_dir, "shop_orders_next")
    events = CH.capture_changes(old, new, ["order_id"])
    rebuilt = CH.apply_changes(old, events, ["order_id"])
    assert rebuilt.exceptAll(new).count() == 0
    assert new.exceptAll(rebuilt).count() == 0
    ops = {r["op"] for r in events.select("op").distinct().collect()}
    assert ops <= {"c", "u", "d"}


def test_equal_ranges_never_reach_the_join(spark):
    shape = "id long, a string, b string"
    old = spark.range(200_000).select("id", F.lit("x").alias("a"), F.lit(None).cast("string").alias("b"))
    moved = F.col("id").between(70_000, 70_099)
    new = old.select("id", F.when(~moved, "x").alias("a"), F.when(moved, "x").alias("b")).filter("id != 5")
    one, two = CH.differing_ranges(old, new, ["id"])
    assert (one.count(), two.count()) == (16 + 112, 15 + 112)
    ops = CH.capture_changes(old, new, ["id"]).groupBy("op").count().collect()
    assert {r["op"]: r["count"] for r in ops} == {"u": 100, "d": 1}
    odd = spark.createDataFrame([(None, "n", None), (1, "p", "q"), (2, "p", "q"), (2, "p", "q")], shape)
    assert [tuple(r)[:2] for r in CH.capture_changes(odd, odd.union(odd.filter("id = 1").selectExpr("3L", "a", "b")), ["id"]).orderBy("op", "id").collect()] == [(None, "c"), (3, "c"), (None, "d")]
    named = [(f"k{i}", i % 7) for i in range(300)]
    left, right = (spark.createDataFrame(rows, "k string, v int") for rows in (named, [(k, -1 if k == "k9" else v) for k, v in named[1:]]))
    assert sorted((r.k, r.op) for r in CH.capture_changes(left, right, ["k"]).collect()) == [("k0", "d"), ("k9", "u")]


def test_assign_keys_is_consecutive_and_ordered(spark, small_dir):
    rows = _read(spark, small_dir, "shop_customers")
    cols = ["created_at", "email", "customer_id", "first_name", "last_name"]
    order = [F.col(c).asc_nulls_first() for c in cols]
    got = CH.assign_keys(rows, order, start=1).orderBy("new_id").collect()
    assert [r["new_id"] for r in got] == list(range(1, rows.count() + 1))
    keys = [tuple((r[c] is not None, r[c]) for c in cols) for r in got]
    assert keys == sorted(keys)


def test_row_rules_find_planted_violations(spark):
    # Made-up staged rows for the test.
    rows = spark.createDataFrame(
        [(1, None, 5, None), (2, "x" * 201, 100000, 1.5), (3, "ok", -3, 2.0)],
        "item_id long, product_name string, quantity int, unit_price double",
    )
    found = {(r["row_key"], r["column_name"], r["rule"]) for r in rules.check_row_rules(rows, TABLES["products"]).collect()}
    assert found == {
        ("1", "product_name", "not_null"),
        ("1", "unit_price", "not_null"),
        ("2", "product_name", "max_length"),
        ("2", "quantity", "numeric_width"),
    }


def test_unique_counts_repeats(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "c")], "customer_id long, email string")
    got = {(r["constraint_name"], r["key_value"], r["cnt"]) for r in rules.check_unique(rows, TABLES["customers"]).collect()}
    assert got == {("primary_key", "1", 2), ("unique_email", "a", 2)}
