"""Marts, reconciliation and status steps on small invented rows with hand-computed results."""

import datetime as dt

from rowtide.operators import changes


def at(day, hour=0):
    return dt.datetime(2025, 3, day, hour)


def test_status_steps_take_the_smallest_keys(spark):
    rows = spark.createDataFrame([(5, "A"), (1, "A"), (2, "B"), (9, "B"), (3, "C")], "order_id long, order_status string")
    moved = changes.advance_status(rows, [("A", "B"), ("B", "C")], cap=1).collect()
    assert [tuple(r) for r in moved] == [(1, "A", "C")]
