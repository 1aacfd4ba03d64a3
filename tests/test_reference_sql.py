"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from rowtide.plans import message_reports, source_jobs

TABLES = ["change_messages", "shop_customers", "shop_orders", "shop_products", "shop_categories", "shop_product_links"]

CASES = [
    (source_jobs.check_unique, source_jobs.DUPLICATE_KEYS_SQL),
    (source_jobs.check_foreign_keys, source_jobs.DANGLING_REFERENCES_SQL),
    (source_jobs.cancel_orders, source_jobs.FIRST_CANCELLATION_SQL),
    (message_reports.hot_keys, message_reports.BUSIEST_KEYS_SQL),
    (message_reports.late_changes, message_reports.LATE_MESSAGES_SQL),
    (message_reports.redelivered_changes, message_reports.REDELIVERIES_SQL),
]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = sorted(tuple(_norm(v) for v in r) for r in job(spark, small_dir).collect())
    assert got == want
