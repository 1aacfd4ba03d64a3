"""Set-based table changes: capture, apply, defaults, audit stamps, keys and updates.

Each operator takes whole tables and returns the next version of a table (or
the change events between two versions); nothing iterates row by row on the
driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.numbering import number_rows
from rowtide.session import stored


def ts_ntz(t: dt.datetime) -> Column:
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


#: Keys per range on each level of the comparison, as powers of two.
LEVELS = (16, 4)
#: Ranges that are sent to every task at most; more are joined by a shuffle.
RANGES = 1_000_000


def differing_ranges(old: DataFrame, new: DataFrame, key: list[str], levels: tuple[int, ...] = LEVELS) -> tuple[DataFrame, DataFrame]:
    """The rows of two versions of a table that lie in ranges of keys where the versions differ.

    Each level compares a digest per range (number of rows and sum of their hashes)
    and goes on with the differing ranges only, in smaller ones. Digests are added up
    before they are shuffled, so equal ranges cost a scan and no exchange of rows.
    Ranges are consecutive values of a single integer key, else of the keys' hash.
    Rows with a null key always stay.
    """
    whole = len(key) == 1 and old.schema[key[0]].dataType.typeName() in ("integer", "long", "short", "byte")
    place = F.col(key[0]).cast("long") if whole else F.xxhash64(*key)
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    columns = old.columns
    fingerprint = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    for bits in levels:
        part = F.when(known, F.shiftright(place, bits))
        one, two = (rows.select(*columns).groupBy(part.alias("_range")).agg(F.count("*").alias("n"), F.sum(fingerprint).alias("digest")) for rows in (old, new))
        both = one.unionByName(two).filter("_range is not null").groupBy("_range")
        # A range is equal if both versions have it with one and the same digest.
        differ = both.agg(F.count("*").alias("sides"), F.count_distinct("n", "digest").alias("kinds")).filter("sides = 1 or kinds > 1")
        differ = stored(differ.select("_range"), "differing-ranges")
        side = F.broadcast(differ) if differ.count() <= RANGES else differ
        old, new = (rows.withColumn("_part", part).join(side, F.col("_part").isNull() | (F.col("_part") == F.col("_range")), "left_semi").drop("_part") for rows in (old, new))
    return old, new


def capture_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Change events turning ``old`` into ``new``: c, u (full before and after) and d.

    Only ranges of keys in which the versions differ are read into the full outer
    join that pairs them. Rows equal in every column (nulls equal) give no event.
    """
    old, new = differing_ranges(old, new, key)
    cols = old.columns
    o = old.select(*[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
    cond = reduce(lambda a, b: a & b, [F.col(f"_o_{k}") == F.col(f"_n_{k}") for k in key])
    j = o.join(n, cond, "full_outer")
    before = F.struct(*[F.col(f"_o_{c}").alias(c) for c in cols])
    after = F.struct(*[F.col(f"_n_{c}").alias(c) for c in cols])
    same = reduce(lambda a, b: a & b, [F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in cols])
    op = (
        F.when(F.col("_in_old").isNull(), "c")
        .when(F.col("_in_new").isNull(), "d")
        .when(~same, "u")
    )
    events = j.select(
        *[F.coalesce(F.col(f"_n_{k}"), F.col(f"_o_{k}")).alias(k) for k in key],
        op.alias("op"),
        F.when(F.col("_in_old").isNotNull(), before).alias("before"),
        F.when(F.col("_in_new").isNotNull(), after).alias("after"),
    )
    return events.filter(F.col("op").isNotNull())


def apply_changes(old: DataFrame, events: DataFrame, key: list[str]) -> DataFrame:
    """``old`` with c/u events upserted by key and d events removing their keys."""
    touched = events.filter(F.col("op").isin("u", "d")).select(*key)
    kept = old.join(touched, key, "left_anti")
    upserts = events.filter(F.col("op").isin("c", "u")).select("after.*")
    return kept.unionByName(upserts.select(*old.columns))


def apply_defaults(rows: DataFrame, defaults: dict[str, Column], columns: list[str]) -> DataFrame:
    """Fills columns absent from ``rows`` with their defaults (a supplied null stays null)."""
    missing = {c: v for c, v in defaults.items() if c not in rows.columns}
    filled = rows.withColumns(missing)
    return filled.select(*columns)


def stamp_audit(events: DataFrame, key: list[str], clock: Column, user: str) -> DataFrame:
    """Audit columns set by the source's triggers on inserts and updates.

    An insert overwrites created_at/created_by and keeps its modified_*; an
    update sets modified_at/modified_by and keeps created_* from its after image.
    """
    ins = F.col("op") == "c"
    return events.filter(F.col("op").isin("c", "u")).select(
        *key,
        "op",
        F.when(ins, clock).otherwise(F.col("after.created_at")).alias("created_at"),
        F.when(ins, F.lit(user)).otherwise(F.col("after.created_by")).alias("created_by"),
        F.when(ins, F.col("after.modified_at")).otherwise(clock).alias("modified_at"),
        F.when(ins, F.col("after.modified_by")).otherwise(F.lit(user)).alias("modified_by"),
    )


def assign_keys(rows: DataFrame, order: list[Column], start: int = 1, out: str = "new_id") -> DataFrame:
    """Consecutive ids from ``start`` in ``order``, with no single-partition step."""
    return number_rows(rows, [], order, out).withColumn(out, F.col(out) + F.lit(start))


def advance_status(rows: DataFrame, steps: list[tuple[str, str]], cap: int, key: str = "order_id", status: str = "order_status") -> DataFrame:
    """Moves up to ``cap`` rows per step, smallest key first, along ``steps`` in turn.

    Returns (key, old_status, new_status) for the rows that moved. A row can
    move in several steps; statuses compare exactly. No step can reach beyond the
    ``cap`` smallest keys of a status, so one pass picks those out and the steps
    run on them alone.
    """
    first = Window.partitionBy(status).orderBy(key)
    near = rows.filter(F.col(status).isin([src for src, _ in steps])).select(key, status).withColumn("_rank", F.rank().over(first)).filter(F.col("_rank") <= cap)
    current = stored(near.select(key, F.col(status).alias("_status"), F.col(status).alias("old_status"), F.lit(False).alias("_moved")), "status-steps")
    for src, dst in steps:
        chosen = current.filter(F.col("_status") == src).select(key).orderBy(key).limit(cap)
        chosen = chosen.withColumn("_pick", F.lit(True))
        current = current.join(F.broadcast(chosen), key, "left").select(
            key,
            F.when(F.col("_pick"), F.lit(dst)).otherwise(F.col("_status")).alias("_status"),
            "old_status",
            (F.col("_moved") | F.coalesce(F.col("_pick"), F.lit(False))).alias("_moved"),
        )
    return current.filter("_moved").select(key, "old_status", F.col("_status").alias("new_status"))
