"""Writing a lake: landing messages once, compacting small files, erasing personal data.

Each of these ends in one commit over all tables it touched (``sources/commits.py``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.operators import decode as D
from rowtide.operators import dlq, ingest
from rowtide.session import configure, stored
from rowtide.sources import bronze
from rowtide.sources.commits import Commits, sizes_of, values_of
from rowtide.specs import TABLES

Item = TypeVar("Item")
Result = TypeVar("Result")
KEY = D.MESSAGE_KEY
#: About as many messages of one topic and hour share a task and a file. A burst is split over many.
BLOCK = 100_000


def side_by_side(spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """``work`` on each item, four at a time, so that the tasks of one fill the cores that another leaves idle."""
    with ThreadPoolExecutor(4) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


def without_landed(messages: DataFrame, commits: Commits, log: str) -> DataFrame:
    """The messages whose position isn't in the daily table ``log`` yet.

    The commit list knows the highest offset landed from each topic partition. As
    long as messages only come from beyond it, nothing is compared. Otherwise the
    log is read for the days of these messages; copies share their timestamp.
    """
    lake = commits.lake()
    if not lake.marks:
        return messages
    hour = F.date_format("timestamp", "yyyyMMddHH")
    spans = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.min(hour).alias("since"), F.max(hour).alias("until")).collect()
    again = [r for r in spans if r["first"] <= lake.marks.get(f"{r['topic']}/{r['partition']}", -1)]
    if not again:
        return messages
    days = bronze.between(lake.of(log), min(r["since"] for r in again), max(r["until"] for r in again))
    landed = commits.read(log, bronze.stored_schema(log), days).select(*KEY)
    return messages.join(landed, KEY, "left_anti").select(*messages.columns)


def dealt_once(messages: DataFrame) -> DataFrame:
    """One row per message, dealt by topic and day: the one exchange of payloads, for removing copies and for writing.

    Large days are dealt by hour and large hours in parts, by their number of
    messages. So an hour gets as few files as its size allows, however its offsets lie.
    """
    tasks = max(bronze.writers(messages), messages.rdd.getNumPartitions())
    hour = F.date_trunc("hour", "timestamp")
    sizes = messages.groupBy(F.col("topic").alias("_topic"), hour.alias("_hour")).count()
    of_day = F.sum("count").over(Window.partitionBy("_topic", F.to_date("_hour")))
    parts = sizes.select("_topic", "_hour", (of_day > 4 * BLOCK).alias("_large"), F.ceil(F.col("count") / BLOCK).alias("_parts"))
    known = messages.join(F.broadcast(parts), (F.col("topic") == F.col("_topic")) & (hour == F.col("_hour")), "left")
    placed = known.withColumns(
        {"_since": F.when(F.col("_large"), hour).otherwise(F.date_trunc("day", "timestamp")), "_part": F.pmod(F.xxhash64("partition", "offset"), F.col("_parts"))}
    )
    return placed.repartition(tasks, "topic", "_since", "_part").dropDuplicates(["topic", "_since", "_part", "partition", "offset"]).select(*messages.columns)


def land(messages: DataFrame, schemas: DataFrame, root: str, rejects: bool = True) -> None:
    """Lands every message that the lake doesn't hold yet: Bronze, dead letters and outcomes, in one commit.

    Landing the same messages again, in whatever batches, changes nothing, also
    after a compaction. Without new messages nothing is written. Accepted rows of
    tables without a declared shape go to ``undeclared`` with their image as JSON
    text. ``rejects=False`` leaves rejected messages out.
    """
    spark = configure(messages.sparkSession)
    commits = Commits(spark, root)
    parsed = ingest.parse_rows(dealt_once(without_landed(messages, commits, "outcomes")), schemas)
    if not rejects:
        parsed = parsed.filter("error_code is null")
    accepted = F.col("error_code").isNull()
    declared = F.col("table_name").isin(*TABLES)
    # Decoded once, then stored with what the writes below need of each message.
    parsed = stored(
        parsed.select(
            *KEY, "table_name", "_op", "_ingested_at", "error_code", "error_reason", *[f"row_{t}" for t in TABLES],
            F.when(~accepted, F.col("value")).alias("value"), F.when(accepted & ~declared, F.to_json("image")).alias("image"),
        ),
        "parsed",
    )
    side = F.when(~accepted, "dead_letters").when(declared, F.concat(F.lit("bronze/"), "table_name")).otherwise("undeclared")
    hours = bronze.hour_folders(F.col("_ingested_at"))
    counted = parsed.groupBy("topic", "partition", side.alias("side"), *[c.alias(k) for k, c in hours.items()]).agg(F.count("*").alias("rows"), F.max("offset").alias("last")).collect()
    sizes: dict[str, dict[tuple, int]] = {}
    marks: dict[str, int] = {}
    for r in counted:
        time = tuple(r[k] for k in hours)
        for name, at in ((r["side"], time if r["side"].startswith("bronze/") else time[:3]), ("outcomes", time[:3])):
            own = sizes.setdefault(name, {})
            own[at] = own.get(at, 0) + r["rows"]
        source = f"{r['topic']}/{r['partition']}"
        marks[source] = max(marks.get(source, -1), r["last"])

    undeclared = parsed.filter(accepted & ~declared).select("topic", "table_name", "image", "_op", "_ingested_at", F.col("partition").alias("_partition"), F.col("offset").alias("_offset"))
    writes = {bronze.bronze_table(t): (bronze.bronze_rows(parsed, t), "_ingested_at", bronze.hour_folders) for t in TABLES}
    writes["undeclared"] = (undeclared, "_ingested_at", bronze.day_folders)
    writes["outcomes"] = (ingest.outcomes(parsed), "ingested_at", bronze.day_folders)
    writes["dead_letters"] = (dlq.publish(parsed.filter(~accepted), keep=["_ingested_at"]), "_ingested_at", bronze.day_folders)

    def write(name: str) -> dict[str, int]:
        rows, ts, levels = writes[name]
        return commits.write(rows, name, levels(F.col(ts)), sizes[name])

    commits.commit(reduce(dict.__or__, side_by_side(spark, write, sizes), {}), marks=marks)


def land_rows(spark: SparkSession, root: str, table: str, rows: DataFrame) -> None:
    """Lands finished Bronze rows of one table, such as corrections, in one commit."""
    rows = stored(rows, "bronze-rows")
    levels = bronze.hour_folders(F.col("_ingested_at"))
    commits = Commits(spark, root)
    dealt = rows.repartition(*levels.values(), F.floor(F.col("_offset") / BLOCK))
    commits.commit(commits.write(dealt, bronze.bronze_table(table), levels, sizes_of(rows, levels)))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed message, accepted or not."""
    return Commits(spark, root).read("outcomes", bronze.stored_schema("outcomes"))


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return Commits(spark, root).read("dead_letters", bronze.stored_schema("dead_letters"))


def compact(spark: SparkSession, root: str, table: str, rows_per_file: int = 1_000_000) -> dict[tuple[str, ...], int]:
    """Rewrites the hours (or days) of a table that several writes have filled, with few large files each.

    Readers find every row once at any time. Returns the rows of each hour before.
    Replaced files that an earlier run wrote stay in storage.
    """
    commits = Commits(spark, root)
    times: dict[tuple[str, ...], dict[str, int]] = {}
    for folder, rows in commits.lake().of(table).items():
        times.setdefault(tuple(values_of(folder)), {})[folder] = rows
    many = {time: folders for time, folders in times.items() if len(folders) > 1}
    old = [folder for folders in many.values() for folder in folders]
    if old:
        rows = commits.read(table, bronze.stored_schema(table), old, places=True).drop("write")
        levels = bronze.HOUR_PARTS[: len(next(iter(many)))]
        offset = next(c for c in ("_offset", "offset") if c in rows.columns)
        dealt = rows.repartition(*levels, F.floor(F.col(offset) / rows_per_file))
        added = commits.write(dealt, table, {k: F.col(k) for k in levels}, {time: sum(folders.values()) for time, folders in many.items()})
        commits.commit(added, old)
        commits.remove_own(old)
    return {time: sum(folders.values()) for time, folders in times.items()}


#: What is erased of a deleted customer, in the customers' own rows and in their orders.
PERSONAL = {"customers": ["first_name", "last_name", "email", "mobile", "city", "country"], "orders": ["city", "country", "street", "additional_info"]}


def erase_customers(spark: SparkSession, root: str) -> None:
    """Nulls the personal data of deleted customers in the landed customers and orders.

    A customer is deleted when the newest landed record of their id is a delete.
    Only folders that hold such a customer's rows are written again. The new ones
    take their place in one commit; then the old ones, and any others no longer in
    force, are overwritten too, so that the values are gone from storage.
    """
    commits = Commits(spark, root)
    latest = F.struct("_ingested_at", "_partition", "_offset")
    last = bronze.bronze_scan(spark, root, "customers").filter("customer_id is not null").groupBy("customer_id").agg(F.max_by("_op", latest).alias("_last"))
    gone = stored(last.filter("_last = 'delete'").select("customer_id", F.lit(True).alias("_gone")), "deleted-customers")
    for table, personal in PERSONAL.items():
        name, levels = bronze.bronze_table(table), {k: F.col(k) for k in bronze.HOUR_PARTS}

        def holding(folders: list[str]) -> tuple[list[str], DataFrame]:
            """Those of the folders that hold values to erase, and their rows without them."""
            there = commits.read(name, bronze.stored_schema(name), folders, places=True)
            if not folders:
                return [], there
            some = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in personal])
            found = there.filter(some).join(gone, "customer_id").select(*levels, "write").distinct().collect()
            touched = ["/".join([name, *(f"{k}={v}" for k, v in r.asDict().items())]) for r in found]
            rows = commits.read(name, bronze.stored_schema(name), touched, places=True).join(gone, "customer_id", "left")
            return touched, rows.withColumns({c: F.when(F.col("_gone").isNull(), F.col(c)) for c in personal}).drop("_gone")

        in_force = commits.lake().of(name)
        old, rows = holding(list(in_force))
        if old:
            rows = stored(rows.drop("write"), "erased")
            commits.commit(commits.write(rows.repartition(bronze.writers(rows), *levels), name, levels, sizes_of(rows, levels)), old)
        old, rows = holding(commits.replaced(name))
        if old:
            blank = stored(rows, "erased").repartition(bronze.writers(rows), *levels, "write")
            blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*levels, "write").parquet(f"{commits.root}/{name}")
