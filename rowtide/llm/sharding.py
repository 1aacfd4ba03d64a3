"""Resharding a stored dataset so that the fewest bytes move.

Every old shard is a file of the dataset. Its rows, from small to large, are the
units that may move; a minimum-cost flow from old shard sizes to new capacities
says how many rows each shard keeps, gives away and takes. Rows are then renumbered
and only shards whose content changes are written.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.numbering import number_rows
from rowtide.session import configure, run_folder
from rowtide.sources.tables import table_path


@dataclass
class Arc:
    to: int
    room: int
    cost: float
    back: int


class FlowNetwork:
    """Successive cheapest paths over a small network of shards."""

    def __init__(self, nodes: int):
        self.out: list[list[Arc]] = [[] for _ in range(nodes)]

    def arc(self, a: int, b: int, room: int, cost: float) -> Arc:
        self.out[a].append(Arc(b, room, cost, len(self.out[b])))
        self.out[b].append(Arc(a, 0, -cost, len(self.out[a]) - 1))
        return self.out[a][-1]

    def send(self, source: int, sink: int) -> None:
        """Sends as much as fits from source to sink, at the lowest total cost."""
        level = [0.0] * len(self.out)  # keeps costs non-negative along leftover arcs
        while True:
            far = [float("inf")] * len(self.out)
            via: list[tuple[int, Arc] | None] = [None] * len(self.out)
            far[source], queue = 0.0, [(0.0, source)]
            while queue:
                d, a = heapq.heappop(queue)
                if d > far[a]:
                    continue
                for arc in self.out[a]:
                    length = d + max(0.0, arc.cost + level[a] - level[arc.to])
                    if arc.room and length < far[arc.to] - 1e-9:
                        far[arc.to], via[arc.to] = length, (a, arc)
                        heapq.heappush(queue, (length, arc.to))
            if via[sink] is None:
                return
            level = [h + min(d, far[sink]) for h, d in zip(level, far, strict=True)]
            path, at = [], sink
            while at != source:
                at, arc = via[at]
                path.append(arc)
            amount = min(arc.room for arc in path)
            for arc in path:
                arc.room -= amount
                self.out[arc.to][arc.back].room += amount


@dataclass
class Transfer:
    """Rows ``first`` to ``first + rows`` of an old shard, counted from its smallest, go to ``shard`` from ``slot`` on."""

    old: int
    first: int
    rows: int
    shard: int
    slot: int


def plan_transfers(classes: dict[int, list[tuple[int, float]]], shards: int) -> list[Transfer]:
    """Which rows go where so that new shards differ by one row at most and few bytes move.

    ``classes`` lists, for every old shard, (rows, mean bytes) of its size
    classes. Old shard i stays in place as new shard i if there is one.
    """
    total = sum(n for own in classes.values() for n, _ in own)
    each, extra = divmod(total, shards)
    olds = sorted(classes)
    node = {old: 3 + i for i, old in enumerate(olds)}
    new = 3 + len(olds)
    source, sink, spare = 0, 1, 2
    hub, top = new + shards, new + shards + 1
    net = FlowNetwork(top + 1)
    given = {}
    for old in olds:
        rows = sum(n for n, _ in classes[old])
        net.arc(source, node[old], rows, 0)
        if old < shards:
            net.arc(node[old], new + old, rows, 0)
        given[old] = [(n, net.arc(node[old], hub, n, size)) for n, size in sorted(classes[old], key=lambda c: c[1])]
    taken = {j: net.arc(hub, new + j, total, 0) for j in range(shards)}
    for j in range(shards):
        net.arc(new + j, sink, each, 0)
        net.arc(new + j, spare, 1, 0)  # the rows that are left over go to different shards
    net.arc(spare, sink, extra, 0)
    net.send(source, sink)

    stays = {old: (sum(n for n, _ in classes[old]) - sum(n - arc.room for n, arc in given[old])) for old in olds}
    wants = [(j, total - taken[j].room) for j in range(shards) if total > taken[j].room]
    slots = {j: stays.get(j, 0) for j in range(shards)}
    plan = []
    for old in olds:
        leaves = sum(n - arc.room for n, arc in given[old])
        if stays[old]:
            plan.append(Transfer(old, leaves, stays[old], old, 0))
        first = 0
        while first < leaves:
            j, want = wants[-1]
            rows = min(want, leaves - first)
            plan.append(Transfer(old, first, rows, j, slots[j]))
            slots[j] += rows
            first += rows
            wants[-1] = (j, want - rows)
            if want == rows:
                wants.pop()
    return plan


def reshard(spark: SparkSession, path: str, shards: int, target: str, text: str = "text") -> DataFrame:
    """Deals the Parquet dataset at ``path`` into ``shards`` shards of equal row counts (one apart at most).

    Files, in the order of their names, are the old shards 0, 1, 2 and so on. A
    row's size is the UTF-8 length of ``text`` plus 8 bytes; null counts as
    empty. Shards whose content changes are written below ``target`` as
    ``_shard=N``; the others stay the files they are. Returns every row, read from
    where it now lies, with ``_shard`` and ``_slot`` (gapless from 0). Repeated rows are rows of their own, an empty dataset gives no rows,
    and new shards may be empty if there are fewer rows than shards.
    """
    configure(spark)
    source = spark.read.parquet(path)
    names = source.columns
    rows = source.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    narrow = number_rows(rows.select("_file", "_row", size.alias("_size")), ["_file"], [F.col("_size"), F.col("_row")], "_rank")

    band = F.floor(F.log2("_size") * 4)
    found = narrow.groupBy("_file", band.alias("band")).agg(F.count("*").alias("rows"), F.avg("_size").alias("mean")).collect()
    files = {name: i for i, name in enumerate(sorted({r["_file"] for r in found}))}
    classes: dict[int, list[tuple[int, float]]] = {i: [] for i in files.values()}
    for r in found:
        classes[files[r["_file"]]].append((r["rows"], r["mean"]))
    plan = plan_transfers(classes, shards)

    moves = spark.createDataFrame(
        [(name, t.first, t.first + t.rows, t.shard, t.slot) for name, i in files.items() for t in plan if t.old == i],
        "_f string, _from long, _to long, _shard int, _first_slot long",
    )
    placed = narrow.join(F.broadcast(moves), (F.col("_file") == F.col("_f")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    placed = placed.select("_file", "_row", "_shard", (F.col("_rank") - F.col("_from") + F.col("_first_slot")).alias("_slot"))
    dealt = rows.join(placed, ["_file", "_row"]).select(*names, "_shard", "_slot")

    moved = {shard for t in plan if t.old != t.shard for shard in (t.old, t.shard)}
    changed = [j for j in range(shards) if j in moved]
    dealt.filter(F.col("_shard").isin(changed)).write.partitionBy("_shard").parquet(target)
    written = spark.read.schema(dealt.schema).parquet(target).select(*dealt.columns)
    return written if len(changed) == shards else written.union(dealt.filter(~F.col("_shard").isin(changed)))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Where every document of ``data_dir`` lies once its files are dealt into equal shards."""
    target = f"{run_folder(configure(spark), 'shards')}/shards"
    rows = reshard(spark, table_path(data_dir, "documents"), shards, target)
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return rows.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
