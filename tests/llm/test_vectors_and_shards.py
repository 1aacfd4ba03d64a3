"""Vector links, components and resharding against brute force."""

import collections
import itertools
import random

import numpy as np
import pytest

from rowtide.llm import sharding, vector_links
from rowtide.llm.components import connected_components


def test_vector_links(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(700):
        label = None if i % 97 == 0 else int(i % 3)
        if i % 2:
            vector = (np.ones(16) + rng.normal(0, 0.1, 16)).astype(np.float32).tolist()
        else:
            vector = rng.normal(0, 1, 16).astype(np.float32).tolist()
        rows.append((i, vector, label, 5))
    odd = [None, [], [0.0] * 16, [None, 1.0], [float("nan")] * 16, [float("inf")] * 16, rows[1][1], rows[1][1], [2 * x for x in rows[1][1]], [1.0]]
    rows += [(700 + i, v, 1, 5) for i, v in enumerate(odd)]
    links = collections.Counter()
    group = {r[0]: r[0] for r in rows}
    good = [(i, np.array(v, float), k) for i, v, k, _ in rows if v and k is not None and None not in v and np.isfinite(v).all() and any(v)]
    pairs = [(i, j) for (i, a, k), (j, b, m) in itertools.combinations(good, 2) if k == m and len(a) == len(b) and a @ b >= 0.98 * np.sqrt((a @ a) * (b @ b))]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in range(30):
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    got = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, component_id long")).collect()
    assert len(pairs) > 1000
    assert sorted(map(tuple, got)) == sorted((i, links[i], group[i], group[i] == i) for i in group)
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, i) for i in range(1001, 1500)]
    loose = [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
    edges = chain + star + loose + [(5, 5), (None, 3), (7, None)]
    rng.shuffle(edges)
    group = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    for _ in range(400):
        before = dict(group)
        for a, b in edges:
            if a in group and b in group and a != b:
                group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    frame = spark.createDataFrame(edges, "a long, b long").repartition(7)
    assert sorted(map(tuple, connected_components(frame).collect())) == sorted(group.items())


@pytest.mark.parametrize("files,shards", [(1, 5), (4, 4), (7, 3), (3, 8)])
def test_reshard(spark, tmp_path, files, shards):
    rng = random.Random(files)
    rows = [(None if i == 9 else i % 60, None if i % 17 == 0 else "é" * rng.randrange(50), i) for i in range(100)]
    sizes = [rng.randrange(1, 9) for _ in range(files)]
    path = str(tmp_path / "data")
    at = 0
    for k, n in enumerate(sizes):
        to = 100 if k == files - 1 else min(100, at + n * 3)
        spark.createDataFrame(rows[at:to], "doc_id long, text string, _size long").coalesce(1).write.mode("append").parquet(path)
        at = to
    got = sharding.reshard(spark, path, shards, str(tmp_path / "new")).collect()
    assert sorted(r._size for r in got) == list(range(100))
    by = collections.defaultdict(list)
    for r in got:
        by[r._shard].append(r._slot)
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    counts = [len(by[j]) for j in range(shards)]
    assert max(counts) - min(counts) <= 1


def test_fewest_bytes_move():
    """Every way to give the spare row to one of two shards, against the plan."""
    classes = {0: [(3, 10.0), (4, 50.0)], 1: [(1, 5.0), (1, 90.0)], 2: [(2, 30.0)]}
    plan = sharding.plan_transfers(classes, 3)
    sizes = {old: [s for n, s in sorted(own, key=lambda c: c[1]) for _ in range(n)] for old, own in classes.items()}
    moved = sum(sum(sizes[t.old][t.first : t.first + t.rows]) for t in plan if t.old != t.shard)
    best = min(sum(sum(sizes[i][: max(0, len(sizes[i]) - cap[i])]) for i in range(3)) for cap in set(itertools.permutations((4, 4, 3))))
    assert moved == best
