"""Connected components against a plain union-find over invented edges."""

import random

from rowtide.llm.components import connected_components


def plain(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(1000, 1400)]
    hub = [(7, i) for i in range(5000, 6000)]
    loose = [(rng.randrange(2000, 4000), rng.randrange(2000, 4000)) for _ in range(900)]
    edges = [(a, b) for a, b in path + hub + loose if a != b]
    rng.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges + [(9, 9), (None, 3)], "a long, b long").repartition(6))
    rows = found.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == plain(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
