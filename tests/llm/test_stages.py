"""Filtering stages on rows whose columns clash with every helper name and whose ids are missing or repeated. All texts are invented."""

import numpy as np

from rowtide.llm.boilerplate import without_repeated_lines
from rowtide.llm.decontamination import without_passages
from rowtide.llm.language import in_known_languages
from rowtide.llm.near_duplicates import linked_groups, without_near_duplicates
from rowtide.llm.tables import numbered

NAMES = ["row_number", "ROW_NUMBER_", "dropped", "hit", "site", "repeated", "_host", "_repeated", "_hit", "_unknown", "_row", "row", "id", "node", "weight", "component_id", "languages"]


def documents(spark, rows):
    shape = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{n}` int" for n in NAMES)
    return spark.createDataFrame([(i, text, "en", "web", *range(len(NAMES))) for i, text in rows], shape)


def kept(found):
    rows = found.collect()
    assert found.columns[4:] == NAMES and all(tuple(r)[4:] == tuple(range(len(NAMES))) for r in rows)
    return sorted((r.text or "", r.doc_id or 0) for r in rows)


def test_rows_are_judged_one_by_one_and_keep_their_columns(spark):
    item = "which of these seven rivers carries the most water to the sea every year"
    plain = "nothing in this text was ever part of any test of knowledge at all"
    rows = [(None, f"so {item} or so"), (None, plain), (5, f"again {item}"), (5, "short"), (6, None), (7, "")]
    items = spark.createDataFrame([("q", item)], "item_id string, text string")
    assert kept(without_passages(documents(spark, rows), items)) == [("", 6), ("", 7), (plain, 0), ("short", 5)]
    assert kept(in_known_languages(documents(spark, [*rows, (5, "12 34")]))) == sorted((t, i or 0) for i, t in rows if t)
    twice = [(None, plain), (3, plain), (3, plain + " now"), (4, item), (4, plain), (None, None), (None, "")]
    assert kept(without_near_duplicates(documents(spark, twice))) == sorted([("", 0), ("", 0), (plain, 3), (item, 4)])
    pages = [(i, f"menu\npage {'x' * i}") for i in range(5)]
    assert kept(without_repeated_lines(documents(spark, pages), host="source")) == sorted((f"page {'x' * i}", i) for i in range(5))


def test_a_dense_group_is_tied_through_few_comparisons():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 60, 100)
    copies = [np.unique(np.concatenate((common[5:], rng.integers(0, 1 << 60, 5)))) for _ in range(6000)]
    others = [np.unique(np.concatenate((common[50:], rng.integers(0, 1 << 60, 50)))) for _ in range(500)]
    sets = [s.astype(np.uint64) for s in copies + others]
    label = linked_groups(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))), 80)
    assert label.tolist() == [0] * 6000 + list(range(6000, 6500))


def test_groups_equal_a_comparison_of_all_pairs():
    rng = np.random.default_rng(4)
    for _ in range(60):
        bases = [rng.integers(0, 60, rng.integers(2, 20)) for _ in range(4)]
        sets = [set(bases[rng.integers(4)].tolist()) ^ set(rng.integers(0, 60, rng.integers(0, 4)).tolist()) or {1} for _ in range(rng.integers(1, 40))]
        label = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if len(a & b) >= 0.8 * len(a | b):
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
        grams = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
        assert linked_groups(grams, np.concatenate(([0], np.cumsum([len(s) for s in sets]))), 80).tolist() == label


def test_rows_in_files_are_numbered_by_their_place(spark, tmp_path):
    rows = documents(spark, [(None, "a b"), (1, "a b"), (1, "a b"), (2, None)] * 50).repartition(3)
    rows.write.parquet(f"{tmp_path}/docs with blank")
    there = spark.read.parquet(f"{tmp_path}/docs with blank")
    found, number = numbered(there, in_files=True)
    assert found.columns == [*rows.columns, number] and found.select(number).distinct().count() == found.count() == 200
    assert kept(without_near_duplicates(there, in_files=True)) == [("", 2)] * 50 + [("a b", 1)]
