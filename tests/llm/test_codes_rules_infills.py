"""Vector codes, address rules and fill-in-the-middle texts against plain computations."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm import fill_in_middle as infill
from rowtide.llm import url_rules, vector_codes


def plain_codes(rows, parts, entries, rounds):
    """All distances, no search: ids, codes, errors and the final codebooks."""
    kept = sorted((i, [int(np.floor(256 * x)) for x in v]) for i, v, *_ in rows if v is not None and None not in v and np.isfinite(v).all())
    cut = {i: np.array(v, object).reshape(parts, -1) for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((x - e) ** 2), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        found = [[nearest(p, v[p])[1] for v in cut.values()] for p in range(parts)]
        for p in range(parts):
            groups = {k: [v[p] for v, c in zip(cut.values(), found[p], strict=True) if c == k] for k in set(found[p])}
            books[p] = [sum(groups[k]) // len(groups[k]) if k in groups else e for k, e in enumerate(books[p])]
    out = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in found), sum(far for far, _ in found)) for i, found in out.items()}, books


def test_codes_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.3, (9, 12))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.02 * (i % 4), 12)).astype(np.float32).tolist(), i % 3, "x") for i in range(400)]
    rows += [(400, None, 1, "x"), (401, [None] * 12, 1, "x"), (402, [float("nan")] * 12, 1, "x"), (403, [float("-inf")] * 12, None, "x"), (404, [0.0] * 12, None, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, whole string").repartition(3)
    codes, books = vector_codes.compress(frame, parts=4, entries=20)
    want, want_books = plain_codes(rows, 4, 20, 2)
    got = codes.collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    assert books.tolist() == [[list(e) for e in book] for book in want_books]
    restored = vector_codes.decode(codes, books).filter("vec_id = 7").first()
    assert restored.embedding == [x / 256 for part, k in enumerate(restored.code) for x in books[part][k]]


def test_ties_go_to_the_lowest_entry():
    entries = np.array([[4], [0], [2], [2], [-2], [2]])
    points = np.arange(-6, 9)[:, None]
    best, error = vector_codes.NeighbourLists(entries).nearest(points)
    assert list(zip(error.tolist(), best.tolist(), strict=True)) == [min(((p - e) ** 2, k) for k, (e,) in enumerate(entries.tolist())) for (p,) in points.tolist()]


def test_codes_of_odd_tables(spark):
    shape = "vec_id long, embedding array<double>, label string"
    codes, books = vector_codes.compress(spark.createDataFrame([], shape))
    assert codes.count() == 0 and books.size == 0
    rows = [(1, [0.5, 1.0, 2.0], None), (1, [0.5, 1.0, 2.0], None), (None, [0.5], "a"), (3, [1e300, 0.0, 0.0], "a"), (4, [], "a")]
    codes, _ = vector_codes.compress(spark.createDataFrame(rows, shape), parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in codes.collect()) == [(0, 0), (1, 0), (1, 0), (3, 0), (4, 0)]


RULES = {"||com/": "allow", "||example.com/en/": "block", "||www.example.com/en/": "allow", "||org/a*z": "block", "^casino^": "block", "^free^bets^": "block", "track": "block", "^pixel*gif": "block"}


def plain_verdict(url, rules):
    """Every rule tried on every address."""
    head, mark, rest = (url or "").partition("://")
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest if mark else "").groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in rules if re.search(url_rules.expression(r), host + path)]
    best = min(fitting, key=lambda r: (r[:2] != "||", -len(r), r), default=None)
    return host, path, best, rules.get(best, "allow")


def test_addresses_are_judged_as_by_trying_every_rule(spark):
    urls = [
        None, "", "example.com/en/", "http://", "https://Example.com/en/1?x=://b.org/", "https://www.example.com/en/1", "https://m.www.example.com/en/", "http://notexample.com/en/",
        "http://example.com", "http://example.com/EN/", "http://a.org/abc/xyz", "http://a.org/ab", "ftp://CASINO-win.net/", "http://casinos.net/", "http://x.net/Free--bets", "http://x.net/freebets",
        "http://backtracker.net/", "http://x.net/pixel/1.gif", "http://x.net/pixels/1.gif", "http://İ.net/é casino", "http://x.net/a\nb#casino", "http://x.net/" + "-" * 300_000 + "casinos",
    ]
    rows = [(i, u, "mine") for i, u in enumerate(urls + urls)]
    judged = url_rules.judge_addresses(spark.createDataFrame(rows, "page_id long, url string, rule string"), RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged] == [plain_verdict(u, RULES) for _, u, _ in rows]
    assert {r.rule for r in judged} == {None, *RULES}
    assert url_rules.judge_addresses(spark.createDataFrame([], "url string"), RULES).count() == 0


def test_rules_are_filed_under_their_rarest_word(spark):
    assert url_rules.literal_words("||www.example.com/en/") == {"www", "example", "com", "en"}
    assert url_rules.literal_words("||example.com/en") == {"example", "com"}
    assert url_rules.literal_words("^free^bets^") == {"free", "bets"} and url_rules.literal_words("track*er^") == set()
    table = spark.createDataFrame([("a.com/en/en",), ("b.com/EN",), ("b.com/x",)], "address string")
    counts = url_rules.word_counts(table, ["com", "en", "b", "y"])
    assert counts == {"com": 3, "en": 2, "b": 2}
    assert url_rules.index_by_rarest_word({"||com/en/": "block", "track": "block"}, counts) == {"en": ["||com/en/"], "": ["track"]}


def plain_infill(doc_id, text):
    text = text or ""
    units = re.findall(infill.UNIT, text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or c % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if d % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infills_are_cut_between_units_and_can_be_undone(spark):
    texts = [None, "", " ", "one", " \t two  words\x0b ", "a<P>b", "<M><", "é\u2028x 😀 y\u00a0z", "<S <P >", "a b c d e f g h <", "S> x y z <P", "\n\n" * 50 + "x"]
    rows = [(i, texts[i % len(texts)], 1) for i in range(300)] + [(None, "no id at all", 1), (5, "again five", 1), (5, "again five", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    made = infill.fill_in_middle(docs).withColumn("back", infill.original_text(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r)[:-1] for r in made), key=key) == sorted((plain_infill(i, t) for i, t, _ in rows), key=key)
    assert sorted((r.doc_id or -1, r.back) for r in made) == sorted((i or -1, t or "") for i, t, _ in rows)
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", [" " * 3_000_000, "x" * 3_000_000, "ab " * 1_000_000])
def test_long_texts_are_matched_whole(spark, text):
    (row,) = infill.fill_in_middle(spark.createDataFrame([(1, text)], "doc_id long, text string"), percent=100).collect()
    assert row.n == max(1, text.count("b")) + text.startswith("ab") and len(row.output) == len(text) + 9
