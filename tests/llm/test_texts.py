"""Text operators against plain restatements of what they promise."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import boilerplate, chat, decontamination, language, licenses, near_duplicates, packing, personal_data
from rowtide.llm.bpe import ByteBpe
from rowtide.llm.words import ALPHANUMERIC, NON_SPACE, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, component_id long"
VOCABULARY = [f"{a}{b}" for a in ("ta", "ré", "on", "the", "Mi", "zu") for b in ("n", "s", "lo", "ß", "9", "")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def written(rng, n):
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", " ", " ", "  ", "\n", ", ", ".\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    texts = [written(rng, rng.choice([1, 3, 4, 5, 9, 40, 120])) for _ in range(60)]
    base = [f"w{rng.randrange(10**6)}" for _ in range(80)]
    for _ in range(40):  # near copies around the threshold
        own = list(base)
        for _ in range(rng.randrange(3)):
            own[rng.randrange(len(own))] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    texts += [texts[-1], texts[-1].upper(), None, None, "", " ", "%%% ...", "a", " é b", "long " * 30_000]
    return [(i, t, "en", 7) for i, t in enumerate(texts)] + [(None, texts[61], None, 7), (3, texts[3], "en", 7), (None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_words_equal_their_pattern(rows):
    texts = [r[1] for r in rows]
    for kind, pattern in ((ALPHANUMERIC, WORD), (NON_SPACE, re.compile("[^\x20\x09-\x0d]+"))):
        words = words_of(pa.array(texts), kind)
        raw = "".join(t or "" for t in texts).encode()
        found = [raw[s:e].decode() for s, e in zip(words.starts, words.ends)]
        assert [lower(w) for w in found] == [w for t in texts for w in pattern.findall(lower(t))]
        seen = {}
        for word, value in zip(found, words.hashes().tolist()):
            assert seen.setdefault(lower(word), value) == value
        assert len(set(seen.values())) == len(seen)


def test_benchmark_words(spark, docs, rows):
    rng = random.Random(8)
    long = lower(rows[30][1]) + written(rng, 5)
    items = [("b", long), ("a", "ta; N"), ("10", " ".join(f"w{i}" for i in range(30))), ("x", None), ("y", "..."), (None, rows[62][1])]
    frame = spark.createDataFrame(items, "item_id string, text string")
    index = decontamination.build_index(docs)

    def expected(text):
        own, hit, found = WORD.findall(lower(text)), set(), set()
        for item, passage in items:
            words = WORD.findall(lower(passage))
            width = min(10, len(words))
            windows = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
            for i in range(len(own) - width + 1):
                if tuple(own[i : i + width]) in windows:
                    hit |= set(range(i, i + width))
                    found.add(item)
        return len(own), len(hit), sorted(x for x in found if x is not None)

    want = collections.Counter((r[0], *map(str, expected(r[1]))) for r in rows)
    for block in (1, 4_000_000):
        got = decontamination.find_passages(index, frame, block_words=block)
        places = got.selectExpr("doc_id", "n_words", "size(array_distinct(flatten(transform(passages, p -> sequence(p.first_word, p.first_word + p.n_words - 1))))) n", "array_sort(array_distinct(filter(passages.item_id, x -> x is not null))) ids")
        assert collections.Counter((r.doc_id, str(r.n_words), str(r.n), str(r.ids)) for r in places.collect()) == want
    assert "b" in [i for r in decontamination.contaminated_words(index, frame).collect() for i in r.item_ids]


def test_passages_with_changed_words_are_near(spark):
    words = [f"w{i}" for i in range(10)]
    changed = words[:4] + ["new", "extra"] + words[5:]
    docs = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(reversed(words)))], "doc_id long, text string")
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: r.passages for r in decontamination.find_passages(decontamination.build_index(docs), items, slack=2).collect()}
    assert [(p.item_id, p.exact) for p in found[1]] == [("9", False)]
    assert found[2] == []


def test_changed_passages_are_reported_and_dropped(spark):
    texts = ["so one two three four other six it is", "two three four five six", "one two three", "one two three four five six", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(9, "one two three four five six")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r.item_ids, r.n_near, r.near_ids) for r in decontamination.contaminated_words(decontamination.build_index(docs), items).collect()}
    assert got == {0: (0, [], 6, ["9"]), 1: (0, [], 5, ["9"]), 2: (0, [], 0, []), 3: (6, ["9"], 0, []), 4: (0, [], 0, [])}
    assert {r.doc_id for r in decontamination.without_passages(docs, items).collect()} == {2, 4}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups(docs, rows, percent):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    own = [(r[0], shingles(r[1])) for r in rows if r[0] is not None]
    group = {i: i for i, _ in own}
    changed = True
    while changed:
        changed = False
        for i, a in own:
            for j, b in own:
                if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    want = [(r[0], len(shingles(r[1])), group.get(r[0]), r[0] is None or group[r[0]] == r[0]) for r in rows]
    got = near_duplicates.near_duplicates(docs, percent).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert len({x for x in group.values()}) < len(group) - 20
    if percent == 80:
        assert near_duplicates.without_near_duplicates(docs).columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(5, a), (5, a), (2, a + " more"), (None, a), (None, b), (None, b), (7, c), (7, c), (8, None), (8, "")]
    got = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter([(2, a + " more"), (None, b), (7, c), (8, None), (8, "")])


def test_large_regions_keep_their_links(spark, monkeypatch):
    """A dense group that is descended and cut into blocks still becomes one component."""
    monkeypatch.setattr(near_duplicates, "REGION", 8)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(300):
        own = list(base)
        own[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(own)))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_personal_data_patterns():
    """Random made-up strings, against the patterns written out in full."""
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-2222", "10.0.0.1", "256.1.1.1", "000000001.2.3.4", "a.b@c.de", "@", ".", "x", "é", " ", "-", "+", "7", "12", "(", ")", "_", "٣"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 9)))
        want = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if fits(k, m.group())]
        assert personal_data.pattern_spans(text) == want, text


def test_personal_data_field_learns_spans(spark):
    """Made-up contact lines; one number has a shape that no pattern accepts."""
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"call +1 ({digits(3)}) {digits(3)}-{digits(4)} or mail ann{digits(2)}@mail.example.com, item {digits(3)} of {digits(2)}" for _ in range(60)]
    field = personal_data.train(texts)
    text = "call +1 (212) 555-0100 now, mail bob17@mail.example.com about item 123"
    found = {s for stretch in personal_data.stretches(text) for s in field.best(text, stretch)}
    assert found == {("phone", 5, 22), ("email", 33, 55)}
    rows = [(1, text), (2, None), (3, ""), (3, ""), (None, "no data")]
    got = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), field).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 0, 0, 2]


def test_tokens_equal_the_tokenizer(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    alphabet = [" ", "  ", "a", "B", "é", "'s", "'", "\n", "\t", " ", "　", "9", "!", "中", "\u0085", " ", "<|endoftext|>", "😀", "the", "×", "́"]
    texts = [r[1] for r in rows] + ["".join(rng.choices(alphabet, k=rng.randint(0, 25))) for _ in range(3000)]
    ids, first = ByteBpe.load(packing.rank_file()).encode(pa.array(texts), 2)
    for i, want in enumerate(tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert ids[first[i] : first[i + 1]].tolist() == want.ids + [2]


def test_long_blanks_are_tokenised():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" " * 1_000_000 + "x", "a" + "\n" * 300_000, "1 b" + "\t " * 20_000 + "\n1", "a" + "\u3000" * 12_000 + "\x1c x" + " " * 10_001 + ".", "a b"]
    ids, first = ByteBpe.load(packing.rank_file()).encode(pa.array(texts), 2)
    for i, text in enumerate(texts):
        assert ids[first[i] : first[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_languages_of_words_that_pass_a_piece(monkeypatch):
    data = np.frombuffer(("ab  cde f " + "x" * 40 + " yz").encode(), np.uint8)
    scores = np.random.default_rng(1).integers(-9, 0, (language.SLOTS, 3)).astype(np.float32)
    words = language.Words(data, np.array([0, len(data)]), language.LETTERS)
    ends = np.minimum(words.ends + 1, len(data))
    whole = scores[language._grams(data)]
    want = np.array([whole[a:b].sum(0) for a, b in zip(words.starts, ends, strict=True)])
    for piece in (1, 7, 1 << 20):
        monkeypatch.setattr(language, "PIECE", piece)
        assert (language._word_scores(data, words.starts, ends, scores) == want).all()


@pytest.mark.parametrize("rule,weights,pieces,attention", [("norm", (1, 0, 0), None, None), ("dot", (1, 1, 1), 6, 64**2 / 2)])
def test_packed_sequences(docs, rows, rule, weights, pieces, attention):
    limit = 64 if attention is None else 45
    got = packing.pack_documents(docs, packing.rank_file(), limit, pieces, attention, weights=weights, rule=rule).collect()
    bins = collections.defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for own in bins.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= limit and len(own) <= (pieces or limit) and sum(n * n for _, n in own) <= (attention or limit**2)
    ids, first = ByteBpe.load(packing.rank_file()).encode(pa.array([r[1] for r in rows]), 2)
    want = collections.Counter((r[0], ids[first[i] : first[i + 1]].astype("<u4").tobytes()) for i, r in enumerate(rows))
    whole = collections.defaultdict(list)
    for r in got:
        if r.doc_id is not None and r.doc_id != 3:
            whole[r.doc_id].append((r.start, r.ids))
    for doc_id, own in whole.items():
        assert want[doc_id, b"".join(bytes(x) for _, x in sorted(own))] == 1
    if attention is None:  # as many as when each piece is put into the fullest sequence with room, one by one
        free: list[int] = []
        for length in sorted((r.length for r in got), reverse=True):
            room = [f for f in free if f >= length]
            if room:
                free.remove(min(room))
            free.append((min(room) if room else limit) - length)
        assert len(bins) == len(free)


def test_license_phrases_and_blocks(spark):
    notice = dict(licenses.TEMPLATES)["bsd"].split()
    texts = ["The MIT-License. mit license", "apache " * 3 + "license", "general public", None, "", " ".join(notice[:6] + ["also"] + notice[6:-1]), "mit", "license " * 50, " ".join(reversed(notice[:10]))]
    docs = spark.createDataFrame(list(enumerate([*texts, "a mit"])), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [(p.label, p.word) for p in got[0].phrases] == [("mit", 1), ("mit", 3)]
    assert [(p.label, p.word) for p in got[1].phrases] == [("apache", 2)]
    assert [got[i].phrases for i in (2, 3, 4, 6, 7, 9)] == [[]] * 6
    assert [(b.label, b.word) for b in got[5].blocks] == [("bsd", 0)] and got[5].blocks[0].score >= 0.9
    assert [got[i].blocks for i in (1, 3, 7, 8)] == [[]] * 4


def test_blocks_equal_brute_force(spark):
    rng = random.Random(9)
    templates = {"t": "one two three four five six seven eight".split(), "u": "one two three four nine ten".split()}
    words = [*templates["t"], "nine", "ten", "x", "y", "z"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def blocks(own, sought):
        free, out = list(own), []
        while True:
            spans = []
            for label in sought:
                kinds = set(templates[label])
                for i in range(len(free)):
                    for j in range(i, min(len(free), i + len(kinds) + len(kinds) // 4)):
                        n = len(set(free[i : j + 1]) & kinds)
                        if None not in free[i : j + 1] and n >= 0.75 * len(kinds):
                            spans.append((-n / len(kinds), j - i, i, label))
            if not spans:
                return sorted(out)
            best = min(spans)[:3]
            out += [(i, label, -share) for share, more, i, label in spans if (share, more, i) == best]
            free[best[2] : best[2] + best[1] + 1] = [None] * (best[1] + 1)

    for sought in (["t"], ["t", "u"]):
        got = {r.doc_id: r.blocks for r in licenses.scan_licenses(docs, {}, [(k, " ".join(templates[k])) for k in sought], 0.75).collect()}
        for i, text in enumerate(texts):
            own = text.split()
            assert [(b.word, b.label, b.score) for b in got[i]] == blocks(own, sought)
            best = max((len(set(own[k : k + 10]) & set(templates["t"])) for k in range(len(own))), default=0)
            if sought == ["t"]:
                assert max((b.score for b in got[i]), default=0) == (best / 8 if best >= 6 else 0)
        assert max(map(len, got.values())) > 2


def test_similar_notices_are_told_apart(spark):
    nc, sa = "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0"
    texts = [nc, sa, f"{nc}. {sa}. {nc}", "Licensed under CC BY 4.0"]
    got = {r.doc_id: [(b.label, b.word) for b in r.blocks] for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: [("cc-by-nc", 0)], 1: [("cc-by-sa", 0)], 2: [("cc-by-nc", 0), ("cc-by-sa", 7), ("cc-by-nc", 14)], 3: [("cc-by-nc", 0), ("cc-by-sa", 0)]}


def test_held_out_languages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    model = language.learn_languages(docs.filter("doc_id % 4 != 2"))
    held = docs.filter("doc_id % 4 = 2")
    found = language.identify_languages(held, model).select("doc_id", *language.main_language()).join(held.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_mixed_and_missing_languages(spark):
    en, fr = "the other thing with that weather ", "une belle maison ou quelque chose "
    model = language.learn_languages(spark.createDataFrame([(en * 20, "en"), (fr * 20, "fr"), (None, "de"), ("x", None)], "text string, lang string"))
    docs = spark.createDataFrame([(1, en * 9 + fr * 3), (2, fr * 3), (3, None), (4, "12 %%"), (5, "…"), (None, en)], "doc_id long, text string")
    found = {r.doc_id: {x.lang: round(x.share, 1) for x in r.languages} for r in language.identify_languages(docs, model).collect()}
    assert set(found[1]) == {"en", "fr"} and found[1]["en"] > found[1]["fr"] and set(found[2]) == {"fr"}
    assert found[3] == found[4] == found[5] == {} and set(found[None]) == {"en"}
    untrained = language.identify_languages(docs, language.learn_languages(docs.selectExpr("text", "string(null) lang")))
    assert all(r.languages == [] for r in untrained.collect())


def test_repeated_lines_by_host(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        host = rng.choice(["a", "a", "a", "b", "c", None])
        lines = [f"line {rng.randrange(60)} " for _ in range(rng.randint(0, 5))] + ([" menu"] if rng.random() < 0.5 else []) + ["", "menu"][: rng.randrange(3)]
        rows.append((i % 390, host, "\n".join(lines) if i % 50 else None, i))
    docs = spark.createDataFrame(rows, "page_id long, host string, text string, _pages long")
    pages = collections.Counter(r[1] for r in rows)
    on = collections.Counter((r[1], line) for r in rows for line in {x.strip() for x in (r[2] or "").split("\n")} - {""})
    drop = {k for k, n in on.items() if k[0] and n >= 3 and n > 0.1 * pages[k[0]]}
    want = [(r[0], r[1], None if r[2] is None else "\n".join(x for x in r[2].split("\n") if (r[1], x.strip()) not in drop), r[3]) for r in rows]
    got = boilerplate.without_repeated_lines(docs).collect()
    assert len(drop) >= 3 and sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_small_hosts_lose_their_footers(spark):
    rows = [(host, f"{host} {i}\nfooter" + "\nsome" * (i < 3)) for host, n in (("a", 3), ("b", 9), ("c", 26), ("d", 40)) for i in range(n)]
    got = boilerplate.without_repeated_lines(spark.createDataFrame(rows, "host string, text string")).collect()
    want = [(host, text.replace("\nfooter", "").replace("\nsome", "\nsome" if host == "d" else "")) for host, text in rows]
    assert sorted(map(tuple, got)) == sorted(want)


def test_chats_read_back(spark):
    """Made-up turns whose texts and roles hold control marks and line breaks."""
    rng = random.Random(1)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "\n", "<", "|", "\\", "<\\|", "é", "😀", "ok ", "<|nl|>", "\\|"]
    text = lambda: rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 9)))])
    turns = [(i // 5, i % 5, rng.choice(["user", "assistant", "assistant", None, "a\nb<|"]), text(), "x") for i in range(400)]
    turns += [turns[7], (None, 0, "user", "alone", "x"), (None, None, "assistant", "alone", "x")]
    frame = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id long, turn long, role string, text string, turns string")
    want = collections.defaultdict(list)
    for c, turn, role, said, _ in turns[:401]:
        want[c].append((turn, role or "", said or ""))
    got = [r for r in chat.chat_digests(frame).collect() if r.conv_id is not None]
    assert len(got) == len(want)
    for r in got:
        own = [t[1:] for t in sorted(want[r.conv_id])]
        learned = "".join(said for role, said in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert sorted(r.n_turns for r in chat.chat_digests(frame.filter("conv_id is null")).collect()) == [1, 1]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.contaminated_words(decontamination.build_index(none), items).count() == 0
    assert {r.n_hit for r in decontamination.contaminated_words(decontamination.build_index(docs), items.limit(0)).collect()} == {0}
    assert personal_data.find_personal_data(none).count() == 0
    assert packing.pack_documents(none, packing.rank_file()).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert language.identify_languages(none, language.learn_languages(none)).count() == 0
    assert boilerplate.without_repeated_lines(none, host="lang").count() == 0
    assert chat.format_chats(none.selectExpr("doc_id conv_id", "doc_id turn", "lang role", "text")).count() == 0
