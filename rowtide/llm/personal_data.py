"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

Patterns find well-formed e-mail and IP addresses, card and phone numbers. The
random field looks at the stretches around digits and ``@``: it scores whole
candidate spans by their shape, length and check digits and by the word before
them, and a dynamic program picks the boundaries and kinds that are likeliest
together. It learns from the patterns' own finds in a bounded sample, and adds
spans that look and stand like them although no pattern fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = "doc_id long, spans array<struct<kind:string,start:long,end:long,rule:boolean>>"
#: Tokens that one entity has at most.
LONGEST = 16
#: Texts that are looked through for training examples, about, and stretches used, at most.
SAMPLE_TEXTS, SAMPLE_STRETCHES = 5000, 600
TURNS, RATE = 8, 0.2
#: Log-odds by which a span has to beat the same tokens without an entity.
MARGIN = 6.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|.", re.S)
_WORD = re.compile(r"\S+")
_SIGNAL = re.compile(r"[0-9@]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Works outward from each ``@``, so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed entities by kind, then place. A match that fails its check is dropped whole."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found = [("email", *m) for m in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := digits(m)) <= 19 and passes_luhn(d)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def stretches(text: str) -> list[tuple[str, int, int]]:
    """Runs of words with digits or ``@``, one blank apart, and the word before each."""
    found: list[tuple[str, int, int]] = []
    before = ""
    for word in _WORD.finditer(text):
        if not _SIGNAL.search(word.group()):
            before = word.group()
        elif found and found[-1][2] == word.start() - 1 and before == "":
            found[-1] = (*found[-1][:2], word.end())
        else:
            found.append((before.lower()[-12:], word.start(), word.end()))
            before = ""
    return found


def features(text: str, start: int, end: int, before: str) -> list[str]:
    """What a whole span looks like."""
    span = text[start:end]
    digits = re.sub("[^0-9]", "", span)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", span))
    left, right = text[start - 1 : start], text[end : end + 1]
    edges = f"{'w' if left.isalnum() else left.strip() and 'p'}{'w' if right.isalnum() else right.strip() and 'p'}"
    out = ["any", f"shape:{shape[:24]}", f"digits:{min(len(digits), 20)}", f"edges:{edges}", f"first:{shape[:1]}", f"last:{shape[-1:]}", f"before:{before}"]
    if "@" in span:
        out.append(f"at:{span.count('@')}:{'.' in span.rpartition('@')[2]}")
    if 13 <= len(digits) <= 19:
        out.append(f"luhn:{passes_luhn(digits)}")
    if shape == "9.9.9.9":
        out.append(f"bytes:{all(len(p) < 4 and int(p) < 256 for p in span.split('.'))}")
    return out


class SpanField:
    """Weights of span features for each kind. Tokens outside entities score 0."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}

    def scores(self, text: str, stretch: tuple[str, int, int]) -> tuple[list[int], dict[tuple[int, int], tuple[list[str], np.ndarray]]]:
        """Token borders, and the features and score by kind of every span between them."""
        before, lo, hi = stretch
        tokens = [m.span() for m in _TOKEN.finditer(text, lo, hi)]
        borders = [lo, *(end for _, end in tokens)]
        out = {}
        for j in range(1, len(borders)):
            for i in range(max(0, j - LONGEST), j):
                if text[borders[i]].isspace() or text[borders[j] - 1].isspace():
                    continue
                own = features(text, borders[i], borders[j], before if i == 0 else "-")
                out[i, j] = own, sum((self.weights[f] for f in own if f in self.weights), np.zeros(len(KINDS)))
        return borders, out

    def best(self, text: str, stretch: tuple[str, int, int]) -> list[Span]:
        """The jointly likeliest entities of a stretch."""
        borders, spans = self.scores(text, stretch)
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j), (_, score) in spans.items():
            kind = int(score.argmax())
            if score[kind] > MARGIN:
                ending.setdefault(j, []).append((i, float(score[kind]) - MARGIN, kind))
        total, back = [0.0] * len(borders), [None] * len(borders)
        for j in range(1, len(borders)):
            total[j] = total[j - 1]
            for i, score, kind in ending.get(j, ()):
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, kind)
        out, j = [], len(borders) - 1
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                i, kind = back[j]
                out.append((KINDS[kind], borders[i], borders[j]))
                j = i
        return out[::-1]

    def learn(self, text: str, stretch: tuple[str, int, int], truth: set[Span]) -> None:
        """One step up the log-likelihood of the true segmentation."""
        borders, spans = self.scores(text, stretch)
        n = len(borders)
        forward, backward = np.full(n, -np.inf), np.full(n, -np.inf)
        forward[0] = backward[-1] = 0.0
        sums = {key: np.logaddexp.reduce(score) for key, (_, score) in spans.items()}
        for j in range(1, n):
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + sums[i, j] for i in range(max(0, j - LONGEST), j) if (i, j) in sums)])
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + sums[i, j] for j in range(i + 1, min(n, i + LONGEST + 1)) if (i, j) in sums)])
        for (i, j), (own, score) in spans.items():
            expected = np.exp(np.minimum(0.0, forward[i] + score + backward[j] - forward[-1]))
            step = RATE * (np.array([(kind, borders[i], borders[j]) in truth for kind in KINDS]) - expected)
            if abs(step).max() > 1e-4:
                for f in own:
                    self.weights[f] = self.weights.get(f, 0.0) + step


def train(texts: list[str], most: int = SAMPLE_STRETCHES) -> SpanField:
    """Fits the random field to the patterns' finds, on up to ``most`` stretches."""
    field = SpanField()
    examples = []
    for text in texts:
        truth = set(pattern_spans(text))
        examples += [(text, s, truth) for s in stretches(text) if s[2] - s[1] <= 80]
    for _ in range(TURNS):
        for text, stretch, truth in examples[:most]:
            field.learn(text, stretch, truth)
    return field


def _find(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("rule", pa.bool_())]))
    for batch in batches:
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        signal = pc.fill_null(pc.match_substring_regex(batch.column("text"), "[0-9@]"), False)
        for row in np.flatnonzero(signal.to_numpy(zero_copy_only=False)):
            text = batch.column("text")[int(row)].as_py()
            ruled = pattern_spans(text)
            taken = sorted((lo, hi) for _, lo, hi in ruled)
            more = []
            for stretch in stretches(text):
                if any(lo < stretch[2] and stretch[1] < hi for lo, hi in taken) and _covered(stretch, taken, text):
                    continue
                more += [s for s in model.value.best(text, stretch) if not any(lo < s[2] and s[1] < hi for lo, hi in taken)]
            spans = [(*s, True) for s in ruled] + [(*s, False) for s in more]
            found[row] = [dict(zip(("kind", "start", "end", "rule"), s, strict=True)) for s in sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:]))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "spans"])


def _covered(stretch: tuple[str, int, int], taken: list[tuple[int, int]], text: str) -> bool:
    """Whether patterns already explain every digit and ``@`` of a stretch."""
    return all(any(lo <= m.start() < hi for lo, hi in taken) for m in _SIGNAL.finditer(text, stretch[1], stretch[2]))


def find_personal_data(docs: DataFrame, field: SpanField | None = None) -> DataFrame:
    """Spans of personal data in every text (``doc_id``, ``text``).

    ``spans`` lists kind, start and end (code points, end exclusive) and whether
    a pattern found it (``rule``), by kind and place. The random field is trained
    on a sample of the texts unless one is given; it never changes or overlaps a
    pattern's find. Null and empty texts have no spans; repeated rows and rows
    without an id are answered like all others.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    if field is None:
        share = SAMPLE_TEXTS / max(rows.count(), 1)
        drawn = rows.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)).alias("draw")).filter(F.col("draw") < share * 1_000_000)
        sample = drawn.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= 20_000)).collect()
        field = train([r["text"] for r in sorted(sample, key=lambda r: (r["draw"], r["text"]))])
    return rows.mapInArrow(partial(_find, model=docs.sparkSession.sparkContext.broadcast(field)), SPANS)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of ``data_dir``: counts by kind and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.filter("spans", lambda s: s.rule)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
