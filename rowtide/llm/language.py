"""Languages of documents as a mixture, from n-gram likelihoods.

Each word is taken to be written in one language. Byte n-grams learned from
labelled texts give a word's likelihood in every language; expectation
maximisation then estimates which share of a document's words each language has.
Among the likeliest one, two, three ... languages, the set with the best
likelihood after a penalty per language is the document's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.memory import tidy
from rowtide.llm.words import LOWER, Words, text_bytes, text_slices
from rowtide.sources.tables import read_table

UNKNOWN = "und"
SLOTS = 1 << 16
#: Labelled texts that a language is learned from, about.
TEXTS = 2000
#: Log-likelihood that one more language has to gain, times the logarithm of the number of words.
PENALTY = 3.0
TURNS = 12
PIECE = 1 << 20

_ALL = np.arange(256)
#: Letters, and all bytes of characters outside ASCII.
LETTERS = (_ALL >= 128) | ((LOWER >= 97) & (LOWER <= 122))
_ASCII_LETTERS = LETTERS & (_ALL < 128)
_PLAIN = np.where(LETTERS, LOWER, 32).astype(np.uint32)


def _grams(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes that end at each byte; whatever isn't a letter reads as a blank."""
    plain = _PLAIN[data]
    before = np.concatenate((np.array([32], np.uint32), plain[:-1]))
    two = np.concatenate((np.array([32], np.uint32), before[:-1]))
    return ((plain | before << 8 | two << 16) * np.uint32(2654435761)) >> np.uint32(16)


@tidy
def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in sorted(set(langs)):
            data, _ = text_bytes(batch.column("text").filter(pa.array(langs == lang)))
            counts = np.bincount(_grams(data), minlength=SLOTS)
            slots = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], names=["lang", "slot", "times"])


class LanguageModel:
    def __init__(self, langs: list[str], scores: np.ndarray):
        self.langs, self.scores = langs, scores  # scores: a row of log-likelihoods for each slot


def learn_languages(labelled: DataFrame, texts: int = TEXTS) -> LanguageModel:
    """Learns n-gram likelihoods from ``text`` and ``lang``; nulls are left out.

    About ``texts`` rows of every language are used, picked by a hash of the
    text, or all where there are fewer. This bounds training only.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts / n))])[F.col("lang")]
    picked = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = picked.mapInArrow(_count, "lang string, slot long, times long").groupBy("lang", "slot").agg(F.sum("times").alias("times")).toArrow()
    langs = sorted(sizes)
    table = np.full((SLOTS, len(langs)), 0.1)
    which = np.searchsorted(langs, counts.column("lang").to_pylist())
    np.add.at(table, (counts.column("slot").to_numpy(), which), counts.column("times").to_numpy())
    return LanguageModel(langs, np.log(table / table.sum(0)).astype(np.float32))


def mixture(likelihood: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Language shares of texts by expectation maximisation.

    ``likelihood`` has a row for each word; text i's words start at ``first[i]``
    and every text has some.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    shares = np.full((len(first), likelihood.shape[1]), 1 / likelihood.shape[1], np.float32)
    for _ in range(TURNS):
        owed = likelihood * np.repeat(shares, sizes, axis=0)
        owed /= owed.sum(1, keepdims=True)
        shares = np.add.reduceat(owed, first) / sizes[:, None].astype(np.float32)
    return shares


def _word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word, with the blank after it, in every language.

    Bytes are scored in pieces of ``PIECE``, since a score takes many times their room.
    """
    out = np.zeros((len(starts), scores.shape[1]), np.float32)
    for lo in range(0, len(data), PIECE):
        hi, skip = min(lo + PIECE, len(data)), min(lo, 2)
        a, b = np.searchsorted(ends, lo, side="right"), np.searchsorted(starts, hi)
        if a < b:
            own = np.concatenate((scores[_grams(data[lo - skip : hi])[skip:]], np.zeros((1, scores.shape[1]), np.float32)))
            bounds = np.stack([np.maximum(starts[a:b], lo), np.minimum(ends[a:b], hi)], 1).ravel() - lo
            out[a:b] += np.add.reduceat(own, bounds)[::2]
    return out


@tidy
def _identify(batches: Iterable[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    langs, scores = model.value.langs, model.value.scores
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    for batch in batches:
        for part in text_slices(batch, "text", 1 << 20):
            data, offsets = text_bytes(part.column("text"))
            found: list[list[dict]] = [[] for _ in range(part.num_rows)]
            words = Words(data, offsets, LETTERS)
            letters = np.diff(np.concatenate(([0], np.cumsum(_ASCII_LETTERS[data])))[offsets]) > 0
            for i in np.flatnonzero(~letters & (words.counts > 0)):
                letters[i] = any(c.isalpha() for c in part.column("text")[int(i)].as_py())
            texts = np.flatnonzero(letters & (words.counts > 0))
            if len(texts) and langs:
                mine = np.repeat(letters, words.counts)
                sizes = words.counts[texts]
                sums = _word_scores(data, words.starts[mine], np.minimum(words.ends[mine] + 1, len(data)), scores)
                top = sums.max(1, keepdims=True)
                likelihood = np.exp(np.maximum(sums - top, -60))
                first = np.cumsum(sizes) - sizes
                shares = mixture(likelihood, first)
                order = np.argsort(-shares, axis=1, kind="stable")
                best, chosen = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64)
                for k in range(1, len(langs) + 1):
                    kept = shares * (np.argsort(order, axis=1) < k)
                    kept /= kept.sum(1, keepdims=True)
                    gain = np.add.reduceat(np.log((likelihood * np.repeat(kept, sizes, axis=0)).sum(1) + 1e-30), first) - PENALTY * k * np.log(sizes + 1)
                    chosen, best = np.where(gain > best, k, chosen), np.maximum(gain, best)
                for i, own, by, k in zip(texts, shares.astype(float), order, chosen, strict=True):
                    total = own[by[:k]].sum()
                    found[i] = [{"lang": langs[j], "share": min(1.0, own[j] / total)} for j in by[:k]]
            yield pa.record_batch([part.column("doc_id"), pa.array(found, kind)], names=["doc_id", "languages"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The languages of every text (``doc_id``, ``text``), as an array of (lang, share), largest share first.

    Null text, text without a letter, and any text if no language was learned
    have none. Ties go to the language that sorts first. Repeated rows and rows
    without an id are answered like all others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_identify, model=shared), "doc_id long, languages array<struct<lang:string,share:double>>")


def main_language(languages: str = "languages") -> tuple:
    """Columns ``lang_pred`` (``und`` if there is none) and ``score``, its share of the document."""
    first = F.get(languages, F.lit(0))
    return F.coalesce(first.lang, F.lit(UNKNOWN)).alias("lang_pred"), F.coalesce(first.share, F.lit(0.0)).alias("score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main language of every document of ``data_dir``; a quarter, told by its id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), *main_language())


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents in which a language is recognised, with all their columns; learned from their own ``lang``.

    Every row is judged by itself, also if its id is missing or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_languages(docs))

    def recognised(text: pa.Array) -> pa.Array:
        rows = pa.record_batch([pa.nulls(len(text), pa.int64()), text], names=["doc_id", "text"])
        return pa.array([bool(found) for part in _identify([rows], model=shared) for found in part.column("languages").to_pylist()], pa.bool_())

    return docs.filter(F.arrow_udf(recognised, "boolean")("text"))
