"""License notices in texts: exact phrases, and a set-similarity join with license templates.

A text block matches a template if it contains enough of the template's distinct
words. The words of all templates are ordered from rare to frequent by the number
of documents that contain them. A matching block must then contain one of the
first few words of that order (prefix filter), so only the neighbourhoods of those
words are looked at. Of a block's words the rarest leads to it, so the words that
follow it in the order must be near and enough (positional filter), and texts with
too few words are skipped (length filter).
"""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.words import ALPHANUMERIC, text_slices, words_of
from rowtide.sources.tables import read_table

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices as they are put into files and pages, by label.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
FOUND = "doc_id long, n_words long, phrases array<struct<label:string,word:long>>, blocks array<struct<label:string,word:long,score:double>>"


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), ALPHANUMERIC).hashes()


def _frequencies(batches: Iterable[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(terms), np.int64)
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"), ALPHANUMERIC)
            hashes = words.hashes()
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = np.flatnonzero(terms[at] == hashes)
            doc = np.searchsorted(words.first, hit, side="right") - 1
            pairs = np.sort(doc * len(terms) + at[hit])
            counts += np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] % len(terms), minlength=len(terms))
    yield pa.record_batch([pa.array(np.arange(len(terms))), pa.array(counts)], names=["term", "docs"])


class Template:
    """A template's distinct words from rare to frequent, and what a block needs of them."""

    def __init__(self, label: str, text: str, often: dict[int, int], threshold: float):
        self.label = label
        hashes = _hashes(text)
        self.words = sorted(set(hashes.tolist()), key=lambda h: (often[h], h))
        self.need = math.ceil(threshold * len(self.words) - 1e-9)
        self.prefix = self.words[: len(self.words) - self.need + 1]
        #: Words a block may hold: as many as the template and a quarter more.
        self.width = len(hashes) + len(hashes) // 4
        self.order = {h: i for i, h in enumerate(self.words)}


    def near(self, places: np.ndarray, ranks: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which of the template's words in a column of texts may belong to a block, by prefix, length and positional filter."""
        seeds = [places[:0]]
        for rank in range(len(self.prefix)):
            own, later = places[ranks == rank], places[ranks >= rank]
            doc = np.searchsorted(first, own, side="right") - 1
            around = np.searchsorted(later, own + self.width) - np.searchsorted(later, own - self.width, side="right")
            seeds.append(own[(around >= self.need) & (first[doc + 1] - first[doc] >= self.need)])
        found = np.sort(np.concatenate(seeds))
        return np.searchsorted(found, places + self.width) > np.searchsorted(found, places - self.width, side="right")

    def windows(self, places: list[int], ranks: list[int]) -> Iterator[tuple[int, int, int]]:
        """For every place where a block may end: its distinct template words, if enough, and its shortest extent."""
        count: dict[int, int] = {}
        left = 0
        for place, rank in zip(places, ranks, strict=True):
            count[rank] = count.get(rank, 0) + 1
            while places[left] <= place - self.width or count[ranks[left]] > 1:
                count[ranks[left]] -= 1
                if not count[ranks[left]]:
                    del count[ranks[left]]
                left += 1
            if len(count) >= self.need:
                yield len(count), places[left], place


def _blocks(found: list[tuple[Template, list[int], list[int]]]) -> list[tuple[int, str, float]]:
    """All matching blocks of one text (first word, label, share), from the places and ranks of each template's words.

    The block with the highest share is taken first, of equal ones the shortest,
    then the first. Its words are then used up, and what is left around it is
    searched again.
    """
    heap: list[tuple[float, int, int, int]] = []

    def search(which: int, lo: int, hi: int) -> None:
        template, places, ranks = found[which]
        for n, start, end in template.windows(places[lo:hi], ranks[lo:hi]):
            heapq.heappush(heap, (-n / len(template.words), end - start, start, which))

    for which, (_, places, _) in enumerate(found):
        search(which, 0, len(places))
    taken: list[tuple[int, int]] = []
    out, last = [], None
    while heap:
        share, more, start, which = heapq.heappop(heap)
        end = start + more
        if (share, start, end) != last:
            at = bisect.bisect_left(taken, (end + 1, 0))
            if at and taken[at - 1][1] >= start:
                continue
            last = share, start, end
            taken.insert(at, (start, end))
            for other, (template, places, _) in enumerate(found):
                search(other, bisect.bisect_right(places, end), bisect.bisect_left(places, end + template.width))
        out.append((start, found[which][0].label, -share))
    return sorted(set(out))


def _scan(batches: Iterable[pa.RecordBatch], phrases: dict[str, str], templates: list[Template]) -> Iterator[pa.RecordBatch]:
    sought = [(label, _hashes(phrase)) for phrase, label in phrases.items()]
    vocabulary = np.array(sorted({h for t in templates for h in t.words}), np.uint64)
    ranks = [np.array([t.order.get(h, -1) for h in vocabulary.tolist()]) for t in templates]
    schema = {k: pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), *more])) for k, more in (("phrases", []), ("blocks", [("score", pa.float64())]))}
    for batch in batches:
        for part in text_slices(batch, "text"):
            words = words_of(part.column("text"), ALPHANUMERIC)
            hashes, first = words.hashes(), words.first
            named: list[list[dict]] = [[] for _ in range(part.num_rows)]
            blocks: list[list[dict]] = [[] for _ in range(part.num_rows)]
            for label, phrase in sought:
                at = np.flatnonzero(hashes == phrase[-1]) - len(phrase) + 1
                at = at[at >= 0]
                for k, word in enumerate(phrase[:-1]):
                    at = at[hashes[at + k] == word]
                doc = np.searchsorted(first, at, side="right") - 1
                for d, place in zip(doc, at, strict=True):
                    if place + len(phrase) <= first[d + 1]:
                        named[d].append({"label": label, "word": int(place - first[d])})
            if len(vocabulary):
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[term] == hashes)
                term = term[known]
                held: dict[int, list[tuple[Template, list[int], list[int]]]] = {}
                for template, rank in zip(templates, ranks, strict=True):
                    own = rank[term]
                    places, own = known[own >= 0], own[own >= 0]
                    near = template.near(places, own, first)
                    places, own = places[near], own[near]
                    docs, begins = np.unique(np.searchsorted(first, places, side="right") - 1, return_index=True)
                    for d, lo, hi in zip(docs.tolist(), begins, np.append(begins, len(places))[1:], strict=True):
                        held.setdefault(d, []).append((template, places[lo:hi].tolist(), own[lo:hi].tolist()))
                for d, own in held.items():
                    blocks[d] = [{"label": label, "word": int(start - first[d]), "score": score} for start, label, score in _blocks(own)]
            yield pa.record_batch([part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(named, schema["phrases"]), pa.array(blocks, schema["blocks"])], names=["doc_id", "n_words", "phrases", "blocks"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """License phrases and template matches in every text (``doc_id``, ``text``).

    Words are lower-cased letters and digits. ``phrases`` in the result lists
    every place (label, word) where a phrase's words stand in a row; ``blocks``
    every block that contains at least ``threshold`` of a template's distinct
    words (label, first word, share). Blocks don't overlap: the template of which
    a block contains the larger share has it, and only templates that fit the
    same words equally well are reported together. Null and empty texts have
    neither; repeated rows and rows without an id are answered like all others.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    terms = np.unique(np.concatenate([_hashes(text) for _, text in templates] or [np.empty(0, np.uint64)]))
    often = dict.fromkeys(terms.tolist(), 0)
    if len(terms):
        counts = rows.select("text").mapInArrow(partial(_frequencies, terms=terms), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
        often |= {int(terms[r["term"]]): r["docs"] for r in counts.collect()}
    prepared = [Template(label, text, often, threshold) for label, text in templates]
    return rows.mapInArrow(partial(_scan, phrases=phrases, templates=prepared), FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document of ``data_dir``, with the places of license names."""
    words = F.col("phrases.word")
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    named = F.size("phrases") > 0
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "blocks.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.coalesce(F.array_max("blocks.score"), F.lit(0.0))).alias("score"),
    )
