"""Byte-level BPE over whole columns of text.

Most words of a column occur many times. The text is cut where the tokenizer
never joins anything, before a single space between two visible characters, and
each different chunk is encoded once.
"""

from __future__ import annotations

import base64
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from rowtide.llm.words import text_bytes

#: How byte-level BPE splits text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes from which a chunk is looked through for long blanks, and how many blanks in a row are long.
LONG = 10_000
#: ``SPLIT`` counts no separator controls (U+001C to U+001F) as white space.
_BLANKS = re.compile(rf"[^\S\x1c-\x1f]{{{LONG},}}")

_BYTE = np.arange(256)
_VISIBLE = (_BYTE > 32) & (_BYTE < 127)
#: First bytes of two-byte characters from U+00C0 on, none of which is white space.
_LETTER = (_BYTE >= 0xC3) & (_BYTE <= 0xDF)


def _joined(chunks: pa.Array) -> str:
    """All chunks as one text."""
    if not len(chunks):
        return ""
    offsets = np.frombuffer(chunks.buffers()[1], np.int64)
    return chunks.buffers()[2][int(offsets[chunks.offset]) : int(offsets[chunks.offset + len(chunks)])].to_pybytes().decode()


class ByteBpe:
    """A vocabulary, with ``encode`` for columns. Special tokens' strings are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        #: The narrowest type that holds every id.
        self.id_type = "<u2" if max(ranks.values()) < 1 << 16 else "<u4"
        self.width = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token)

    @staticmethod
    @lru_cache(maxsize=2)
    def load(path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        """Merges a text as one word."""
        return tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _alone(self, text: str) -> list[int]:
        """Token ids of one text.

        ``SPLIT`` goes back step by step over blanks before a word, which ends in a
        stack overflow on very many. All but the last of them are one word.
        """
        ids, at = [], 0
        for run in _BLANKS.finditer(text):
            ids += self.encoding.encode_ordinary(text[at : run.start()])
            at = run.end() - (run.end() < len(text))
            ids += self._unsplit.encode_ordinary(text[run.start() : at])
        return ids + self.encoding.encode_ordinary(text[at:])

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by ``end``, and the n + 1 places where texts begin."""
        data, offsets = text_bytes(column)
        cuts = self._cuts(data, offsets)
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        code = chunks.indices.to_numpy()
        ids, first = self._distinct(chunks.dictionary)
        sizes = np.diff(first)[code]
        text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
        # Every text's end token takes the place after its last chunk.
        total = np.bincount(text, sizes, len(column)).astype(np.int64) + 1
        begins = np.concatenate(([0], np.cumsum(total)))
        places = np.cumsum(sizes) - sizes + text
        out = np.full(begins[-1], end, np.uint32)
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(places, sizes) + inner] = ids[np.repeat(first[:-1][code], sizes) + inner]
        return out, begins

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        space = np.flatnonzero(data[1:-1] == 32) + 1 if len(data) > 2 else np.empty(0, np.int64)
        before, after = data[space - 1], data[space + 1]
        two_back = data[np.maximum(space - 2, 0)]
        fits = (_VISIBLE[before] | ((before >= 0x80) & _LETTER[two_back] & (space > 1))) & (_VISIBLE[after] | _LETTER[after])
        cuts = np.sort(np.concatenate((offsets, space[fits])))
        return cuts[np.concatenate(([True], cuts[1:] != cuts[:-1]))]

    def _distinct(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of different chunks and the places where each chunk's begin.

        Chunks that start with a cut and end before one are encoded as one text;
        the widths of its tokens tell which belong to which chunk. A chunk that
        stood at the end of a text may end in white space and is encoded alone,
        as is a very long one.
        """
        offsets = np.frombuffer(chunks.buffers()[1], np.int64)[chunks.offset : chunks.offset + len(chunks) + 1]
        data = np.frombuffer(chunks.buffers()[2], np.uint8) if len(chunks) else np.empty(0, np.uint8)
        joins, size = np.zeros(len(chunks), bool), np.diff(offsets)
        if len(chunks):
            head, last = data[offsets[:-1]], data[offsets[1:] - 1]
            second = data[np.minimum(offsets[:-1] + 1, len(data) - 1)]
            joins = (head == 32) & (size > 1) & (size < LONG) & (_VISIBLE[second] | _LETTER[second])
            joins &= _VISIBLE[last] | ((last >= 0x80) & (size > 2) & _LETTER[data[np.maximum(offsets[1:] - 2, 0)]])
        together, lone = (chunks.filter(pa.array(which)) for which in (joins, ~joins))
        ids = self.encoding.encode_to_numpy(_joined(together), disallowed_special=()).astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(self.width[ids])))
        bounds = np.searchsorted(ends, np.concatenate(([0], np.cumsum(size[joins]))))
        sizes = np.zeros(len(chunks), np.int64)
        sizes[joins] = np.diff(bounds)
        alone = [self._alone(v.decode()) for v in lone.to_pylist()]
        sizes[~joins] = [len(x) for x in alone]
        first = np.concatenate(([0], np.cumsum(sizes)))
        out = np.empty(first[-1], np.int64)
        whose = np.repeat(joins, sizes)
        out[whose] = ids
        out[~whose] = np.concatenate([np.asarray(x, np.int64) for x in alone]) if alone else 0
        return out, first
