"""Words of whole texts, found and hashed on Arrow buffers.

Both word rules work on UTF-8 bytes: every byte of a non-ASCII character is 0x80
or above and belongs to a word, so characters never have to be decoded. ASCII
capitals are lower-cased; nothing else is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ALL = np.arange(256, dtype=np.uint8)
LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)
#: Letters and digits; everything else in ASCII separates words.
ALPHANUMERIC = (_ALL >= 128) | ((LOWER >= 97) & (LOWER <= 122)) | ((_ALL >= 48) & (_ALL <= 57))
#: Whatever stands between ASCII white space.
NON_SPACE = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows holding about ``limit`` bytes of text, so that scratch arrays stay small."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(size):
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


class Words:
    """Words of consecutive texts: byte ``starts`` and ``ends``, and ``first[i]``, where text i's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kind: np.ndarray):
        inside = kind[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        head, tail = offsets[:-1][filled], offsets[1:][filled] - 1
        begins[head], stops[tail] = inside[head], inside[tail]
        self.data, self.starts, self.ends = data, np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each lower-cased word."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            left = self.starts[at]
            to = max(at + 1, int(np.searchsorted(self.starts, left + _CHUNK)))
            width = int(self.ends[to - 1] - left)
            power, inverse = _powers(width)
            sums = np.zeros(width + 1, np.uint64)
            np.cumsum((LOWER[self.data[left : left + width]].astype(np.uint64) + np.uint64(1)) * power[:width], out=sums[1:])
            s, e = self.starts[at:to] - left, self.ends[at:to] - left
            out[at:to] = (sums[e] - sums[s]) * inverse[s]
            at = to
        return mix(out)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, _CHUNK + 4096), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


def words_of(column: pa.Array, kind: np.ndarray) -> Words:
    return Words(*text_bytes(column), kind)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct shingles of ``width`` words, as one array and n + 1 offsets.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = words.hashes()
    step = np.uint64(0xD6E8FEB86659FD93)
    grams = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        grams = grams * step + h[k : k + len(grams)]
    grams = mix(grams)
    sets = []
    for lo, n in zip(words.first[:-1].tolist(), words.counts.tolist(), strict=True):
        if n >= width:
            own = np.sort(grams[lo : lo + n - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            whole = np.uint64(n)
            with np.errstate(over="ignore"):
                for x in h[lo : lo + n]:
                    whole = whole * step + x
            sets.append(mix(np.array([whole])))
        else:
            sets.append(h[:0])
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64))).astype(np.int64)
    return (np.concatenate(sets) if sets else h[:0]), offsets
