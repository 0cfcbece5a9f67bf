"""Words and word hashes of whole batches of texts, in numpy.

Texts stay in their Arrow buffer: word ends come from a table over the 256
byte values, and the hash of a word is a polynomial over its bytes taken from
running sums, so that no Python object is made per word.  All byte classes
below are ASCII classes, which UTF-8 keeps apart from every other character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes that part words: space, tab, line feed, vertical tab, form feed, return.
SPACES = np.ones(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
# Words of letters, digits and everything outside ASCII.
LETTERS = np.ones(256, bool)
LETTERS[:0x30] = LETTERS[0x3A:0x61] = LETTERS[0x7B:0x80] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``values[start:end]`` of 64-bit values."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


class Words(NamedTuple):
    """Words of ``n_docs`` texts: first byte, end byte and text of each."""
    data: np.ndarray      # the bytes, lower-cased if that was asked for
    bounds: np.ndarray    # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of words last."""
        return np.searchsorted(self.doc, np.arange(len(self.bounds)))

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTES[self.data], self.start, self.end)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their bounds; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, inside: np.ndarray = SPACES, lower: bool = True) -> Words:
    data, bounds = bytes_of(texts)
    if lower:
        data = LOWER[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, bounds, none, none, none)
    word = inside[data]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after = np.empty_like(word)
    after[:-1] = word[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    start, end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
    return Words(data, bounds, start, end, np.searchsorted(bounds, start, side="right") - 1)


def shingles(hashes: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of one text, and the index of
    the first word of each.  A text of fewer words has one, of all its words."""
    n = len(hashes)
    if not n:
        return hashes, np.zeros(0, np.int64)
    total, length = hashes.copy(), np.ones(n, np.uint64)
    for j in range(1, k):
        same = doc[j:] == doc[:-j] if j < n else np.zeros(0, bool)
        total[:n - j][same] = mix(total[:n - j][same]) + hashes[j:][same]
        length[:n - j][same] += np.uint64(1)
    begins = np.concatenate([[True], doc[1:] != doc[:-1]])
    at = np.flatnonzero((length == k) | begins)
    return mix(total[at] + length[at]), at


def chunks(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each; a longer text
    is a slice of its own."""
    bounds = bytes_of(batch.column(batch.schema.get_field_index(column)))[1]
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1
        to = min(max(to, at + 1), batch.num_rows)
        yield batch.slice(at, to - at)
        at = to
