"""Words of whole texts as 64-bit hashes, straight from Arrow string buffers.

Python tasks get text as Arrow columns. The functions here find and hash the
words of a few thousand texts at once with NumPy, without making a Python
string of any of them. A word is a run of bytes from a set; all bytes of a
multi-byte character belong to the same class, so the runs are those that a
character class would find in the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text hashed at once: large enough for NumPy, small enough for a CPU's cache.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def not_spaces() -> np.ndarray:
    """Bytes of words that only ASCII white space separates."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def letters_and_digits() -> np.ndarray:
    """Bytes of words of ASCII letters and digits and all characters beyond ASCII."""
    table = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = True
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit changes half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte; in the second table A-Z have those of a-z.
_EXACT_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUES = _EXACT_VALUES.copy()
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]


def _multiplied(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS = [np.ones(1, dtype=np.uint64)] * 2


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse.

    With prefix sums of values times powers, the difference of two sums times
    the inverse power of its start is the hash of what lies between.
    """
    if len(_POWERS[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        _POWERS[:] = [_multiplied(base, n) for base in (_BASE, _INVERSE)]
    return _POWERS[0], _POWERS[1]


@dataclass
class Words:
    """Words of a slice of texts, in order.

    ``hashes``, and the byte places ``starts`` and ``ends`` in the slice's
    ``data``; the words of text ``i`` are ``bounds[i]`` to ``bounds[i + 1]``,
    its bytes ``offsets[i]`` to ``offsets[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges with ``limit`` bytes of text at most, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield first, last
        first = last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Find and hash the words of ``texts``, with A-Z taken as a-z unless ``fold_case`` is off."""
    data, offsets = buffers(texts)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    values = _VALUES if fold_case else _EXACT_VALUES
    np.cumsum(values[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), offsets, data)


def hash_phrase(words: list[str]) -> np.ndarray:
    """Hashes of single words, as :func:`hash_words` gives them."""
    return hash_words(pa.array(words), np.ones(256, dtype=bool)).hashes


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the bounds of each text's.

    A text of fewer words has one: the whole sequence. A text without words has none.
    """
    h, counts = words.hashes, words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], n) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(counts, size), n)
    out = length.astype(np.uint64)
    for k in range(size):
        factor = np.uint64(pow(_BASE, k + 1, 1 << 64))
        there = k < length
        out = np.where(there, mix(out * factor + h[np.where(there, first + k, 0)]) if len(h) else out, out)
    return out, bounds
