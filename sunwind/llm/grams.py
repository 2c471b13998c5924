"""Vectorised hashing of words and word sequences, straight from Arrow string buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 2_000_000  # bytes of text hashed at a time
_WHITE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


class _Remembered(dict):
    """Tables computed before in this process; it travels to workers empty."""

    def __reduce__(self):
        return _Remembered, ()


_POWERS = _Remembered()


def powers(base: int, count: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below ``count``."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(count, base, np.uint64)
        known[:1] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:count]


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random odd number for each byte, none for white space; A-Z as a-z if case is folded."""
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[_WHITE] = 0
    return values


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit of the result depends on all of the input."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(texts: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and where each text's words begin (one more entry than texts).

    Words are longest runs without ASCII white space.  A null text has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body else np.zeros(0, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    begins = offsets - offsets[0]
    black = ~_WHITE[data]
    first = np.empty(len(data), bool)
    first[0] = True
    np.logical_not(black[:-1], out=first[1:])
    first[begins[begins < len(data)]] = True
    starts = np.flatnonzero(first & black)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    terms = _byte_values(fold_case)[data] * powers(_BASE, max(_PIECE, len(data)))[: len(data)]
    hashes = np.add.reduceat(terms, starts) * powers(_INVERSE, max(_PIECE, len(data)))[starts]
    return mix(hashes), np.searchsorted(starts, begins)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of consecutive texts of a few megabytes each, with the number of the first."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _PIECE, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for every ``n`` consecutive words; the whole sequence as one when there are fewer; none without words."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i, factor in enumerate(powers(_INVERSE, n + 1)[1:]):
        total += words[i : len(words) - n + 1 + i] * factor
    return mix(total)
