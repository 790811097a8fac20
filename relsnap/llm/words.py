"""Word and shingle fingerprints of one text, computed on its UTF-8 bytes with numpy.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. All of these are single bytes in UTF-8, so words can be found without decoding the text.
"""

from __future__ import annotations

import numpy as np

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C13)
_rng = np.random.default_rng(20210)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
# The same values, with A-Z valued as a-z.
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_PLACES = _rng.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)


def _base_powers(n: int) -> np.ndarray:
    """_BASE to the powers 0..n-1, modulo 2**64; kept between calls."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers)), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit fingerprint for each word of a text given as UTF-8 bytes, in order."""
    if not len(data):
        return np.empty(0, np.uint64)
    gap = _SEPARATOR[data]
    edges = np.flatnonzero(np.diff(gap.view(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    inside = np.flatnonzero(~gap)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(firsts, lengths)
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data[inside]]
    values *= _base_powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, firsts))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each run of `size` following words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * _PLACES[0]
    for k in range(1, size):
        total += words[k:n + k] * _PLACES[k]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct `size`-word shingles of a text, A-Z taken as a-z, as sorted fingerprints.

    A text with words, but fewer than `size`, has its whole word sequence as its one shingle.
    A text without words has none.
    """
    words = word_hashes(np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8), True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
