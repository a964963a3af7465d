"""Words and rolling hashes of many texts at once, as numpy arrays over their bytes."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Byte ranges of words and, per text, the index of its first word (n + 1 entries)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than blank and 09-0D; no word crosses two texts."""
    inside = ~_GAP[data]
    inner = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[inner] = inside[inner]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[inner - 1] = inside[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and inverse powers modulo 2**64, 2**bits of each."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def scramble(h: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers, so that their order is random."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


class RollingHash:
    """64-bit hashes of any byte ranges of ``data``, equal for equal bytes anywhere."""

    def __init__(self, data: np.ndarray) -> None:
        up, self._down = _powers(max(21, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._down[starts]
                        + (ends - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all runs of ``width`` bytes, by first byte."""
        if len(self._sums) <= width:
            return np.zeros(0, np.uint64)
        return scramble((self._sums[width:] - self._sums[:-width])
                        * self._down[:len(self._sums) - width] + np.uint64(width))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` successive lower-cased words of each text.

    Returns the hashes, ascending within a text, and n + 1 offsets.  A text with
    fewer words has one hash of all of them, a text without words none.
    """
    words = find_words(data, offsets)
    hashed = RollingHash(LOWER[data]).ranges(words.starts, words.ends)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashed)) - words.first[owner]
    # Words past a short text's end count as zero, so its first position covers it whole.
    grams = hashed.copy()
    for k in range(1, width):
        follows = np.zeros_like(hashed)
        follows[:-k] = hashed[k:]
        follows[place + k >= counts[owner]] = 0
        grams = scramble(grams * _MIX + follows + np.uint64(k))
    full = place <= np.maximum(counts - width, 0)[owner]
    grams, owner = grams[full], owner[full]
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))
