"""Words and word shingles of a text as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All words of a text are hashed together: a running sum of its bytes, each
weighed by its position, gives any word's polynomial hash as one difference.
Hashes are the same on every machine and in every run.
"""

from __future__ import annotations

import numpy as np

_FACTORS = np.array(
    [1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)
_BASE = 0x5851F42D4C957F2D
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# A fixed random value per byte; both cases of a letter have the same.
_VALUES = np.random.RandomState(20).randint(1, 2**63, size=256, dtype=np.int64).astype(np.uint64)
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, for texts of any length."""

    def __init__(self):
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            n = max(1 << 16, 1 << (n - 1).bit_length())
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


_POWERS = _Powers()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end (exclusive) of each word."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[np.frombuffer(text, dtype=np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of a text's words, in order."""
    if not text:
        return np.zeros(0, dtype=np.uint64)
    _POWERS.reach(len(text))
    sums = np.zeros(len(text) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[np.frombuffer(text, dtype=np.uint8)] * _POWERS.up[: len(text)], out=sums[1:])
    starts, ends = word_spans(text)
    return mixed((sums[ends] - sums[starts]) * _POWERS.down[starts])


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different hashes, in ascending order."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, in order; of the whole sequence when it is shorter.

    No words give no shingles.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = words[:last].copy()
    for i in range(1, width):
        total += words[i : i + last] * _FACTORS[i]
    return mixed(total + np.uint64(width))
