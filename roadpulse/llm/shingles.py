"""Words and word shingles of a text as 64-bit hashes, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once; a slice ends between words, and is longer only for a longer word.
SLICE = 1 << 18


@cache
def powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number and of its inverse, modulo 2**64."""
    base = 0xD6E8FEB86659FD93
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, np.uint64)], dtype=np.uint64)
                 for x in (base, pow(base, -1, 1 << 64)))


def _slices(data: np.ndarray, blank: np.ndarray) -> Iterator[np.ndarray]:
    start = 0
    while len(data) - start > SLICE:
        end, step = start + SLICE, SLICE
        while end < len(data) and not blank[data[end - step:end]].any():
            end, step = min(len(data), end + step), min(step, len(data) - end) or step
        gaps = np.flatnonzero(blank[data[start:end]])
        end = start + int(gaps[-1]) + 1 if len(gaps) else len(data)
        yield data[start:end]
        start = end
    yield data[start:]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with all bits depending on each other."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def word_hashes(text: bytes, blank: np.ndarray = BLANK) -> np.ndarray:
    """A hash of each word of ``text``, in order; ``blank`` marks the bytes between words.

    A word's hash is the sum of its bytes times rising powers. Running sums
    give all of them at once, shifted to a common power.
    """
    found = []
    for data in _slices(np.frombuffer(text, np.uint8), blank):
        edges = np.flatnonzero(np.diff(np.r_[True, blank[data], True]))
        if len(edges):
            size = 1 << max(10, int(len(data) - 1).bit_length())
            powers, inverse = powers_of(size)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
            found.append((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]])
    return mixed(np.concatenate(found)) if found else np.empty(0, np.uint64)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    found = np.full(n, size, np.uint64)
    for k in range(size):
        found = (found ^ hashes[k:k + n]) * MIX
        found ^= found >> np.uint64(32)
    return found


def shingle_set(text: str, size: int = 5) -> np.ndarray:
    """Distinct hashes of a text's ``size``-word shingles, sorted.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text of fewer words has all of them as its one shingle, an empty one none.
    """
    hashes = word_hashes(text.encode("utf-8", "surrogatepass").translate(LOWER))
    return np.unique(runs(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """For each multiplier, 16 bits of the set's smallest permuted hash."""
    own = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(own), 4096):
        np.minimum(least, (own[k:k + 4096, None] * multipliers[None, :]).min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.uint16)
