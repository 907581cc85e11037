"""Polynomial hashes of any part of a byte string from its prefixes, modulo 2^64."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at a time; longer texts go block by block.
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


POWERS, INVERSE = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def prefixes(raw: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of up to ``BLOCK`` bytes, the empty one first."""
    found = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * POWERS[:len(raw)], out=found[1:])
    return found


def parts(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``start`` to ``end``, the same wherever a part lies."""
    return (prefix[end] - prefix[start]) * INVERSE[start]


def _long_hash(word: np.ndarray) -> np.ndarray:
    """The hash of a word over a block long: its blocks' hashes, chained from its length on."""
    found = np.array([len(word)], np.uint64)
    for at in range(0, len(word), BLOCK):
        found = mix(found * np.uint64(BASE) + prefixes(word[at:at + BLOCK])[-1:])
    return found


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each of the ascending, separate and non-empty parts of ``raw`` from ``starts`` to ``ends``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    if len(raw) <= BLOCK:
        return mix(parts(prefixes(raw), starts, ends))
    found, at = [], 0
    while at < len(starts):
        origin = starts[at]
        stop = int(np.searchsorted(ends, origin + BLOCK, "right"))
        if stop == at:
            found.append(_long_hash(raw[origin:ends[at]]))
            at += 1
            continue
        found.append(mix(parts(prefixes(raw[origin:ends[stop - 1]]), starts[at:stop] - origin, ends[at:stop] - origin)))
        at = stop
    return np.concatenate(found)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word between ASCII white space, in order."""
    raw = np.frombuffer(text.encode(), np.uint8)
    white = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], white, [True]]).astype(np.int8)))
    return span_hashes(raw, edges[::2], edges[1::2])
