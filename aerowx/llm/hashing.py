"""Vectorised 64-bit hashes of the words and tokens of one text.

A text becomes one byte array. The hash of the bytes from ``s`` to ``e`` is a
difference of prefix sums of ``byte * B**position``, shifted back to position 0
by the inverse of ``B**s`` (``B`` is odd, so it has one modulo 2**64). All words
of a text are thus hashed by a few numpy calls, without a Python object each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Texts are hashed in pieces of about this many bytes, cut at white space.
PIECE = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r\x1c\x1d\x1e\x1f", b" " * 9)
_WORD_BYTES = np.zeros(256, np.uint8)
for _b in range(256):
    _WORD_BYTES[_b] = 0 if _b == 32 else 1 if _b >= 128 or chr(_b).isalnum() else 2


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = (np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, inverse))
    return up, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 hashes (an invertible finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _pieces(text: str) -> Iterator[np.ndarray]:
    raw = text.lower().encode("utf-8", "replace").translate(_TO_SPACE)
    start = 0
    while start < len(raw):
        stop = len(raw) if len(raw) - start <= PIECE else raw.find(b" ", start + PIECE)
        stop = len(raw) if stop < 0 else stop
        yield np.frombuffer(raw, np.uint8, stop - start, start)
        start = stop


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(1 << max(18, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each white-space separated word, letter case ignored."""
    found = []
    for data in _pieces(text or ""):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = data != 32
        edges = np.flatnonzero(np.diff(inside))
        found.append(_hash_runs(data, edges[::2], edges[1::2]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def token_hashes(text: str | None) -> np.ndarray:
    """One hash for each run of letters and digits and each run of punctuation."""
    found = []
    for data in _pieces(text or ""):
        kind = _WORD_BYTES[data]
        edges = np.concatenate([[0], np.flatnonzero(np.diff(kind)) + 1, [len(data)]])
        solid = kind[edges[:-1]] != 0
        found.append(_hash_runs(data, edges[:-1][solid], edges[1:][solid]))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` neighbouring items; all items if there are fewer."""
    if len(hashes) == 0:
        return hashes
    n = min(n, len(hashes))
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x9FB21C651E98DF25) + hashes[k : len(hashes) - n + 1 + k]
    return mix(out)
