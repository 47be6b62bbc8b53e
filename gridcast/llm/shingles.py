"""Hashes of word shingles, computed over the bytes of a text at once."""

from __future__ import annotations

import numpy as np

# Multipliers and shifts of the splitmix64 finaliser.
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31 = np.uint64(30), np.uint64(27), np.uint64(31)
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    x = (x ^ (x >> _S30)) * _M1
    x = (x ^ (x >> _S27)) * _M2
    return x ^ (x >> _S31)


def _byte_codes() -> np.ndarray:
    """A random 64-bit code per byte; A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_LETTER = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])
_POWERS = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd factor and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(1 << 16, 1 << n.bit_length())
        for name, base in (("up", _STEP), ("down", _BACK)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def word_hashes(data) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order; A-Z count as a-z."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.concatenate([[False], _LETTER[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(len(raw))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_CODES[raw] * up)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(data, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, a blank one none."""
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i:i + len(runs)] + np.uint64(i + 1 + 16 * size))
    return np.unique(runs)
