"""Words of UTF-8 texts and their rolling hashes, computed with NumPy on whole texts.

A word is a run of bytes other than space and the control characters 0x09
to 0x0D.  Hashes are polynomials over bytes (or over word hashes), so one
running sum per text gives the hash of every word and of every window of
words without a Python loop.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BASE = 0x9E3779B97F4A7C15


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> _HALF
    h *= _MIX
    h ^= h >> _HALF
    return h


class WordHasher:
    """Hashes the words of texts; one instance per task keeps its tables of powers.

    ``fold`` makes words case-blind for A-Z and also ends them at ASCII
    punctuation, as a search index wants them.
    """

    def __init__(self, fold: bool = False):
        code = np.arange(256)
        self._inside = ~np.isin(code, (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D))
        value = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        if fold:
            upper = (code >= ord("A")) & (code <= ord("Z"))
            letter = upper | ((code >= ord("a")) & (code <= ord("z"))) | ((code >= ord("0")) & (code <= ord("9")))
            self._inside = letter | (code >= 0x80)
            value = np.where(upper, value[code | 0x20], value)
        self._value = value
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        self._up, self._down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def _sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) >= len(self._up):
            self._grow(2 * len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._up[: len(values)], out=sums[1:])
        return sums

    def words(self, raw: bytes) -> np.ndarray:
        """One 64-bit hash per word, in text order."""
        data = np.frombuffer(raw, np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self._inside[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        sums = self._sums(self._value[data])
        return _mixed((sums[end] - sums[start]) * self._down[start])

    def windows(self, words: np.ndarray, width: int) -> np.ndarray:
        """One 64-bit hash per window of ``width`` consecutive words."""
        count = len(words) - width + 1
        if count <= 0:
            return words[:0]
        sums = self._sums(words)
        return _mixed((sums[width:] - sums[:-width]) * self._down[:count])


def utf8(text) -> bytes:
    """The text's bytes; a missing text has none."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
