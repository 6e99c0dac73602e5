"""Words and word shingles of whole texts as 64-bit hashes, computed a batch at a time.

A word is a run of bytes other than ASCII white space, with A-Z in lower case.
Hashes are polynomials over the word's bytes modulo 2**64, then mixed; at 64
bits, equal hashes are taken as equal words or shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers = _inverses = np.ones(0, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(n + n // 8, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.multiply.accumulate(steps)
    return _powers, _inverses


def run_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between each start and stop."""
    powers, inverses = _powers_to(len(data))
    sums = (data + np.uint64(1)) * powers[: len(data)]
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[stops - 1] - before) * inverses[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start (one entry more than texts).

    Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    lo, hi = int(ends[0]), int(ends[-1])
    if hi == lo:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[lo:hi]
    bounds = ends - lo
    inside = ~_SPACE[data]
    edge = inside[1:] != inside[:-1]
    # A word starts after white space or where a text starts, and ends likewise.
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first = np.concatenate([inside[:1], edge & inside[1:]])
    first[cuts] = inside[cuts]
    last = np.concatenate([edge & inside[:-1], inside[-1:]])
    last[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverses = _powers_to(len(data))
    sums = _LOWER[data]
    sums *= powers[: len(data)]
    np.cumsum(sums, out=sums)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[stops] - before) * inverses[starts]), np.searchsorted(starts, bounds).astype(np.int64)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words at every position of every text, and where each text's runs start.

    A text of fewer than ``n`` words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out_starts = np.concatenate([[0], np.cumsum(runs)]).astype(np.int64)
    rolled = words.copy()
    for k in range(1, n):
        if k < len(words):
            rolled[:-k] = mix(rolled[:-k] * np.uint64(3) + words[k:])
    at = np.arange(out_starts[-1]) - np.repeat(out_starts[:-1], runs) + np.repeat(starts[:-1], runs)
    out = rolled[at]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        whole = counts[i : i + 1].astype(np.uint64)
        for w in words[starts[i] : starts[i + 1]]:
            whole = mix(whole * np.uint64(5) + w)
        out[out_starts[i]] = whole[0]
    return out, out_starts
