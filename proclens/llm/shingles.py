"""Word shingles of whole texts, as sorted 64-bit hashes, straight from Arrow buffers.

A text is lower-cased (A-Z only) and split at ASCII white space. Its set holds
one hash for each distinct run of ``width`` words; a text with fewer words has
the whole sequence as its only member, and one without words has none. All
work is vectorised over the UTF-8 bytes of many documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled by one round of vectorised work; one longer document forms its own round.
ROUND_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse (mod 2^64), at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.empty((2, max(n, ROUND_BYTES + 1)), np.uint64)
        steps[:, 0], steps[0, 1:], steps[1, 1:] = 1, _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each document's words begin in that array."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    powers = _power_tables(len(data) + 1)
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] |= word[inner]
    ends[inner - 1] |= word[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[0, : len(data)], out=total[1:])
    hashes = mix((total[last + 1] - total[first]) * powers[1, first])
    return hashes, np.searchsorted(first, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """One sorted array of distinct 64-bit shingle hashes for each text, in order; null counts as empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + ROUND_BYTES, "right")) - 1)
        end = min(end, len(texts))
        part = offsets[at : end + 1]
        words, bounds = _word_hashes(data[part[0] : part[-1]], part - part[0])
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * _BASE + words[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for w in words[a:b]:
                        whole = whole * _BASE + w
                yield mix(np.array([whole]))
            else:
                yield np.empty(0, np.uint64)
        at = end
