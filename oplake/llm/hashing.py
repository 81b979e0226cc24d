"""Vectorised 64-bit hashes of words and word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ASCII letters hash alike in either case. The hash of a
word is a polynomial over its bytes; all words of a block of text are hashed at
once from one running sum. Hashes depend on the text alone, so every task of a
job, and every later run, gets the same ones.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection on 64-bit integers)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    out = np.full(count, base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = BYTE_CODES.copy()
_FOLDED[65:91] = BYTE_CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_UP = powers(_BASE, BLOCK + 1)
_DOWN = powers(pow(_BASE, -1, 2**64), BLOCK + 1)


def _block_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(_IS_SPACE[data].astype(np.int8), prepend=1, append=1))
    start, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_FOLDED[data] * _UP[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _DOWN[start]), start


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and byte offset of every word of a text.

    Long texts are hashed block by block, cut between words; a single word longer
    than a block is hashed in pieces that are then combined.
    """
    if len(data) <= BLOCK:
        return _block_words(np.frombuffer(data, np.uint8))
    array, hashes, starts, at = np.frombuffer(data, np.uint8), [], [], 0
    while at < len(array):
        block = array[at:at + BLOCK]
        if at + BLOCK < len(array):
            gaps = np.flatnonzero(_IS_SPACE[block])
            if len(gaps):
                block = block[:gaps[-1] + 1]
            else:  # inside a very long word: take it whole
                rest = np.flatnonzero(_IS_SPACE[array[at:]])
                end = at + int(rest[0]) if len(rest) else len(array)
                pieces = [_block_words(array[i:min(i + BLOCK, end)])[0] for i in range(at, end, BLOCK)]
                hashes.append(sequence_hashes(np.concatenate(pieces), len(pieces)))
                starts.append(np.array([at]))
                at = end
                continue
        found, start = _block_words(block)
        hashes.append(found)
        starts.append(start + at)
        at += len(block)
    return np.concatenate(hashes), np.concatenate(starts)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for i in range(1, length):
        out *= _STEP
        out += hashes[i:i + count]
    return mix(out + np.uint64(length))


def texts_words(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and byte offsets of each text; short texts are hashed together."""
    at = 0
    while at < len(texts):
        group, size = at, 0
        while at < len(texts) and (at == group or size + len(texts[at]) + 1 <= BLOCK):
            size += len(texts[at]) + 1
            at += 1
        if at - group == 1:
            yield words(texts[group])
            continue
        hashes, starts = words(b"\n".join(texts[group:at]))
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[group:at]])
        cuts = np.searchsorted(starts, begins)
        for i in range(at - group):
            yield hashes[cuts[i]:cuts[i + 1]], starts[cuts[i]:cuts[i + 1]] - begins[i]


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct shingle hashes of a text, sorted; a shorter text is one shingle, an empty one none."""
    if 0 < len(hashes) < length:
        length = len(hashes)
    return np.unique(sequence_hashes(hashes, length))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest hash in every window of ``width`` consecutive ones; ties go to the first.

    Two equal windows choose the same place in them. Takes up to 2**20 hashes.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.int64)
    low = np.uint64((1 << 20) - 1)
    keyed = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
    keyed[:len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    blocks = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & low).astype(np.int64)


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span of up to a block of bytes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _UP[:len(data)], out=total[1:])
    return total


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _DOWN[start])
