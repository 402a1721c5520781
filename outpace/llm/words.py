"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of letters, digits and bytes beyond ASCII, with upper case
folded for A-Z and the Latin-1 letters. Hashes of whole words, of word
beginnings and of word endings all come from one running sum over the bytes,
so a batch costs a few passes over its bytes however many words it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a longer run without any separator is cut there.
BLOCK = 1 << 20

_rng = np.random.default_rng(7)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER = _powers(_BASE)
_INVERSE = _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch: byte ranges, hashes, and ``bounds[i]:bounds[i + 1]`` for the words of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    affixes: dict[int, np.ndarray]
    bounds: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the accented capitals of Latin-1 in UTF-8."""
    out = _FOLD[data]
    if len(data) > 1:
        accented = np.flatnonzero(data[:-1] == 0xC3) + 1
        second = data[accented]
        out[accented[(second >= 0x80) & (second <= 0x9E) & (second != 0x97)]] += 32
    return out


def words_of(texts: pa.Array, affixes: tuple[int, ...] = ()) -> Words:
    """Words of each text. ``affixes`` asks for hashes of that many leading (positive) or
    trailing (negative) bytes; a shorter word counts whole."""
    raw, offsets = text_bytes(texts)
    data = fold_case(raw)
    word = _IS_WORD[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = word[begins]
    last = word.copy()
    last[:-1] &= ~word[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if len(starts) and (ends - starts).max() > BLOCK // 2:
        starts, ends = _cut(starts, ends, BLOCK // 2)
    hashes = np.empty(len(starts), np.uint64)
    parts = {k: np.empty(len(starts), np.uint64) for k in affixes}
    done = 0
    while done < len(starts):
        origin = starts[done]
        stop = max(np.searchsorted(ends, origin + BLOCK, side="right"), done + 1)
        a, b = starts[done:stop] - origin, ends[done:stop] - origin
        total = np.zeros(b[-1] + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[origin : origin + b[-1]]] * _POWER[: b[-1]], out=total[1:])
        hashes[done:stop] = mix((total[b] - total[a]) * _INVERSE[a])
        for k, out in parts.items():
            lo, hi = (a, np.minimum(a + k, b)) if k > 0 else (np.maximum(b + k, a), b)
            out[done:stop] = mix((total[hi] - total[lo]) * _INVERSE[lo] + np.uint64(k % 2**32))
        done = stop
    return Words(data, starts, ends, hashes, parts, np.searchsorted(starts, offsets))


def _cut(starts: np.ndarray, ends: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    pieces = -(-(ends - starts) // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.repeat(starts, pieces) + nth * most
    return begin, np.minimum(begin + most, np.repeat(ends, pieces))


def blocks_of(batch: pa.RecordBatch, column: str, most: int = 4 * BLOCK):
    """Slices of a batch whose texts hold about ``most`` bytes at most; a longer text comes alone."""
    sizes = np.diff(text_bytes(batch.column(column))[1])
    begin, total = 0, 0
    for i, n in enumerate(sizes.tolist()):
        if total and total + n > most:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += n
    if begin < batch.num_rows:
        yield batch.slice(begin)
    pa.default_memory_pool().release_unused()  # workers live on and share an executor's memory
