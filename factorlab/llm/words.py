"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A word is a run of characters other than ASCII white space. The functions work
on UTF-8 bytes in numpy, a few hundred kilobytes at a time, so memory follows
the longest single text and no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.arange(256) < 128
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(64, 2 * n), _BASE)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text begins (and the last ends). Null counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, starts, data = texts.buffers()
    at = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first row, row after the last, bytes, starts."""
    raw, at = utf8(texts)
    row = 0
    while row < len(at) - 1:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def word_spans(raw: np.ndarray, at: np.ndarray,
               breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and where each text's words begin in that list."""
    solid = ~breaks[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = at[:-1][at[:-1] < len(raw)]
    first[cuts] = solid[cuts]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = solid[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at)


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; A-Z count as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    solid = _LOWER[raw[place + np.repeat(starts, lengths)]]
    values = (solid.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()) + 1)[place]
    return mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64))


def words_of(raw: np.ndarray, at: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lower-cased words in order, and where each text's words begin."""
    starts, ends, text_at = word_spans(raw, at, breaks)
    return hash_words(raw, starts, ends), text_at


def owners(text_at: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(text_at) - 1), np.diff(text_at))


def grams(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and their texts."""
    if len(hashes) < n:
        return hashes[:0], owner[:0]
    size = len(hashes) - n + 1
    out = hashes[:size].copy()
    for i in range(1, n):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i:i + size]
    whole = owner[:size] == owner[n - 1:]
    return mix(out[whole]), owner[:size][whole]
