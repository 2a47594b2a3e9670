"""Vectorised words, rolling hashes and window minima over batches of texts.

A batch's texts lie end to end in one byte array. Spaces are ASCII white space, which never occurs
inside a multi-byte UTF-8 character, so words can be cut in the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; document ``d`` has the words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all others (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(10, (n - 1).bit_length())
        table = np.full(size, base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every pair, equal for equal contents anywhere."""
    n = len(values) + 1
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * _power_table(_BASE, n)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(pow(_BASE, -1, 2**64), n)[starts])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    here, before, after = inside[1:-1], inside[:-2].copy(), inside[2:].copy()
    edges = offsets[1:-1]
    before[edges[edges < len(data)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(here & ~before)
    return Words(data, starts, np.flatnonzero(here & ~after) + 1, np.searchsorted(starts, offsets))


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(_BYTE_CODES[words.data], words.starts, words.ends)


def word_array(words: Words) -> pa.Array:
    """All words, in order, as one Arrow array of texts."""
    begins = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    letters = words.data[~_SPACE[words.data]]
    return pa.Array.from_buffers(pa.large_string(), len(words.starts), [None, pa.py_buffer(begins), pa.py_buffer(letters)])


def gram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` values."""
    starts = np.arange(max(0, len(values) - n + 1))
    return span_hashes(values, starts, starts + n)


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The position of the smallest value in every window, the rightmost of equals."""
    n = len(values) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at, span = values, np.arange(len(values)), 1
    while span < window:
        step = min(span, window - span)
        right = least[step:] <= least[:-step]
        least = np.where(right, least[step:], least[:-step])
        at = np.where(right, at[step:], at[:-step])
        span += step
    return at[:n]


def row_runs(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows whose ``sizes`` add up to ``most`` or less; a larger row comes alone."""
    sums = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(sums):
        done = sums[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sums, done + most, side="right")))
        yield start, end - start
        start = end


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with up to ``most_bytes`` of text, as work on them takes about a hundred times
    their size in memory; a longer text comes alone."""
    for batch in batches:
        for start, length in row_runs(pc.binary_length(batch.column(column)), most_bytes):
            yield batch.slice(start, length)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """For each document its words where ``keep`` is set, joined by single spaces."""
    chosen = np.flatnonzero(keep)
    counts = np.searchsorted(chosen, words.first)
    spaces = np.ones(len(chosen), np.int64)
    spaces[counts[1:][np.diff(counts) > 0] - 1] = 0
    starts = words.starts[chosen]
    lengths = words.ends[chosen] - starts
    begins = np.concatenate([[0], np.cumsum(lengths + spaces)])
    source = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], lengths + spaces)
    text = np.append(words.data, np.uint8(32))[source]
    text[(begins[:-1] + lengths)[spaces > 0]] = 32
    return pa.LargeStringArray.from_buffers(
        len(words.first) - 1, pa.py_buffer(begins[counts].astype(np.int64)), pa.py_buffer(text.astype(np.uint8))
    ).cast(pa.string())
