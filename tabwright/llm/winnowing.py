"""Document fingerprints by winnowing.

Every run of ``gram`` bytes is hashed, and each window of consecutive hashes keeps its smallest one, the
rightmost of equals. Any two texts that share ``gram + window - 1`` bytes in a row therefore share a kept hash,
whose positions say where the match lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.llm.hashing import byte_codes, gram_hashes, slices, text_bytes, window_minima

GRAM_BYTES = 16
WINDOW = 64


def winnow_texts(column: pa.Array, gram: int = GRAM_BYTES, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, positions, first): text ``i`` keeps the entries from ``first[i]`` to ``first[i + 1]``.

    A text with fewer hashes than a window keeps the smallest of them, one shorter than a gram keeps a hash of
    all its bytes, and an empty or null one keeps none.
    """
    data, offsets = text_bytes(column)
    codes, lengths = byte_codes(data), np.diff(offsets)
    hashes = gram_hashes(codes, gram) >> np.uint64(32)
    ends = np.repeat(offsets[1:], lengths)[: max(0, len(hashes) - window + 1)]
    inside = np.arange(len(ends)) + gram + window - 1 <= ends
    picked = [np.unique(window_minima(hashes, window)[inside])]
    values = [hashes[picked[0]]]
    for i in np.flatnonzero((lengths > 0) & (lengths < gram + window - 1)):
        a, b = offsets[i], offsets[i + 1]
        if b - a < gram:
            picked.append(np.array([a]))
            values.append(gram_hashes(codes[a:b], int(b - a)) >> np.uint64(32))
        else:
            own = hashes[a : b - gram + 1]
            picked.append(np.array([a + len(own) - 1 - np.argmin(own[::-1])]))
            values.append(hashes[picked[-1]])
    places, values = np.concatenate(picked), np.concatenate(values)
    order = np.argsort(places)
    places, values = places[order], values[order]
    first = np.searchsorted(places, offsets)
    return values, places - np.repeat(offsets[:-1], np.diff(first)), first


def winnow(text: str | Column, gram: int = GRAM_BYTES, window: int = WINDOW) -> Column:
    """A struct column with the kept ``hashes`` of a text and their ``positions`` in its UTF-8 bytes."""

    @F.arrow_udf("struct<hashes: array<long>, positions: array<long>>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices([pa.record_batch([texts], ["text"])], "text"):
            values, places, first = winnow_texts(part.column("text"), gram, window)
            lists = [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(x.astype(np.int64))) for x in (values, places)]
            out.append(pa.StructArray.from_arrays(lists, ["hashes", "positions"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct({"hashes": pa.list_(pa.int64()), "positions": pa.list_(pa.int64())}))

    return run(text)


def printed(hashes: Column) -> Column:
    """The kept hashes as text, in their order."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of two texts' distinct kept hashes that both have; 1 if neither has any."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / every)
