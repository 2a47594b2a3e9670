"""Documents in blocks of one id range each, and the exchange of hashes between blocks.

A block's hashes, sorted, are cut by hash range into one binary value per range, so every range meets the
hashes of all blocks in one place. The answers go back in the same order, one bit or one number for each
hash, and the block, which can work its hashes out again, lines them up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS_PER_PARTITION = 4
#: Where blocks are made by size, each has about so many bytes of text, and there are so many at least.
BLOCK_BYTES = 4_000_000
LEAST_BLOCKS = 16

#: What blocks and hash ranges send each other: ``data`` holds ``n`` hashes or answers.
SENT = "block int, part int, n int, data binary"
_SENT = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("n", pa.int32()), ("data", pa.binary())])


def range_count(spark: SparkSession) -> int:
    """Into how many ranges the hashes are cut: as many as a shuffle has partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def blocks_by_size(docs: DataFrame, text_column: str) -> int:
    """How many blocks the texts need. Blocks and hash ranges that follow the partitions of a shuffle instead send each other
    more and smaller messages the more partitions there are, with their square."""
    return max(LEAST_BLOCKS, (docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0) // BLOCK_BYTES)


def by_id_range(docs: DataFrame, id_column: str, text_column: str, wanted: int | None = None) -> DataFrame:
    """(block, doc, text): blocks of about equally many rows, in the order of the whole-number ids, null last.

    The bounds between blocks are approximate quantiles of the ids. There are up to ``wanted`` blocks, or a few for each shuffle
    partition.
    """
    wanted = wanted or BLOCKS_PER_PARTITION * range_count(docs.sparkSession)
    shares = [i / wanted for i in range(1, wanted)]
    found = docs.select(F.percentile_approx(id_column, shares, max(10_000, 20 * wanted))).first()[0]
    bounds = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def block(ids: pd.Series) -> pd.Series:
        places = np.searchsorted(bounds, ids.fillna(0).to_numpy(np.int64), side="left")
        return pd.Series(np.where(ids.isna(), len(bounds), places).astype(np.int32))

    return docs.select(block(id_column).alias("block"), F.col(id_column).alias("doc"), F.col(text_column).alias("text"))


def pack(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those of 255 and more follow in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype(np.int64).tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data[n:], np.int64)
    return counts


def unpack_counted(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and counts of a row that was sent with counts."""
    keys = np.zeros((n, 8), np.uint8)
    keys[:, 1:] = np.frombuffer(data, np.uint8, 7 * n).reshape(n, 7)
    return keys.view(np.uint64).ravel(), unpack(data[7 * n :], n)


def send(block: int, keys: np.ndarray, parts: int, counts: np.ndarray | None = None) -> pa.Table:
    """Sorted 64-bit hashes as rows of ``SENT``, one for each hash range that has any.

    With ``counts`` the hashes go without their lowest byte, which must be zero, and the packed counts follow.
    """
    bounds = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
    used = np.flatnonzero(np.diff(cuts))
    data = []
    for i in used:
        part = keys[cuts[i] : cuts[i + 1]]
        if counts is None:
            data.append(part.tobytes())
        else:
            data.append(part.view(np.uint8).reshape(-1, 8)[:, 1:].tobytes() + pack(counts[cuts[i] : cuts[i + 1]]))
    return pa.table(
        [
            pa.array(np.full(len(used), block), pa.int32()),
            pa.array(used, pa.int32()),
            pa.array(np.diff(cuts)[used], pa.int32()),
            pa.array(data, pa.binary()),
        ],
        schema=_SENT,
    )


def received(sent: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The rows that reached one hash range in block order, and all their hashes in a row."""
    sent = sent.sort_by("block")
    data = [np.frombuffer(x, np.uint64) for x in sent.column("data").to_pylist()]
    return sent, np.concatenate(data)


def reply(sent: pa.Table, bits: np.ndarray) -> pa.Table:
    """One bit for each received hash, addressed to the blocks that sent them."""
    parts = np.split(bits, np.cumsum(sent.column("n").to_numpy())[:-1])
    return sent.set_column(3, "data", pa.array([np.packbits(p).tobytes() for p in parts], pa.binary()))


def replies(answers: pa.Table) -> np.ndarray:
    """The bits that came back to one block, in the order of its sorted hashes."""
    rows = answers.sort_by("part").select(["n", "data"]).to_pylist()
    return np.concatenate([np.unpackbits(np.frombuffer(r["data"], np.uint8), count=r["n"]) for r in rows] or [np.zeros(0)]).astype(bool)
