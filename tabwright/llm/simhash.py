"""Near-duplicates by SimHash fingerprints, found through Golay codewords.

Each bit of a fingerprint says whether over half of the document's shingle hashes have it set. Two
fingerprints link if few bits differ. To find such pairs, the 64 bits are cut into three segments. The binary
Golay code has exactly one codeword within three bits of every 23-bit word, and words at most two bits apart always
share one within four; there are one or six of those. If at most four bits differ in all, then

* one segment is equal and another differs in at most two bits, or
* one differs in at most two bits and both others in one, so that each of these has an equal half.

So a fingerprint's keys join a codeword near one segment with another whole segment, or with a half of both
others. Fingerprints that share a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.components import connect
from tabwright.llm.hashing import join_words, slices, split_words, text_bytes
from tabwright.llm.tables import read_documents, text_hash
from tabwright.session import checkpoint_root

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
#: The segments' first bits and widths; none is wider than a codeword.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial of the binary Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Fingerprints that are compared in one piece; more that share a key are dealt out in pairs of pieces.
PIECE = 2048


def fingerprint_texts(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of every text, letters A-Z lower-cased; zero without words."""
    words = split_words(*text_bytes(column), lower=True)
    text = join_words(words, np.ones(len(words.starts), bool))
    data, offsets = text_bytes(text)
    lengths = words.ends - words.starts
    counts = np.diff(words.first)
    before = np.concatenate([[0], np.cumsum(lengths)])
    document = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(lengths)) - words.first[document]
    starts = before[:-1] - before[words.first[document]] + number + offsets[document]
    last = np.minimum(np.arange(len(lengths)) + shingle, words.first[document + 1]) - 1
    whole = (number + shingle <= counts[document]) | (number == 0)
    starts, ends, document = starts[whole], (starts + lengths)[last[whole]], document[whole]
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts)
    )
    return majority_bits(hashes, np.searchsorted(document, np.arange(len(counts) + 1)))


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each group ``hashes[first[i]:first[i + 1]]`` the bits that over half of its values have set."""
    out = np.zeros(len(first) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        half = np.diff(first)[filled]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[filled]).astype(np.int64)
            out[filled] |= (2 * ones > half).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc, text_key, fingerprint as a signed long) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = pa.array(fingerprint_texts(part.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("text_key"), found], ["doc", "text_key", "fingerprint"])

    doc = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("doc"), text_hash(text_column).alias("text_key"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(run, f"doc {doc}, text_key long, fingerprint long")


def _remainders(words: np.ndarray) -> np.ndarray:
    """The 11-bit remainder of 23-bit words divided by the generator; codewords have zero."""
    for bit in range(22, 10, -1):
        words = words ^ ((words >> bit & 1) * (GENERATOR << bit - 11))
    return words


def _near_errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(remainder, first, errors): the remainder of each 12-bit high part, and the errors of up to four bits
    that explain a remainder ``r``, as ``errors[first[r]:first[r + 1]]``."""
    errors = [0]
    for bit in range(23):
        errors += [e | 1 << bit for e in errors if e.bit_count() < 4]
    errors = np.array(errors)
    found = _remainders(errors)
    order = np.argsort(found, kind="stable")
    return _remainders(np.arange(1 << 12) << 11), np.concatenate([[0], np.cumsum(np.bincount(found))]), errors[order]


_HIGH, _FIRST, _ERRORS = _near_errors()


def search_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key): the keys under which a fingerprint meets all those with up to four other bits."""
    parts = [((values >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    rows, keys, kind = [], [], 0
    for near in range(3):
        found = _HIGH[parts[near] >> 11] ^ (parts[near] & 0x7FF)
        n = _FIRST[found + 1] - _FIRST[found]
        row = np.repeat(np.arange(len(values)), n)
        code = parts[near][row] ^ _ERRORS[_FIRST[found][row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)]
        a, b = (parts[i][row] for i in range(3) if i != near)
        halves = [x << 11 | y for x in (a >> 11, a & 0x7FF) for y in (b >> 11, b & 0x7FF)]
        for equal in (a, b, *halves):
            rows.append(row)
            keys.append(kind << 45 | code << 22 | equal)
            kind += 1
    return np.concatenate(rows), np.concatenate(keys)


def link(units: np.ndarray, values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect what belongs together among rows of equal, adjacent ``units``.

    All rows of a unit are compared, but each row links to one other at most: a tree for each group.
    """
    root, at = np.arange(len(units)), np.arange(len(units))
    for step in range(1, len(units)):
        at = at[at + step < len(units)]
        at = at[units[at] == units[at + step]]
        if not len(at):
            break
        close = at[np.bitwise_count(values[at] ^ values[at + step]) <= most_bits]
        a, b = root[close], root[close + step]
        while len(a := a[(new := a != b)]):
            b = b[new]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
            a, b = root[a], root[b]
    child = np.flatnonzero(root != np.arange(len(units)))
    return child, root[child]


def similar_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): links that join every two fingerprints of ``distinct`` with up to ``most_bits`` (at most 4) differing bits,
    directly or over others as close."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for start in range(0, len(values), 5000):
                part = values[start : start + 5000]
                row, key = search_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(units: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            child, root = link(units, values.view(np.uint64), most_bits)
            pairs = np.unique(np.stack([values[child], values[root]]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        units = values = np.zeros(0, np.int64)
        for batch in batches:
            units = np.concatenate([units, batch.column("unit").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy()])
            if not len(units):
                continue
            whole = np.flatnonzero(units != units[-1])[-1:] + 1  # the last unit may go on in the next batch
            if len(whole):
                yield found(units[: whole[0]], values[: whole[0]])
                units, values = units[whole[0] :], values[whole[0] :]
        yield found(units, values)

    count = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The table is small, yet each of its rows makes a hundred: so it isn't left to a few tasks. Dealt by the fingerprint
    # itself it would stay where it is.
    keyed = distinct.select("fingerprint").repartition(count, F.xxhash64("fingerprint")).mapInArrow(keys, "key long, fingerprint long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces"))
    # Spark judges the keys by the size of the fingerprints, a hundredth of theirs, and would send them all to every task.
    dealt = (
        keyed.join(shared.hint("merge"), "key")
        .select("key", "fingerprint", pieces.alias("pieces"))
        .select("key", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "fingerprint")
    )
    return dealt.repartition(count, "unit").sortWithinPartitions("unit").mapInArrow(links, "a long, b long")


def _grouped(docs: DataFrame, id_column: str, text_column: str, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """(doc, text_key, fingerprint) of every row of ``docs``, and (fingerprint, doc, root): the smallest id and the group of each."""
    checkpoint_root(docs.sparkSession)
    printed = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    roots = connect(similar_fingerprints(distinct, most_bits))
    return printed, distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc", F.coalesce("root", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """(doc, fingerprint, component) for every row of ``docs``.

    ``component`` is the smallest id that is reachable over links of fingerprints with up to ``most_bits`` differing
    bits; null only if all ids of the group are null. Texts without words, null ones included, have the fingerprint zero and link
    like any other. A text shorter than a shingle counts as one shingle. Repeated rows share a group.
    """
    printed, grouped = _grouped(docs, id_column, text_column, shingle, most_bits)
    smallest = grouped.groupBy("root").agg(F.min("doc").alias("component"))
    named = grouped.join(smallest, "root").select("fingerprint", "component")
    return printed.join(named, "fingerprint").select("doc", "fingerprint", "component")


def keep_one_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, null coming last, and of equal ids the one with the
    smallest text hash. Of rows equal in both, one stays."""
    printed, grouped = _grouped(docs, id_column, text_column, shingle, most_bits)
    # None of the columns that name a row is null, so that the join and the grouping below share one exchange.
    named = lambda column: [F.col(column).isNull().alias("no_id"), F.coalesce(F.col(column).cast("string"), F.lit("")).alias("id")]
    first = printed.groupBy("fingerprint").agg(F.min(F.struct(F.col("doc").isNull().alias("no_id"), "doc", "text_key")).alias("first"))
    best = grouped.select("fingerprint", "root").join(first, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    kept = best.select("first.doc", "first.text_key").select(*named("doc"), "text_key")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *named(f"`{id_column}`"), text_hash(text_column).alias("text_key"))
    single = whole.groupBy("no_id", "id", "text_key").agg(F.first("row").alias("row"))
    return single.join(kept, ["no_id", "id", "text_key"], "left_semi").select("row.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near-duplicates."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        F.col("doc").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
