"""SentencePiece encoding and decoding with a given model file.

A Viterbi search over all words of a batch at once: words of equal length advance together, one character at a
time. The hashes of the substrings that end there probe the model's sorted piece hashes, and the best way to reach each
position is stored for the way back.

A unigram model's best way has the largest sum of scores. A BPE model's pieces result from merges, best score first;
there a piece may only follow another if those merges leave the two apart. That holds for exactly one
way, which gives the same ids as merging, without replaying the merges of every word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from tabwright.llm.hashing import byte_codes, mix, row_runs, slices, span_hashes, text_bytes
from tabwright.llm.tables import read_documents

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_WORDS = 500_000
#: Texts of so many bytes are encoded at a time: the more words of one length advance together, the less each costs.
ENCODED_BYTES = 4_000_000
#: Texts of so many bytes are cut into words at a time.
SPLIT_BYTES = 500_000
#: So many ids are decoded at a time.
DECODED_IDS = 200_000
#: Marks, by the first bits of their hashes, the strings that pieces end in: a search to the left goes no further without.
ENDING_BITS = 22
#: So many pairs of symbols are remembered with whether merging leaves them apart.
MEMO_BITS = 20
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_NONE = np.iinfo(np.int64).max


@dataclass
class PieceModel:
    """What encoding needs of a model. Symbols are the pieces by id, then the characters that are only parts of pieces."""

    scores: np.ndarray
    texts: list[bytes]
    byte_ids: np.ndarray
    unknown: int
    merges: bool
    prefix: bool
    longest: int
    piece_keys: np.ndarray
    piece_symbols: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    extra: list[str]
    endings: np.ndarray
    judged: list = field(default_factory=lambda: [np.full(1 << MEMO_BITS, -1), np.zeros(1 << MEMO_BITS, bool)])
    #: Sorted hashes of the words met, and which of the lists in ``encoded`` each has; a dictionary would take ten times the memory.
    cache: list = field(default_factory=lambda: [np.zeros(0, np.uint64), np.zeros(0, np.int64)])
    encoded: list = field(default_factory=lambda: [np.zeros(0, np.int32), np.zeros(1, np.int64)])

    def __reduce__(self):
        return PieceModel, tuple(getattr(self, f) for f in list(self.__dataclass_fields__)[:-3])


def _last_merge(piece: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that merging joins last to give ``piece``; None if merging never gives it."""
    parts = list(piece)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], _NONE))
        if parts[best] + parts[best + 1] not in ranks:
            return None
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def _codes(words: list[str]) -> np.ndarray:
    """Equally long words as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extend(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return mix(hashes * np.uint64(0x9E3779B97F4A7C15) + characters + np.uint64(1))


def load_model(path: str) -> PieceModel:
    """Reads a unigram or BPE model whose texts need no normalisation beyond marking spaces."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path} normalises texts, so decoding could not give them back")
    merges = proto.trainer_spec.model_type == proto.trainer_spec.BPE
    ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (_NORMAL, _USER_DEFINED)}
    scores = np.array([p.score for p in proto.pieces])
    order = {s: r for r, s in enumerate(sorted({p.score for p in proto.pieces}, reverse=True))}
    ranks = {p: order[proto.pieces[i].score] for p, i in ids.items()}
    symbols = dict(ids)
    extra = sorted({c for p in ids for c in p if c not in ids})
    symbols.update((c, len(proto.pieces) + i) for i, c in enumerate(extra))
    size = len(proto.pieces) + len(extra)
    rank, left, right = np.full(size, -1), np.zeros(size, np.int64), np.zeros(size, np.int64)
    pairs = {}
    for p in list(ids) if merges else []:
        if len(p) > 1:
            if (split := _last_merge(p, ranks)) is None:
                del symbols[p]
                continue
            rank[ids[p]], left[ids[p]], right[ids[p]] = ranks[p], symbols[split[0]], symbols[split[1]]
            for i in range(1, len(p)):
                if p[:i] in symbols and p[i:] in symbols:
                    pairs[symbols[p[:i]] << 32 | symbols[p[i:]]] = ranks[p]
    keys, values, endings = [], [], np.zeros(1 << ENDING_BITS, bool)
    for n in sorted({len(p) for p in symbols}):
        same = [p for p in symbols if len(p) == n]
        hashes, codes = np.zeros(len(same), np.uint64), _codes(same)
        for i in range(n - 1, -1, -1):
            hashes = _extend(hashes, codes[:, i])
            endings[hashes >> np.uint64(64 - ENDING_BITS)] = True
        keys.append(hashes)
        values += [symbols[p] for p in same]
    keys = np.concatenate(keys)
    at, pair_keys = np.argsort(keys), np.array(sorted(pairs), np.int64)
    texts = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _USER_DEFINED) else b"" for p in proto.pieces]
    byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == _BYTE], np.int64)
    unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
    return PieceModel(
        scores, texts, byte_ids, unknown, merges, proto.normalizer_spec.add_dummy_prefix, max(map(len, symbols)), keys[at], np.array(values)[at],
        rank, left, right, pair_keys, np.array([pairs[k] for k in pair_keys.tolist()], np.int64), extra, endings,
    )


def _find(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, missing: int) -> np.ndarray:
    if not len(sorted_keys):
        return np.full(len(keys), missing)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, values[at], missing)


def _stay_apart(m: PieceModel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For symbols side by side, whether merging leaves them apart.

    Takes back the merges inside both, last one first, and looks each time whether the neighbours at the border
    would have merged before it. Of equal merges the left one comes first. Negative symbols never merge.
    """
    pairs, known = a << 32 | b, m.judged
    slot = mix(pairs.view(np.uint64)) >> np.uint64(64 - MEMO_BITS)
    apart, new = known[1][slot] | (b < 0) | (a < 0), np.flatnonzero((known[0][slot] != pairs) & (a >= 0) & (b >= 0))
    if len(new):
        apart[new] = _merged_apart(m, a[new], b[new])
        known[0][slot[new]] = pairs[new]
        new = new[known[0][slot[new]] == pairs[new]]  # of pairs in one slot the last stays
        known[1][slot[new]] = apart[new]
    return apart


def _merged_apart(m: PieceModel, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart, open_ = np.ones(len(a), bool), np.arange(len(a))
    limit = np.full(len(a), _NONE)
    while len(open_):
        joined = _find(m.pair_keys, m.pair_ranks, a << 32 | b, _NONE)
        merge = joined < limit
        apart[open_[merge]] = False
        on = ~merge & ((m.rank[a] >= 0) | (m.rank[b] >= 0))
        open_, a, b = open_[on], a[on], b[on]
        undo_left = m.rank[a] > m.rank[b]
        # A merge to the right of the border gives way to an equal one at the border.
        limit = np.where(undo_left, m.rank[a], m.rank[b] + 1)
        a, b = np.where(undo_left, m.right[a], a), np.where(undo_left, b, m.left[b])
    return apart


def _search(m: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, symbol) of the best way through equally long words; a character without a symbol is its negative code."""
    codes = _codes(words)
    count, n = codes.shape
    total, step, last = np.zeros((n + 1, count)), np.zeros((n + 1, count), np.int64), np.full((n + 1, count), -1)
    for end in range(1, n + 1):
        total[end] = -np.inf
        open_, hashes = np.arange(count), np.zeros(count, np.uint64)
        for start in range(end - 1, max(-1, end - 1 - m.longest), -1):
            hashes = _extend(hashes, codes[open_, start])
            ending = m.endings[hashes >> np.uint64(64 - ENDING_BITS)]
            if start == end - 1:
                symbol = _find(m.piece_keys, m.piece_symbols, hashes, -1)
                symbol, rows = np.where(symbol < 0, -1 - codes[:, start].astype(np.int64), symbol), open_
                open_, hashes = open_[ending], hashes[ending]
            else:
                open_, hashes = open_[ending], hashes[ending]
                symbol = _find(m.piece_keys, m.piece_symbols, hashes, -1)
                rows, symbol = open_[symbol >= 0], symbol[symbol >= 0]
            if not len(open_) and not len(rows):
                break
            if m.merges and start:
                fits = _stay_apart(m, last[start][rows], symbol)
                rows, symbol = rows[fits], symbol[fits]
            known = (symbol >= 0) & (symbol < len(m.scores))
            score = total[start][rows] + np.where(known, m.scores[np.where(known, symbol, 0)], m.scores.min() - 10)
            better = score > total[end][rows]
            rows = rows[better]
            total[end][rows], step[end][rows], last[end][rows] = score[better], end - start, symbol[better]
    at, found = np.full(count, n), []
    while (on := np.flatnonzero(at > 0)).size:
        found.append((on, at[on], last[at[on], on]))
        at[on] -= step[at[on], on]
    word, place, symbol = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((place, word))
    return word[order], symbol[order]


def _spell(m: PieceModel, symbols: np.ndarray) -> list[int]:
    """Ids of symbols; those without one become their UTF-8 bytes, or the unknown id in a model without bytes."""
    out = []
    for s in symbols.tolist():
        if 0 <= s < len(m.scores):
            out.append(s)
        elif len(m.byte_ids):
            out += m.byte_ids[list((chr(-1 - s) if s < 0 else m.extra[s - len(m.scores)]).encode())].tolist()
        else:
            out.append(m.unknown)
    return out


def _learn(m: PieceModel, keys: list[int], words: list[str]) -> None:
    """Encodes new words and adds them to the cache under their keys."""
    by_length: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        by_length.setdefault(len(w), []).append(i)
    ids, lengths, learnt = [], [], []
    for n, same in by_length.items():
        piece = max(1, 500_000 // (n + 1))
        for i in range(0, len(same), piece):
            part = same[i : i + piece]
            word, symbol = _search(m, [words[j] for j in part])
            if ((symbol < 0) | (symbol >= len(m.scores))).any():
                bounds = np.searchsorted(word, np.arange(len(part) + 1))
                lists = [_spell(m, symbol[a:b]) for a, b in zip(bounds, bounds[1:])]
                ids.append(np.array([x for y in lists for x in y], np.int32))
                lengths.append(np.array([len(x) for x in lists]))
            else:
                ids.append(symbol.astype(np.int32))
                lengths.append(np.bincount(word, minlength=len(part)))
            learnt += part
    known = np.concatenate([m.cache[0], np.array(keys, np.uint64)[learnt]])
    order = np.argsort(known)
    m.cache[:] = known[order], np.concatenate([m.cache[1], np.arange(len(m.cache[1]), len(known))])[order]
    m.encoded[1] = np.concatenate([m.encoded[1], m.encoded[1][-1] + np.cumsum(np.concatenate(lengths))])
    m.encoded[0] = np.concatenate([m.encoded[0], *ids])


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[start:start + length]`` end to end, and the bounds between them."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)], bounds


def _split_words(m: PieceModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each word starts and ends, and the first word of each text and one past the last."""
    data, offsets = text_bytes(pc.replace_substring(column, SPACE, " "))
    if m.prefix:
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    # No piece goes on past a space after a letter, and a line end is part of none: so texts fall apart into words.
    space, line = data == 32, data == 10
    begins = line | (space & ~np.append(False, space[:-1])) | np.append(False, line[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return data, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def encode_texts(m: PieceModel, column: pa.Array) -> pa.Array:
    """A list of ids for every text; null for a null text.

    The texts are cut into words a few at a time, as that takes much memory, but their new words are searched together."""
    if len(m.cache[0]) > CACHED_WORDS:
        m.cache[:] = [np.zeros(0, np.uint64), np.zeros(0, np.int64)]
        m.encoded[:] = [np.zeros(0, np.int32), np.zeros(1, np.int64)]
    new: dict[int, str] = {}
    parts = []
    for start, length in row_runs(pc.binary_length(column), SPLIT_BYTES):
        data, starts, ends, first = _split_words(m, column.slice(start, length))
        keys, seen, places = np.unique(span_hashes(byte_codes(data), starts, ends), return_index=True, return_inverse=True)
        unknown = np.flatnonzero(_find(*m.cache, keys, -1) < 0)
        for i, k in zip(unknown.tolist(), keys[unknown].tolist()):
            if k not in new:
                new[k] = data[starts[seen[i]] : ends[seen[i]]].tobytes().decode().replace(" ", SPACE)
        parts.append((keys, places.astype(np.int32), first))
    if new:
        _learn(m, list(new), list(new.values()))
    ids, begin = m.encoded
    lists = []
    for keys, places, first in parts:
        code = _find(*m.cache, keys, -1)[places]
        found, bounds = _gather(ids, begin[code], begin[code + 1] - begin[code])
        lists.append(pa.ListArray.from_arrays(pa.array(bounds[first], pa.int32()), pa.array(found)))
    out = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
    return pc.if_else(column.is_valid(), out, None) if column.null_count else out


def decode_ids(m: PieceModel, column: pa.ListArray) -> pa.Array:
    """The text of every list of ids; null for a null list. Bytes that are no UTF-8 become replacement characters."""
    offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)))
    ids = column.flatten().to_numpy()
    lengths = np.array([len(t) for t in m.texts])
    starts = np.cumsum(lengths) - lengths
    flat = np.frombuffer(b"".join(m.texts), np.uint8)
    starts, lengths = starts[ids], lengths[ids]
    if m.prefix:
        head = offsets[:-1][np.diff(offsets) > 0]
        head = head[(lengths[head] > 0) & (flat[np.minimum(starts[head], len(flat) - 1)] == 32)]
        starts[head] += 1
        lengths[head] -= 1
    text, bounds = _gather(flat, starts, lengths)
    raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(bounds[offsets].astype(np.int64)), pa.py_buffer(text)])
    try:
        out = raw.cast(pa.string())
    except pa.ArrowInvalid:
        out = pa.array([t.decode("utf-8", "replace") for t in raw.to_pylist()], pa.string())
    return pc.if_else(column.is_valid(), out, None) if column.null_count else out


def encode(text: str | Column, model: Broadcast) -> Column:
    """The ids of a text column as an array of integers; an empty text has none, a null text a null array."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.record_batch([texts], ["text"])
        parts = [encode_texts(model.value, b.column("text")) for b in slices([batch], "text", ENCODED_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return run(text)


def decode(ids: str | Column, model: Broadcast) -> Column:
    """The text of an array of ids. Decoding what ``encode`` gave returns the text, except that a literal space mark
    (U+2581) comes back as a space."""

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        parts = [decode_ids(model.value, lists.slice(*r)) for r in row_runs(pc.list_value_length(lists), DECODED_IDS)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return run(ids)


def installed_model() -> PieceModel:
    """The model in the folder that the environment variable TOKENIZER_DIR names."""
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def encode_batches(m: PieceModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, ids, decoded) for batches of (doc, text), handed on a few texts at a time, so that long batches take little memory."""
    for batch in slices(batches, "text", ENCODED_BYTES):
        ids = encode_texts(m, batch.column("text"))
        for start, length in row_runs(pc.list_value_length(ids), DECODED_IDS):
            part = ids.slice(start, length)
            yield pa.record_batch([batch.column("doc").slice(start, length), part, decode_ids(m, part)], ["doc", "ids", "decoded"])


def encode_documents(docs: DataFrame, id_column: str, text_column: str, model: PieceModel) -> DataFrame:
    """(doc, ids, decoded) for every row of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast(model)  # tasks of one worker then share its word cache
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # One pass does both: as columns, the texts would be encoded once for the ids and again for what these decode to.
    found = T.StructType([texts.schema["doc"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return texts.mapInArrow(lambda batches: encode_batches(model.value, batches), found)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids, and the text that these decode to."""
    return encode_documents(read_documents(spark, folder), "doc_id", "text", installed_model()).select(
        F.col("doc").alias("doc_id"), "ids", F.size("ids").alias("n_ids"), F.col("decoded").alias("text")
    )
