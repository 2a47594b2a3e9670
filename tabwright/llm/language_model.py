"""Scoring texts with a word-pair model smoothed by deleted interpolation.

A token's probability mixes three estimates: how often it follows the token before it, how often it occurs
at all, and a uniform share. The weights depend on how frequent the token before is, in octaves. They are
learned by expectation-maximisation on held-out counts: each training token in turn is taken out of
the counts, and the weights are those that predict it best.

Documents lie in blocks. A block sends each distinct token and pair once, with its own count, to the hash range that adds
the counts up, and gets the corpus counts back in the same order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.blocks import SENT, blocks_by_size, by_id_range, pack, send, unpack, unpack_counted
from tabwright.llm.hashing import mix, split_words, text_bytes, word_hashes
from tabwright.llm.tables import read_documents

FOLDS = 10
#: One hash range adds up about as many keys as so many blocks send.
BLOCKS_PER_RANGE = 4
EM_STEPS = 60
#: Held-out probabilities are averaged over steps of a quarter of an octave.
STEPS = 4
#: So many of a hash range's keys, about, are counted at a time.
KEYS_AT_ONCE = 250_000
_ZERO = -(2**15)
#: Keys are 55 bits of a hash and one that tells tokens from pairs; the lowest byte is zero.
_HASH, _SINGLE = np.uint64(2**64 - 2**9), np.uint64(2**8)
_START, _END = np.uint64(0x5354), np.uint64(0x454E)

#: Replies also carry, once for each hash range, its numbers of training tokens and distinct training tokens.
HELD_OUT = pa.schema([*[(c, pa.int32()) for c in ("octave", "pair", "single")], ("n", pa.int64()), ("pair_sum", pa.float64()), ("single_sum", pa.int64())])
COUNTED = SENT + ", tokens long, types long"


def _tokens(block: pa.Table, folds: int) -> tuple:
    """(rows, first, training, keys, single, pair): the tokens of row ``i`` from ``first[i]`` on, which of them train the model,
    the sorted distinct keys, and each token's own key and that of its pair, as positions in ``keys``."""
    rows = block.sort_by([("doc", "ascending"), ("text", "ascending")])
    words = split_words(*text_bytes(rows["text"]), lower=True)
    tokens = np.insert(word_hashes(words), words.first[1:], _END)
    first = words.first + np.arange(len(words.first))
    before = np.concatenate([[_START], tokens[:-1]])
    before[first[:-1]] = _START
    trains = np.array([i is None or zlib.crc32(str(i).encode()) % folds != 0 for i in rows["doc"].to_pylist()])
    singles, pairs = mix(tokens) & _HASH | _SINGLE, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens) & _HASH
    keys, places = np.unique(np.concatenate([singles, pairs]), return_inverse=True)
    return rows, first, np.repeat(trains, np.diff(first)), keys, places[: len(tokens)], places[len(tokens) :]


def _add_up(sent: pa.Table) -> pa.Table:
    """For one hash range: the corpus count of every received key.

    Counting takes many times the memory of the keys, so a long range is cut into narrower ones that follow each other.
    """
    lengths = sent["n"].to_pylist()
    received = [unpack_counted(data.as_py(), n) for data, n in zip(sent["data"], lengths, strict=True)]
    low, high = min(int(keys[0]) for keys, _ in received), max(int(keys[-1]) for keys, _ in received)
    cuts = 1 + sum(lengths) // KEYS_AT_ONCE
    bounds = np.array([low + (high - low) * i // cuts for i in range(1, cuts)], np.uint64)
    places = [[0, *np.searchsorted(keys, bounds).tolist(), len(keys)] for keys, _ in received]
    tokens = types = 0
    for i in range(cuts):
        keys, counts = zip(*((k[p[i] : p[i + 1]], n[p[i] : p[i + 1]]) for (k, n), p in zip(received, places, strict=True)))
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        single = (distinct & _SINGLE).astype(bool)
        tokens += totals[single].sum()
        types += (single & (totals > 0)).sum()
        # The totals take the place of the counts that were sent.
        for own, total in zip(counts, np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            own[:] = total
    once = np.arange(len(lengths)) == 0
    return pa.table(
        {
            **{c: sent[c] for c in ("block", "part", "n")},
            "data": pa.array([pack(totals) for _, totals in received], pa.binary()),
            "tokens": tokens * once,
            "types": types * once,
        }
    )


def _counts(tokens: tuple, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block its count, the count of the token before it, and that of the pair."""
    _, first, _, _, single, pair = tokens
    totals = np.concatenate([unpack(r["data"], r["n"]) for r in answers.sort_by("part").select(["n", "data"]).to_pylist()])
    count = totals[single]
    # A text starts as often as one ends.
    before = np.concatenate([[0], count[:-1]])
    before[first[:-1]] = count[first[1:] - 1]
    return count, before, totals[pair]


def _octave(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(float))[1].astype(np.int64)


def _steps(x: np.ndarray) -> np.ndarray:
    """Positive numbers as rounded logarithms, and zero as ``_ZERO``."""
    return np.where(x > 0, np.round(STEPS * np.log2(np.maximum(x, 1e-300))), _ZERO).astype(np.int64)


def learn_weights(octave: np.ndarray, pair: np.ndarray, count: np.ndarray, n: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """The weights (pair, single, uniform) for every octave of the frequency of the token before, by expectation-maximisation.

    ``n`` held-out tokens each have the pair probability ``pair`` and the single ``count``. Octaves without any
    held-out token, and octave 0 for tokens never seen, put no weight on pairs.
    """
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    for o in np.unique(octave):
        at = octave == o
        each = np.stack([pair[at], count[at] / max(1, tokens - 1), np.full(at.sum(), 1 / (types + 1))])
        w = np.full(3, 1 / 3)
        for _ in range(EM_STEPS):
            share = w[:, None] * each
            w = (share / share.sum(axis=0) * n[at]).sum(axis=1) / n[at].sum()
        weights[o] = w
    seen = weights[octave.min()] if len(octave) else weights[0]
    weights[0] = [0.0, *(seen[1:] / seen[1:].sum())]
    return weights


def score_texts(docs: DataFrame, id_column: str, text_column: str, folds: int = FOLDS) -> DataFrame:
    """(doc, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words, letters A-Z lower-cased, and one end for each text; null and empty texts have just
    that. The model learns from all documents but those whose id, as text, has a CRC-32 divisible by ``folds``.
    ``score`` is the text's log10 probability, ``base_score`` that of single tokens with 0.1 added to each count. Ids are whole
    numbers; a null id is never held out. Repeated rows count as often as they come.
    """
    wanted = blocks_by_size(docs, text_column)
    ranges = -(-wanted // BLOCKS_PER_RANGE)

    def send_counts(key: tuple, block: pa.Table) -> pa.Table:
        _, _, trains, keys, single, pair = _tokens(block, folds)
        counts = np.bincount(np.concatenate([single[trains], pair[trains]]), minlength=len(keys))
        return send(key[0].as_py(), keys, ranges, counts)

    def hold_out(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = _tokens(block, folds)
        count, before, pair = (x[tokens[2]] for x in _counts(tokens, answers))
        follows = (pair - 1) / np.maximum(before - 1, 1)
        cells = _octave(before) << 32 | _steps(follows) - _ZERO << 16 | _steps(count - 1) - _ZERO
        cells, places, n = np.unique(cells.astype(np.int64), return_inverse=True, return_counts=True)
        sums = {"pair_sum": np.bincount(places, follows, len(cells)), "single_sum": np.bincount(places, count - 1, len(cells)).astype(np.int64)}
        steps = {"octave": cells >> 32, "pair": (cells >> 16 & 0xFFFF) + _ZERO, "single": (cells & 0xFFFF) + _ZERO}
        # Octave -1 adds up the corpus totals, of which each hash range has told one block its part.
        totals = {"octave": [-1, -1], "pair": [0, 0], "single": [0, 1], "pair_sum": [0, 0], "single_sum": [0, 0], "n": [pc.sum(answers[c]).as_py() or 0 for c in ("tokens", "types")]}
        return pa.table({c: np.concatenate([totals[c], x]) for c, x in (steps | sums | {"n": n}).items()}).select(HELD_OUT.names).cast(HELD_OUT)

    def learn(cells: pa.Table) -> pa.Table:
        octave, single, n, pair_sum, single_sum = (cells[c].to_numpy() for c in ("octave", "single", "n", "pair_sum", "single_sum"))
        total = octave < 0
        tokens, types = int(n[total & (single == 0)].sum()), int(n[total & (single == 1)].sum())
        held = ~total
        weights = learn_weights(octave[held], pair_sum[held] / n[held], single_sum[held] / n[held], n[held], tokens, types)
        return pa.table({"data": pa.array([weights.tobytes()], pa.binary()), "tokens": [tokens], "types": [types]})

    def score(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({c: pa.array([], t) for c, t in scored})
        model = answers.filter(pc.equal(answers["part"], -1)).to_pylist()[0]
        weights = np.frombuffer(model["data"]).reshape(-1, 3)
        n, types = model["tokens"], model["types"]
        tokens = _tokens(block, folds)
        count, before, pair = _counts(tokens, answers.filter(pc.greater_equal(answers["part"], 0)))
        w = weights[_octave(before)]
        p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * count / max(n, 1) + w[:, 2] / (types + 1)
        base = (count + 0.1) / (n + 0.1 * (types + 1))
        rows, first, trains = tokens[:3]
        add = lambda x: np.add.reduceat(x, first[:-1])
        out = [~trains[first[:-1]], np.diff(first), add((count > 0).astype(np.int64)), np.full(len(first) - 1, n), add(np.log10(base)), add(np.log10(p))]
        return pa.table({"doc": rows["doc"], **{c: x for (c, _), x in zip(scored[1:], out, strict=True)}})

    doc = docs.schema[id_column].dataType.simpleString()
    scored = [("doc", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
    placed = by_id_range(docs, id_column, text_column, wanted)
    blocks = placed.groupBy("block")
    answers = blocks.applyInArrow(send_counts, SENT).groupBy("part").applyInArrow(_add_up, COUNTED)
    cells = blocks.cogroup(answers.groupBy("block")).applyInArrow(hold_out, "octave int, pair int, single int, n long, pair_sum double, single_sum long")
    summed = cells.groupBy("octave", "pair", "single").agg(*[F.sum(c).alias(c) for c in HELD_OUT.names[3:]])
    model = summed.groupBy().applyInArrow(learn, "data binary, tokens long, types long")
    sent = model.select(F.explode(F.sequence(F.lit(0), F.lit(wanted))).alias("block"), F.lit(-1).alias("part"), F.lit(0).alias("n"), "data", "tokens", "types")
    return blocks.cogroup(answers.unionByName(sent).groupBy("block")).applyInArrow(
        score, f"doc {doc}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by the model and by single-token counts."""
    return score_texts(read_documents(spark, folder), "doc_id", "text").withColumnRenamed("doc", "doc_id")
