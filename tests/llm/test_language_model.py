"""The mixed word-pair model against a plain version with unrounded held-out probabilities."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import blocks, language_model
from tabwright.llm.blocks import send, unpack

END, START = object(), object()


def plain_scores(texts: dict[int, str]) -> dict[int, float]:
    """log10 probability of each text; all weights are learnt on single training tokens, each left out in turn."""
    tokens = {i: [START, *t.split(), END] for i, t in texts.items()}
    pairs = {i: list(zip(t, t[1:])) for i, t in tokens.items()}
    training = [p for i, ps in pairs.items() if zlib.crc32(str(i).encode()) % 10 for p in ps]
    pair, single = Counter(training), Counter(b for _, b in training)
    single_of = lambda w: single[END if w is START else w]
    n, v = len(training), len(single)
    octave = lambda w: single_of(w).bit_length()

    held = defaultdict(list)
    for a, b in training:
        held[octave(a)].append(((pair[a, b] - 1) / max(single_of(a) - 1, 1), (single[b] - 1) / (n - 1), 1 / (v + 1)))
    weights = {}
    for o, rows in held.items():
        w = [1 / 3] * 3
        for _ in range(language_model.EM_STEPS):
            shares = [0.0] * 3
            for p in rows:
                total = sum(x * y for x, y in zip(w, p))
                shares = [s + x * y / total for s, x, y in zip(shares, w, p)]
            w = [s / len(rows) for s in shares]
        weights[o] = w
    rare = weights[min(weights)]
    weights[0] = [0.0, *(x / sum(rare[1:]) for x in rare[1:])]

    def chance(a, b):
        x, y, z = weights.get(octave(a), [0.0, 0.5, 0.5])
        return x * pair[a, b] / max(single_of(a), 1) + y * single[b] / n + z / (v + 1)

    return {i: sum(math.log10(chance(a, b)) for a, b in ps) for i, ps in pairs.items()}


def test_scores_equal_the_plain_version(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(600)]
    usual = {w: rng.choices(vocabulary, [1 / (i + 1) for i in range(600)], k=3) for w in vocabulary}
    texts = {}
    for i in range(250):
        words = [rng.choice(vocabulary)]
        while len(words) < 5 + i % 60:
            words.append(rng.choice(usual[words[-1]]) if rng.random() < 0.6 else rng.choices(vocabulary, [1 / (j + 1) for j in range(600)])[0])
        texts[i] = " ".join(words)
    texts |= {250: "", 251: "never seen words", 252: "w1"}
    found = language_model.score_texts(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), "doc_id", "text")
    # Held-out probabilities are averaged over small steps, which moves the scores by less than a thousandth.
    assert {r["doc"]: r["score"] for r in found.collect()} == pytest.approx(plain_scores(texts), rel=1e-3)


def test_long_hash_ranges_are_added_up_in_little_memory():
    rng = np.random.default_rng(5)
    every = np.unique(rng.integers(2**40, 2**62, 1_500_000, dtype=np.uint64) >> np.uint64(8) << np.uint64(8))
    keys = [np.sort(rng.choice(every, 100_000, replace=False)) for _ in range(20)]
    counts = [rng.integers(0, 400, len(k)) for k in keys]
    sent = pa.concat_tables([send(i, k, 1, n) for i, (k, n) in enumerate(zip(keys, counts))])
    tracemalloc.start()
    found = language_model._add_up(sent)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    totals = np.zeros(len(every), np.int64)
    for k, n in zip(keys, counts):
        totals[np.searchsorted(every, k)] += n
    for row, k in zip(found.to_pylist(), keys, strict=True):
        assert (unpack(row["data"], row["n"]) == totals[np.searchsorted(every, k)]).all()
    single = (every & np.uint64(2**8)).astype(bool)
    assert found["tokens"].to_pylist() == [totals[single].sum()] + [0] * 19
    assert found["types"].to_pylist() == [(totals[single] > 0).sum()] + [0] * 19
    assert peak < 40 * sum(map(len, keys))


def test_messages_follow_the_texts_and_not_the_partitions(spark, monkeypatch):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(300)}" for _ in range(40))) for i in range(400)], "doc_id long, text string")
    messages = spark.sparkContext.accumulator(0)

    def counted(*args):
        sent = send(*args)
        messages.add(sent.num_rows)
        return sent

    monkeypatch.setattr(language_model, "send", counted)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2_000)
    before, scores, sent = spark.conf.get("spark.sql.shuffle.partitions"), [], []
    try:
        for partitions in (4, 30):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append({r["doc"]: r["score"] for r in language_model.score_texts(docs, "doc_id", "text").collect()})
            sent.append(messages.value - sum(sent))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1], rel=1e-9) and len(scores[0]) == 400
    assert sent[0] == sent[1] > 0
