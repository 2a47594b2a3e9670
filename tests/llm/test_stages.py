"""The stages that keep or repeat whole rows, on repeated rows and rows without an id, and the pipeline's encoder."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from tabwright.llm import mixing, pieces, simhash

SCHEMA = "doc_id long, text string, source string, row string, id string, size int"


def sentence(rng, n):
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(4000)) for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(1)
    texts = [sentence(rng, 60) for _ in range(30)]
    rows = [(5, texts[0], "s", "r", "i", 1)] * 30  # one document, delivered 30 times
    rows += [(None, t, "s", "r", "i", 1) for t in texts[1:6] for _ in range(3)]  # groups without any id
    rows += [(i, t, None, None, None, None) for i, t in enumerate(texts[6:], 10) for _ in range(2)]
    rows += [(3, texts[0], "t", "r", "i", 1), (None, None, None, None, None, None), (None, "", "s", "r", "i", 1)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    found = kept.collect()
    assert kept.columns == ["doc_id", "text", "source", "row", "id", "size"]
    assert sorted(r["text"] or "" for r in found) == sorted([*texts, ""])
    assert next(r["doc_id"] for r in found if r["text"] == texts[0]) == 3


def test_no_row_is_taken_more_than_twice(spark):
    rng = random.Random(2)
    rows = [(None if i % 2 else i % 50, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "b", None]), str(i), None, 1) for i in range(400)]
    taken = Counter(r["row"] for r in mixing.repeat_documents(spark.createDataFrame(rows, SCHEMA)).collect())
    assert max(taken.values()) == 2
    words = {r[3]: len(r[1].split()) for r in rows}
    assert sum(words[k] * n for k, n in taken.items()) == pytest.approx(1.5 * sum(words.values()), rel=0.1)


def test_texts_beyond_one_slice_encode_like_single_ones(monkeypatch):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(0, 30)) + rng.choice(["", " é日本", "\n\n  x"]) for _ in range(60)] + [None, ""]
    whole = pieces.encode_texts(pieces.installed_model(), pa.array(texts))
    monkeypatch.setattr(pieces, "SPLIT_BYTES", 50)
    assert pieces.encode_texts(pieces.installed_model(), pa.array(texts)).to_pylist() == whole.to_pylist()
    assert whole[60].as_py() is None and whole[61].as_py() == []
    assert pieces.encode_texts(pieces.installed_model(), pa.array([], pa.string())).to_pylist() == []
