"""The term matrix and the filter audit against plain loops over small made-up documents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from tabwright.llm import filter_audit, term_matrix

DOCS = "doc_id long, text string, lang string, row string, doc string, part int, digest int, word string"
LABELS = "doc_id long, quality int, toxic int"


def corpus():
    rng = random.Random(8)
    texts = []
    for _ in range(120):
        pool = [rng.choice(["w", "Ä", "X"]) + str(k) for k in range(rng.choice([40, 300]))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(rng.choice(pool) for _ in range(rng.choice([30, 120, 200]))))
        if rng.random() < 0.3:
            texts[-1] += rng.choice([" #", " |x", " LOUD" * 60])
    texts += texts[:20] + [texts[3]] * 15 + [None, None, "", " \n", "one", "é" * 50, "long " * 30_000]
    return [(i, t, rng.choice(["en", "de", None]), "r", "d", 1, None, "w") for i, t in enumerate(texts)]


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


@pytest.fixture(scope="module")
def rows():
    return corpus()


def test_matrix_holds_every_count(spark, rows):
    matrix = term_matrix.term_matrix(spark.createDataFrame(rows, DOCS), "text", ["doc_id"])
    dictionary = {r["term"]: r["word"] for r in matrix.dictionary.select("word", "term").collect()}
    every = sorted({w for r in rows for w in words(r[1])}, key=str.encode)
    assert [dictionary[i] for i in range(len(dictionary))] == every
    found = {}
    for shard in matrix.shards.collect():
        for i, row in enumerate(shard["rows"]):
            span = slice(shard["starts"][i], shard["starts"][i + 1])
            found[row["doc_id"]] = {dictionary[t]: n for t, n in zip(shard["terms"][span], shard["counts"][span], strict=True)}
    assert found == {r[0]: Counter(words(r[1])) for r in rows}


def brute_force(rows, labels):
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    documents = []
    for doc, text, lang, *_ in rows:
        text = text or ""
        n = words(text)
        failed = {
            "A": len(n) < 100,
            "B": 100 * len(set(n)) < 80 * len(n),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and d < doc for d, t, *_ in rows),
        }
        documents.append((lang or "", {f for f in failed if failed[f]}, *marks.get(doc, (False, False))))
    out = {}
    for part in {d[0] for d in documents}:
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = [d for d in documents if d[0] == part]
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                before = [d for d in documents if d[0] == part and f in d[1] and d[1] & set(order[: step - 1])]
                left = [d for d in left if f not in d[1]]
                unique = sum(d[0] == part and d[1] == {f} for d in documents)
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(before), unique, sum(d[2] for d in gone), sum(d[3] for d in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


def run(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return filter_audit.audited_documents(spark, folder).collect()


def test_every_order_and_step(spark, rows, scratch_dir):
    rng = random.Random(9)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(rows), 2)]
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = run(spark, scratch_dir, rows, labels)
    assert len(found) == 3 * 600
    assert {(r["part"], r["filter_order"], r["step"]): [r[c] for c in counts] for r in found} == brute_force(rows, labels)


def test_null_and_repeated_ids_pass_the_copy_filter(spark):
    rows = [(None, "a", "en"), (4, "a", "en"), (4, "a", "en"), (5, "a", "en"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = filter_audit.failed_filters(docs, "doc_id", "text", "lang").collect()
    assert sorted((r["doc"] or 0, r["E"]) for r in found) == [(0, False), (0, False), (4, False), (4, False), (5, True)]


def test_no_documents_give_no_rows(spark, scratch_dir):
    assert run(spark, scratch_dir, [], []) == []
