"""Corpus operators against brute force, exact round trips and held-out texts, odd rows included."""

from __future__ import annotations

import contextlib
import io
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tabwright.llm import language_model, line_dedup, mixing, passages, pieces, quality, sharding, simhash, url_filter, winnowing

SCHEMA = "doc_id long, text string, source string, row string, doc string, found int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: random words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    texts = ["\n".join(sentence(rng, rng.randint(3, 40)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    shared = "\n".join(sentence(rng, 12) for _ in range(4))
    texts += [t + "\n" + shared for t in texts[:10]] + texts[10:15]
    texts += [texts[20].replace("a", "b", 1), texts[21] + " end", sentence(rng, 9000), "x y " * 60]
    texts += [None, None, "", " \n\t ", "one", "é ü\n日本 語", "a b"]
    return [(i, t, None if i % 11 == 0 else f"s{i % 3}", "kept", "too", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_shards_are_even_and_whole(docs, corpus, empty):
    rows = sharding.assign_shards(docs, "doc_id", "text", 4).collect()
    assert sorted(r["id"] for r in rows) == [d[0] for d in corpus]
    text = {d[0]: d[1] for d in corpus}
    placed = {}
    for r in rows:
        assert placed.setdefault(text[r["id"]], r["shard"]) == r["shard"]
        assert r["size"] == len((text[r["id"]] or "").encode()) + 16
    for s in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert sharding.assign_shards(empty, "doc_id", "text", 4).count() == 0


def test_smallest_capacity_equals_brute_force():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(0, 30) for _ in range(rng.randint(1, 12))]
        shards = rng.randint(1, 5)
        fits = [c for c in range(max(sizes), sum(sizes) + 1) if sharding.cut(sizes, c)[-1] < shards]
        assert sharding.smallest_capacity(sizes, shards) == fits[0]


def test_repeated_lines_go(docs, corpus, empty):
    seen, want = set(), {}
    for i, text, *_ in corpus:
        lines = (text or "").split("\n")
        full = [k for k, x in enumerate(lines) if x.strip()]
        gone = set()
        for a, b in ((a, b) for a in range(len(full)) for b in range(a + 1, min(a + 3, len(full)) + 1)):
            run = tuple(lines[k].strip(" ") for k in full[a:b])
            short = len(run) < 3 and sum(map(len, run)) < 100
            if short and len(run) < len(full):
                continue
            if (short, run) in seen:
                gone |= set(full[a:b])
            seen.add((short, run))
        want[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want
    assert any(want[i] != t for i, t, *_ in corpus)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_long_lines_and_short_documents_are_runs(spark):
    long, other = "a b c d e f " * 9, "g h i j k l " * 9
    texts = [f"menu\n{long}\nend", f"menu\nnew\n{long}", "menu\nhello", "menu\nhello", "menu", f"{other}\nby me", f"x\n{other}\nby me\ny"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table).collect()}
    assert found == dict(enumerate(texts)) | {1: "menu\nnew", 3: "", 6: "x\ny"}


def test_repeated_passages_go(docs, corpus, empty):
    seen, want = set(), {}
    for i, text, *_ in corpus:
        w = words(text)
        keep = [True] * len(w)
        for a in range(len(w) - 19):
            run = tuple(w[a : a + 20])
            if run in seen:
                keep[a : a + 20] = [False] * 20
            seen.add(run)
        want[i] = (len(w), keep.count(False), " ".join(x for x, k in zip(w, keep) if k))
    rows = passages.remove_repeated_passages(docs, "doc_id", "text").collect()
    assert {r["doc"]: tuple(r)[1:] for r in rows} == want
    assert passages.remove_repeated_passages(empty, "doc_id", "text").count() == 0


def test_mixture_meets_targets(docs, corpus, empty):
    size = Counter()
    for _, text, source, *_ in corpus:
        size[source] += len(words(text))
    targets = {s: n * share for (s, n), share in zip(sorted(size.items(), key=str), (0.4, 1.0, 1.6, 2.5))}
    rows = mixing.mix(docs, targets).collect()
    assert Counter(rows) == Counter(mixing.mix(docs, targets).collect())
    for s, target in targets.items():
        sizes = [r["size"] for r in rows if r["source"] == s and r["size"]]
        taken = sum(r["size"] * r["copies"] for r in rows if r["source"] == s)
        assert abs(taken - min(target, 2 * size[s])) <= sorted(sizes)[len(sizes) // 2]
    assert {r["copies"] for r in rows} <= {0, 1, 2}
    assert mixing.mix(empty, targets).count() == 0
    assert set(mixing.repeat_documents(docs).columns) == set(docs.columns)


def test_mixture_with_a_very_long_document_meets_targets(spark):
    texts = [(s, "a b c d e " * (200 if i == 0 else 2)) for s in range(12) for i in range(301)]
    table = spark.createDataFrame([(i, t, f"s{s}") for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string")
    targets = {f"s{s}": 4000 * (0.9 if s % 2 else 1.1) for s in range(12)}
    taken = Counter()
    for r in mixing.mix(table, targets).collect():
        taken[r["source"]] += r["size"] * r["copies"]
    assert all(abs(taken[s] - target) <= 10 for s, target in targets.items())


def test_targets_share_the_excess():
    targets = mixing.weighted_targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2)
    assert targets["a"] == 20 and math.isclose(sum(targets.values()), 315) and max(targets.values()) <= 200


def test_urls(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x"), ("allow", "b.a.com", "/x/y/")]
    urls = {
        "http://A.com/xyz?q": "a.com/x", "https://b.a.com/x/y/z": "b.a.com/x/y/", "http://b.a.com/x/yy": "a.com/x", "http://c.com/#": "com/",
        "http://c.com": None, "http://acom/": None, "a.com/x": None, None: None, "": None,
    }
    pages = spark.createDataFrame([(u, 1, "r") for u in urls], "url string, row int, rule string")
    rows = url_filter.judge_urls(pages, "url", rules, "allow").collect()
    assert {r["row"]["url"]: r["rule"] for r in rows} == urls
    assert url_filter.filter_pages(pages, rules=rules).count() == 7


def test_quality_measures(docs, corpus, empty):
    rows = {r["doc"]: r for r in quality.judge_documents(docs).collect()}
    for i, text, *_ in corpus:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = Counter(zip(w, w[1:], w[2:]))
        repeat = {k + j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(3)}
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeat),
        )
        assert r["base_failed"] == (len(w) < 50 or 2 * len(repeat) > len(w))
    assert quality.judge_documents(empty).count() == 0


def test_boilerplate_goes_but_copies_stay(spark):
    rng = random.Random(5)
    menu = "home about contact terms " * 12
    own = [(i, menu + "\n" + sentence(rng, 70), "a") for i in range(8)]
    thin = [(i, menu + "\n" + sentence(rng, 8), "a") for i in range(8, 12)]
    copied = sentence(rng, 80)
    copies = [(i, f"{copied}\n{sentence(rng, 60)}\ncopy {i}" if i == 12 else f"{copied}\n{own[0][1][-200:]}\ncopy {i}", "b") for i in range(12, 22)]
    table = spark.createDataFrame(own + thin + copies, "doc_id long, text string, source string")
    rows = {r["doc"]: r["boilerplate"] for r in quality.judge_documents(table, line_limit=5).collect()}
    assert all(rows[i] for i in range(12)) and not any(rows[i] for i in range(12, 22))
    kept = {r["doc_id"]: r["text"] for r in quality.keep_good_documents(table, line_limit=5).collect()}
    assert all("terms" not in kept.get(i, "") for i in range(12))


def test_templates_of_several_lines_are_boilerplate(spark):
    rng = random.Random(6)
    template = "\n".join(sentence(rng, 40) for _ in range(3))
    pages = [(i, f"{template}\n{sentence(rng, 30)}", "a") for i in range(12)]
    full = [(i, f"{template}\n" + "\n".join(sentence(rng, 35) for _ in range(6)), "a") for i in range(12, 20)]
    table = spark.createDataFrame(pages + full, "doc_id long, text string, source string")
    rows = {r["doc"]: r for r in quality.judge_documents(table, line_limit=5).collect()}
    assert all(len(r["boilerplate"]) == 3 for r in rows.values())
    assert {i for i, r in rows.items() if r["kept"]} == set(range(12, 20))


def test_groups_of_copies_count_once(spark):
    rng = random.Random(7)
    line = sentence(rng, 20)
    pages = [f"{line}\n{sentence(rng, 60)}" for _ in range(10)]
    copied = [sentence(rng, 30) for _ in range(3)]
    edited = []
    for i in range(40):
        changed = [x.split() for x in copied]
        changed[i % 3][rng.randrange(30)] = f"edit{i}"
        edited.append("\n".join(" ".join(x) for x in changed))
    rows = [(i, t, "a") for i, t in enumerate(pages + pages[:1] * 50)] + [(100 + i, t, "b") for i, t in enumerate(edited)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc"]: r["boilerplate"] for r in quality.judge_documents(table, line_limit=8).collect()}
    assert all(len(found[i]) == 1 for i in range(60)) and not any(found[100 + i] for i in range(40))


def test_boilerplate_is_a_share_of_the_source(spark):
    rng = random.Random(8)
    menu, rare = sentence(rng, 10), sentence(rng, 12)
    small = [(i, f"{menu}\n{sentence(rng, 60)}", "small") for i in range(20)]
    large = [(i, f"{rare if i < 120 else menu}\n{sentence(rng, 60)}", "large") for i in range(100, 1300)]
    table = spark.createDataFrame(small + large, "doc_id long, text string, source string")
    found = {r["doc"]: r["boilerplate"] for r in quality.judge_documents(table, line_share=0.05).collect()}
    assert {i for i, lines in found.items() if lines} == {*range(20), *range(120, 1300)}


def brute_groups(prints: dict[int, int], most: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_near_duplicates(docs, corpus, empty):
    prints = {}
    for i, text, *_ in corpus:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc"]: r["component"] for r in rows} == brute_groups(prints, 4)
    assert simhash.keep_one_of_each_group(docs).count() == len(set(brute_groups(prints, 4).values()))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_close_fingerprints_share_a_key():
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(1500)]
    others = [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for v in values]
    found = []
    for side in (values, others):
        row, key = simhash.search_keys(np.array(side, np.uint64))
        found.append(set(zip(row.tolist(), key.tolist())))
    assert {r for r, _ in found[0] & found[1]} == set(range(1500))


def test_search_keys_are_not_broadcast(spark):
    # There are a hundred keys for each fingerprint, so their number says nothing about what fits in memory.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        simhash.similar_fingerprints(spark.range(3).select(F.col("id").alias("fingerprint"))).explain()
    assert "SortMergeJoin" in out.getvalue() and "Broadcast" not in out.getvalue()


def test_shared_bytes_share_a_fingerprint(docs, empty):
    rng = random.Random(4)
    shared = sentence(rng, 40)[: winnowing.GRAM_BYTES + winnowing.WINDOW - 1]
    texts = [sentence(rng, 50) + shared + sentence(rng, 30), sentence(rng, 9) + shared, shared[:20], "", None, "é"]
    hashes, places, first = winnowing.winnow_texts(pa.array(texts))
    kept = [set(hashes[a:b].tolist()) for a, b in zip(first, first[1:])]
    assert kept[0] & kept[1] and [len(k) for k in kept[2:]] == [1, 0, 0, 1]
    assert all(0 <= p < len(texts[0]) for p in places[: first[1]])
    assert docs.select(winnowing.winnow("text")["hashes"]).count() == docs.count()
    assert empty.select(winnowing.winnow("text")).collect() == []


def test_language_model(spark, docs, corpus, empty):
    rows = {r["doc"]: r for r in language_model.score_texts(docs, "doc_id", "text").collect()}
    tokens = {i: [w.lower() if w.isascii() else w for w in words(t)] + [None] for i, t, *_ in corpus}
    counts = Counter(w for i, t in tokens.items() if not rows[i]["held_out"] for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(w in counts for w in t), n)
        assert math.isclose(rows[i]["base_score"], sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t), rel_tol=1e-9)
    assert language_model.score_texts(empty, "doc_id", "text").count() == 0
    rng = random.Random(6)
    follow = {w: [rng.choice("abcdefgh") for _ in range(2)] for w in "abcdefgh"}
    chains = []
    for i in range(200):
        w = [rng.choice("abcdefgh")]
        while len(w) < 30:
            w.append(rng.choice(follow[w[-1]]))
        chains.append((i, " ".join(w)))
    held = language_model.score_texts(spark.createDataFrame(chains, "doc_id long, text string"), "doc_id", "text").where("held_out").collect()
    assert held and all(r["score"] > r["base_score"] for r in held)


def test_pieces_equal_the_library_and_come_back(docs, corpus, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_model(path)
    texts = [d[1] for d in corpus] + ["  def f(x):\n\n    return  x ", "🙂 ok", "internationalization 1,000.50", "a" * 70, "<s> <0x0A>"]
    ids = pieces.encode_texts(model, pa.array(texts))
    assert ids.to_pylist() == [None if t is None else library.encode(t) for t in texts]
    assert pieces.decode_ids(model, ids).to_pylist() == texts
    rows = pieces.encode_documents(docs, "doc_id", "text", model).collect()
    assert {r["doc"]: r["decoded"] for r in rows} == {d[0]: d[1] for d in corpus}
    assert pieces.encode_documents(empty, "doc_id", "text", model).count() == 0


def test_long_batches_are_encoded_a_few_texts_at_a_time(monkeypatch):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(0, 200)) for _ in range(300)] + [None, ""]
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    monkeypatch.setattr(pieces, "ENCODED_BYTES", 20_000)
    monkeypatch.setattr(pieces, "DECODED_IDS", 5_000)
    monkeypatch.setattr(pieces, "CACHED_WORDS", 1_000)
    found = list(pieces.encode_batches(model, iter([pa.record_batch([pa.array(range(302)), pa.array(texts)], ["doc", "text"])])))
    assert all(sum(len(x or "") for x in b["decoded"].to_pylist()) <= 20_000 and len(b["ids"].flatten()) <= 5_000 for b in found)
    rows = [r for b in found for r in b.to_pylist()]
    assert [(r["doc"], r["decoded"]) for r in rows] == list(enumerate(texts))
    assert [r["ids"] for r in rows] == pieces.encode_texts(model, pa.array(texts)).to_pylist()


def test_text_columns_are_encoded_and_decoded(spark, docs, corpus):
    model = spark.sparkContext.broadcast(pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))
    rows = docs.select("doc_id", pieces.decode(pieces.encode("text", model), model).alias("text")).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == {d[0]: d[1] for d in corpus}
