"""Removing passages of words that occur earlier in the corpus.

Every window of words picks the short word sequence in it with the smallest hash, its anchor, so equal
windows pick equal anchors. First only the anchors are compared across the corpus. Then repeated anchors are
extended both ways to the windows that picked them, and a window goes if an equal one starts
earlier. The union of such windows is the maximal repeat.

Documents lie in blocks by id. A block sends each hash once and gets one bit back for it, so a
passage that a third of all documents share costs one hash a block, and no task ever gathers its
occurrences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.blocks import SENT, by_id_range, range_count, received, replies, reply, send
from tabwright.llm.hashing import Words, gram_hashes, join_words, split_words, text_bytes, window_minima, word_hashes
from tabwright.llm.tables import read_documents

PASSAGE_WORDS = 20
ANCHOR_WORDS = 8


class Windows(NamedTuple):
    """A block's rows in order, their words, and for every window its start, anchor, anchor's place and content."""

    rows: pa.Table
    words: Words
    starts: np.ndarray
    anchors: np.ndarray
    places: np.ndarray
    runs: np.ndarray


def _windows(block: pa.Table, passage: int, anchor: int) -> Windows:
    block = block.sort_by([("doc", "ascending"), ("text", "ascending")])
    words = split_words(*text_bytes(block.column("text")))
    hashes = word_hashes(words)
    ends = np.repeat(words.first[1:], np.diff(words.first))
    starts = np.flatnonzero(np.arange(len(hashes)) + passage <= ends)
    grams = gram_hashes(hashes, anchor)
    places = window_minima(grams, passage - anchor + 1)[starts] if len(starts) else starts
    return Windows(block, words, starts, grams[places], places, gram_hashes(hashes, passage)[starts])


def _around_repeated_anchors(w: Windows, answers: pa.Table) -> np.ndarray:
    """The windows whose anchor another block has too, or this one at another place."""
    keys, inverse = np.unique(w.anchors, return_inverse=True)
    low, high = np.full(len(keys), len(w.words.starts)), np.full(len(keys), -1)
    np.minimum.at(low, inverse, w.places)
    np.maximum.at(high, inverse, w.places)
    return np.flatnonzero((replies(answers) | (high > low))[inverse])


def _in_other_blocks(sent: pa.Table) -> pa.Table:
    sent, hashes = received(sent)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return reply(sent, counts[inverse] > 1)


def _in_earlier_blocks(sent: pa.Table) -> pa.Table:
    sent, hashes = received(sent)
    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    return reply(sent, first[inverse] < np.arange(len(hashes)))


def remove_repeated_passages(
    docs: DataFrame, id_column: str, text_column: str, passage: int = PASSAGE_WORDS, anchor: int = ANCHOR_WORDS
) -> DataFrame:
    """(doc, n_words, n_removed, text) for every row of ``docs``.

    ``text`` has the kept words joined by single spaces. A word goes if it lies in a run of ``passage`` words
    that also starts earlier: at a smaller id, or further up in the same document. Runs are judged on
    the input. Ids are whole numbers; null ids come last, and rows with equal ids count in the order of their texts.
    Null and empty texts, and those shorter than a passage, lose nothing.
    """
    parts = range_count(docs.sparkSession)

    def send_anchors(key: tuple, block: pa.Table) -> pa.Table:
        return send(key[0].as_py(), np.unique(_windows(block, passage, anchor).anchors), parts)

    def send_runs(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        w = _windows(block, passage, anchor)
        return send(key[0].as_py(), np.unique(w.runs[_around_repeated_anchors(w, answers)]), parts)

    def remove(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        w = _windows(block, passage, anchor)
        near = _around_repeated_anchors(w, answers.filter(pc.equal(answers["about"], "anchors")))
        _, first, inverse = np.unique(w.runs[near], return_index=True, return_inverse=True)
        earlier = replies(answers.filter(pc.equal(answers["about"], "runs")))
        gone = w.starts[near][earlier[inverse] | (first[inverse] < np.arange(len(near)))]
        change = np.zeros(len(w.words.starts) + 1, np.int64)
        change[gone] += 1
        change[gone + passage] -= 1
        keep = np.cumsum(change[:-1]) == 0
        counts = np.diff(w.words.first)
        kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[w.words.first])
        return pa.table(
            {"doc": w.rows["doc"], "n_words": counts, "n_removed": counts - kept, "text": join_words(w.words, keep)}
        )

    blocks = by_id_range(docs, id_column, text_column).groupBy("block")
    anchors = blocks.applyInArrow(send_anchors, SENT).groupBy("part").applyInArrow(_in_other_blocks, SENT)
    runs = blocks.cogroup(anchors.groupBy("block")).applyInArrow(send_runs, SENT)
    found = runs.groupBy("part").applyInArrow(_in_earlier_blocks, SENT)
    answers = anchors.withColumn("about", F.lit("anchors")).unionByName(found.withColumn("about", F.lit("runs")))
    doc = docs.schema[id_column].dataType.simpleString()
    return blocks.cogroup(answers.groupBy("block")).applyInArrow(
        remove, f"doc {doc}, n_words long, n_removed long, text string"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to repeated passages, and the hash of what is kept."""
    kept = remove_repeated_passages(read_documents(spark, folder), "doc_id", "text")
    return kept.select(F.col("doc").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
