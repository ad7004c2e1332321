"""Removal of passages that repeat across documents, by sliding runs of sentences.

A sentence ends with a full stop, question or exclamation mark, or with its line.  One of more than
25 words is cut where its words say so, at the smallest hash of its surroundings, so that copies of
a passage are cut alike wherever they start.  From each sentence, and up to each sentence, goes the
shortest run that has two sentences and 20 words.  Every run is hashed and all runs are joined
across the corpus.  Where a run has occurred before, by document id and place, all its sentences
go.  Any repeated passage of two sentences and 20 words is therefore removed whole, but for the
part of a sentence at its edges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block, blocks, map_blocks, mix, powers
from quarry.session import stored
from quarry.sources.tables import read_table

RUN_SENTENCES = 2
RUN_WORDS = 20
LONGEST_SENTENCE = 25
#: A cut is at the smallest hash of three words among as many places to each side.
CUT_REACH = 4
NO_ID = -(1 << 63)
_ENDS = np.isin(np.arange(256), list(b".!?"))


def content_cuts(block: Block, words: np.ndarray) -> np.ndarray:
    """Which words of a block, given their hashes, may start a new piece of a long sentence."""
    limits, rows = block.words[2], block.word_rows
    n = len(words)
    padded = np.append(words, np.zeros(2, np.uint64))
    keys = mix(padded[:n] + mix(padded[1 : n + 1] + mix(padded[2 : n + 2])))
    inside = np.arange(n) + 2 < limits[1:][rows]  # the three words are of one text
    cut = inside.copy()
    for back in range(1, CUT_REACH + 1):
        same = (rows[back:] == rows[:-back]) & inside[back:] & inside[:-back]
        cut[back:] &= ~same | (keys[back:] < keys[:-back])  # the first of equals
        cut[:-back] &= ~same | (keys[:-back] <= keys[back:])
    return cut


class Sentences:
    """The sentences of a block and every run of them that is compared."""

    def __init__(self, block: Block):
        starts, ends, limits = block.words
        n = len(starts)
        lines = np.append(0, np.cumsum(block.data == 10))
        last = _ENDS[block.data[ends - 1]] | np.append(lines[starts[1:]] > lines[ends[:-1]], True)[:n]
        last[limits[1:][limits[1:] > 0] - 1] = True
        first = np.append(True, last[:-1])[:n]
        words = block.hashes(starts, ends)
        lengths = np.diff(np.append(np.flatnonzero(first), n))
        first |= np.repeat(lengths > LONGEST_SENTENCE, lengths) & content_cuts(block, words)
        place = np.arange(n) - np.maximum.accumulate(np.where(first, np.arange(n), 0))
        first |= place % LONGEST_SENTENCE == 0
        #: index of each sentence's first word, with the number of words at the end
        self.words = np.append(np.flatnonzero(first), n)
        self.starts = starts[self.words[:-1]]
        self.limits = np.searchsorted(self.words[:-1], limits)
        rows = np.repeat(np.arange(block.n), np.diff(self.limits))
        at = np.arange(len(rows))
        forward = np.maximum(np.searchsorted(self.words, self.words[:-1] + RUN_WORDS), at + RUN_SENTENCES)
        backward = np.minimum(np.searchsorted(self.words, self.words[1:] - RUN_WORDS, "right") - 1,
                              at + 1 - RUN_SENTENCES)
        ahead = forward <= self.limits[1:][rows]
        behind = backward >= self.limits[:-1][rows]
        size = len(rows) + 1
        runs = np.unique(np.concatenate([at[ahead] * size + forward[ahead], backward[behind] * size + at[behind] + 1]))
        self.first, self.end = runs // size, runs % size
        self.rows = rows[self.first]
        up, down = powers(n + 1)
        total = np.append(np.uint64(0), np.cumsum(words * up[:n]))
        a, b = self.words[self.first], self.words[self.end]
        self.hashes = mix((total[b] - total[a]) * down[a])


def _runs(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each different run of each text."""
    found = Sentences(block)
    once = np.unique(mix(found.hashes + found.rows.astype(np.uint64)), return_index=True)[1]
    return found.rows[once], [found.hashes[once].view(np.int64)]


def _clean(batches):
    names = ["kept_columns", "text", "n_sentences", "n_removed"]
    for batch in batches:
        for at, end, block in blocks(batch["text"]):
            found = Sentences(block)
            gone = batch["gone"].slice(at, end - at)
            counts = np.diff(gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum(), prepend=0)
            listed = gone.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            pairs = np.sort(mix(listed + np.repeat(np.arange(block.n), counts).astype(np.uint64)))
            keys = mix(found.hashes + found.rows.astype(np.uint64))
            hit = np.ones(len(keys), bool)
            hit[np.unique(keys, return_index=True)[1]] = False  # repeats within a text
            if len(pairs):
                hit |= pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] == keys
            cover = np.zeros(len(found.starts) + 1, np.int64)
            np.add.at(cover, found.first[hit], 1)
            np.add.at(cover, found.end[hit], -1)
            removed = np.cumsum(cover)[:-1] > 0
            # a sentence goes with the white space up to the next one of its text
            stops = np.append(found.starts[1:], len(block.data))
            final = found.limits[1:][np.diff(found.limits) > 0] - 1
            stops[final] = block.limits[1:][np.diff(found.limits) > 0]
            edges = np.zeros(len(block.data) + 1, np.int8)
            np.add.at(edges, found.starts[removed], 1)
            np.add.at(edges, stops[removed], -1)
            keep = np.cumsum(edges, dtype=np.int8)[:-1] == 0
            offsets = np.append(0, np.cumsum(keep))[block.limits].astype(np.int32)
            text = pa.StringArray.from_buffers(block.n, pa.py_buffer(offsets), pa.py_buffer(block.data[keep]))
            yield pa.RecordBatch.from_arrays(
                [batch["kept_columns"].slice(at, end - at), text, pa.array(np.diff(found.limits)),
                 pa.array(block.sums(removed, found.limits))], names=names)


def remove_repeated_sentences(docs: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the sentences that an earlier one holds in a run.

    Returns ``kept_columns`` (a struct of the columns ``keep``), ``text``, ``n_sentences`` and
    ``n_removed``.  A null text comes back empty.  Rows that share an id, or have none, count as
    one document, which keeps what it holds first; documents without an id come first of all.
    """
    docs = docs.select(F.struct(*keep).alias("kept_columns"), F.col(text).alias("text"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"))
    runs = stored(map_blocks(docs, "text", ["id"], "run long", _runs), "runs")
    shared = stored(runs.groupBy("run").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                    .where("first_id < last_id").select("run", "first_id"), "shared")
    gone = (runs.join(shared, "run").where("id != first_id")
            .groupBy("id").agg(F.collect_list("run").alias("gone")))
    kind = docs.select("kept_columns").schema["kept_columns"].dataType.simpleString()
    return (docs.join(gone, "id", "left").select("kept_columns", "text", "gone")
            .mapInArrow(_clean, f"kept_columns {kind}, text string, n_sentences long, n_removed long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many sentences went."""
    found = remove_repeated_sentences(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("kept_columns.doc_id", "text", "n_sentences", "n_removed")
