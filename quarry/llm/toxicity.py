"""Toxicity of texts whose insults may be disguised.

Disguised words are restored first (``deobfuscation``).  What is toxic is then learned from
labelled texts: words, and beginnings of words, that occur in toxic texts more often than chance
can explain.  One insult makes a long text toxic, so a text's score is the chance that at least
one of its words is an insult, not an average over its words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block, map_blocks
from quarry.llm.deobfuscation import Restorer, character_counts, separated
from quarry.session import RunTables
from quarry.sources.tables import read_table

_LETTERS = np.isin(np.arange(256), [*range(97, 123), *range(0x80, 256)])
_CONTINUES = np.isin(np.arange(256), np.arange(0x80, 0xC0))
#: Beginnings of words are looked at from 4 to 10 bytes on, beside whole words.
BEGINNINGS = range(4, 11)
_WHOLE = np.uint64(0x5851F42D4C957F2D)
_ANY_TEXT = np.uint64(1)  # stands for all texts among the features


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word of each text: text and number of the word; starts and ends of the numbered words."""
    edges = np.flatnonzero(np.diff(np.append(_LETTERS[block.data], False), prepend=False))
    starts, ends = edges[::2], edges[1::2]
    _, example, word = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
    rows = np.searchsorted(block.limits, starts, "right") - 1
    pairs = np.unique(rows * max(1, len(example)) + word)
    return pairs // max(1, len(example)), pairs % max(1, len(example)), starts[example], ends[example]


def _features(block: Block, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of their beginnings, with the number of the word."""
    data = np.append(block.data, np.uint8(32))
    words, hashes = [np.arange(len(starts))], [block.hashes(starts, ends) ^ _WHOLE]
    for size in BEGINNINGS:
        fits = np.flatnonzero(ends - starts > size)
        fits = fits[~_CONTINUES[data[starts[fits] + size]]]
        words.append(fits)
        hashes.append(block.hashes(starts[fits], starts[fits] + size))
    return np.concatenate(words), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Features of insults in ascending order, with the chance that a text holding one is toxic."""

    restorer: Restorer
    features: np.ndarray
    chances: np.ndarray
    base: float

    def with_insults(self, found: pa.Table, share: dict[int, float], least: float) -> ToxicityModel:
        """The model with those features added that make a text toxic with a chance above ``least``.

        ``found`` has texts by label in a sample that took ``share`` of each label."""
        toxic, clean = found["toxic"].to_numpy() / share[1], found["clean"].to_numpy() / share[0]
        chances = (toxic + self.base) / (toxic + clean + 1)
        chances = (chances - self.base) / (1 - self.base)  # beyond what any text has
        features = np.concatenate([self.features, found["feature"].to_numpy().view(np.uint64)[chances > least]])
        chances = np.concatenate([self.chances, chances[chances > least]])
        features, at = np.unique(features, return_index=True)
        return ToxicityModel(self.restorer, features, chances[at], self.base)

    def score(self, block: Block) -> np.ndarray:
        """The chance that each text of a lower-case block is toxic."""
        clean = np.full(block.n, math.log1p(-self.base))
        if len(self.features):
            block = self.restorer.restore_block(separated(block))
            rows, words, starts, ends = _words(block)
            word, hashes = _features(block, starts, ends)
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = self.features[at] == hashes
            chance = np.zeros(len(starts))  # a word counts by its strongest feature
            np.maximum.at(chance, word[hit], self.chances[at[hit]])
            insult = chance[words] > 0
            np.add.at(clean, rows[insult], np.log1p(-chance[words[insult]]))
        return -np.expm1(clean)


def fit_toxicity(docs: DataFrame, labels: DataFrame, counts: np.ndarray, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", toxic_texts: int = 5_000, clean_texts: int = 20_000) -> ToxicityModel:
    """Learn from about ``toxic_texts`` and ``clean_texts`` whole texts, drawn by a hash of ``key``.

    ``labels`` has the key and ``label``, 1 for toxic texts and 0 for others; equal texts count
    once.  ``counts`` are the corpus's character counts.  Without texts of both kinds every text
    gets the same score.
    """
    labels = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("toxic"))
    known = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    base = (known.get(1, 0) + 0.5) / (sum(known.values()) + 1)
    model = ToxicityModel(Restorer.fit(counts), np.zeros(0, np.uint64), np.zeros(0), base)
    if len(known) < 2:
        return model
    wanted = {1: toxic_texts, 0: clean_texts}
    share = {kind: min(1.0, most / known[kind]) for kind, most in wanted.items()}
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    chosen = labels.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    chosen = chosen.limit(2 * sum(wanted.values()))  # the draw gives about half of that at most

    tables = RunTables(docs.sparkSession, "toxicity")
    texts = docs.select(key, F.lower(text).alias("text")).where("text != ''").join(F.broadcast(chosen), key)
    texts = tables.store(texts.groupBy(F.xxhash64("text").alias("same")).agg(
        F.max("toxic").alias("toxic"), F.first("text").alias("text")).select("toxic", "text"), "texts")

    def features(block: Block) -> tuple[np.ndarray, list]:
        """Each feature with the number of texts that hold it and that the model does not call toxic yet."""
        unexplained = model.score(block) < 0.5
        block = model.restorer.restore_block(separated(block))
        rows, words, starts, ends = _words(block)
        rows, words = rows[unexplained[rows]], words[unexplained[rows]]
        word, hashes = _features(block, starts, ends)
        names, feature = np.unique(hashes, return_inverse=True)
        order = np.argsort(word, kind="stable")
        first, size = np.searchsorted(word[order], words), np.bincount(word, minlength=len(starts))[words]
        owner = np.repeat(np.arange(len(words)), size)
        at = order[first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)]
        once = np.unique(rows[owner] * max(1, len(names)) + feature[at]) % max(1, len(names))  # in each text
        n = np.bincount(once, minlength=len(names))
        names = np.append(names[n > 0], _ANY_TEXT)
        return np.zeros(len(names), np.int64), [names.view(np.int64), np.append(n[n > 0], unexplained.sum())]

    # Plain insults come first.  Words that only keep them company, as in copies of a toxic text,
    # then have no toxic texts left to their credit.
    for least in (0.9, 0.5):
        kinds = [map_blocks(texts.where(F.col("toxic") == kind), "text", ["toxic"], "feature long, n long", features)
                 for kind in (0, 1)]
        n_of = lambda kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0))
        name = f"features-{least}"
        found = tables.store(kinds[0].union(kinds[1]).groupBy("feature").agg(
            n_of(1).alias("toxic"), n_of(0).alias("clean")), name)
        any_text = found.where(F.col("feature") == int(_ANY_TEXT.view(np.int64))).first()
        n_toxic, n_clean = (any_text["toxic"], any_text["clean"]) if any_text else (0, 0)
        if n_toxic and n_clean:
            model = model.with_insults(_surprising(found, n_toxic / (n_toxic + n_clean)), share, least)
        tables.remove(name)
    tables.remove("texts")
    return model


def _surprising(found: DataFrame, usual: float) -> pa.Table:
    """Features in so many toxic texts as chance does not explain, if a share ``usual`` of all is toxic.

    Chernoff's bound gives the odds of one feature; all features tried count against it."""
    both = F.col("toxic") + F.col("clean")
    part = F.col("toxic") / both
    surprise = both * (part * F.log(part / usual)
                       + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - usual))).otherwise(0))
    needed = math.log(found.count() + 1) + math.log(20)
    return found.where(part > usual).where(surprise > needed).toArrow()


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).  Null texts count as empty."""
    def score(block: Block) -> tuple[None, list]:
        scores = np.clip(model.score(block), 0, 1)
        return None, [scores, (scores >= 0.5).astype(np.int32)]

    lowered = docs.select(*keep, F.lower(text).alias("lowered_text"))
    return map_blocks(lowered, "lowered_text", keep, "score double, predicted int", score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them are never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels, character_counts(docs))
    return score_toxicity(docs, model, ["doc_id", "held_out"])
