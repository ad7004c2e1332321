"""Restoring disguised words, and toxicity learned from invented labels."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block
from quarry.llm.deobfuscation import CODES, ORDER, Restorer, _lattice, character_counts, separated
from quarry.llm.toxicity import fit_toxicity, score_toxicity

PLAIN = "the cat sat on a mat and then went home to sleep near warm stones while rain fell over green hills".split()
MEAN = ["grobble", "snark", "florp"]  # made-up insults
DISGUISES = {"grobble": ["gr0bble", "g r o b b l e", "grooobble", "g.r.o.b.b.l.e"],
             "snark": ["sn4rk", "$nark", "s n a r k", "snaaaark"], "florp": ["fl0rp", "f-l-o-r-p", "f|orp", "florrrrp"]}


def _texts(seed: int, n: int, disguised: bool = False) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, toxic = rng.choices(PLAIN, k=rng.randint(5, 80)), int(i % 4 == 0)
        if toxic:
            insult = rng.choice(MEAN)
            words.insert(rng.randint(0, len(words)), rng.choice(DISGUISES[insult]) if disguised else insult)
        rows.append((seed * 10_000 + i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    texts = spark.createDataFrame(_texts(1, 400), "doc_id long, text string, toxic int")
    return fit_toxicity(texts.drop("toxic"), texts.select("doc_id", "toxic"), character_counts(texts))


def test_disguised_words_are_restored(model):
    for word, forms in DISGUISES.items():
        assert {model.restorer.restore(form) for form in forms} == {word}


def test_each_way_through_the_lattice_is_considered(model):
    def cost(way):
        state, total = 0, sum(price for _, price in way)
        for char in "".join(text for text, _ in way) + " ":
            code = ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0
            total += model.restorer.costs[state * CODES + code] if code or state else 0
            state = (state * CODES + code) % CODES ** (ORDER - 1) if code else 0
        return total

    for span in ["sn4rk", "1t", "c a 7", "w4rrm", "g0--1d", "ßa!1"]:
        best = min(itertools.product(*_lattice(span)), key=cost)
        assert model.restorer.restore(span) == "".join(text for text, _ in best)


def test_texts_are_restored_apart_from_each_other(model):
    texts = ["a sn4", "rk s n a r k", "", "k!", "snaaark"]
    data = "".join(texts).encode()
    block = model.restorer.restore_block(separated(Block(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))))
    got = [block.data[a:b].tobytes().decode()[:-1] for a, b in zip(block.limits, block.limits[1:])]
    assert got[1:3] == ["rk snark", ""] and got[4] == "snark" and got[0].startswith("a sn")


def test_new_texts_are_told_apart_disguised_or_not(spark, model):
    for disguised in (False, True):
        rows = spark.createDataFrame(_texts(2, 300, disguised), "doc_id long, text string, toxic int").repartition(3)
        result = score_toxicity(rows, model, ["doc_id", "toxic"])
        assert result.where("toxic != predicted or predicted != cast(score >= 0.5 as int)").count() == 0


def test_odd_rows(spark, model):
    texts = [(1, None), (2, ""), (3, " \n"), (4, "SNARK"), (5, "cat " * 30_000 + "sn4rk"), (6, "é" * 9000), (6, "é" * 9000), (None, "snark")]
    rows = spark.createDataFrame([(i, t, "clash", 2.0) for i, t in texts], "doc_id long, text string, lowered_text string, score double")
    got = score_toxicity(rows, model, ["doc_id"]).collect()
    assert sorted((r.doc_id or 0, r.predicted) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 0), (4, 1), (5, 1), (6, 0), (6, 0)]
    assert all(0 <= r.score <= 1 for r in got)


def test_labels_of_one_kind_and_no_texts(spark):
    texts = spark.createDataFrame(_texts(3, 20), "doc_id long, text string, toxic int")
    for docs in (texts, texts.limit(0)):
        labels = docs.select("doc_id", F.lit(0).alias("toxic"))
        one = fit_toxicity(docs, labels, character_counts(docs))
        assert score_toxicity(docs, one, ["doc_id"]).where("predicted = 1").count() == 0
