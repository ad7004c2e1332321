"""Texts and columns that are odd but valid: no text at all, rare letters, clashing names, other row orders."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import decontamination, language, mixing, near_duplicates, personal_data, quality, sentence_dedup
from quarry.llm.bytetext import Block


def test_a_table_of_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, None, None)], "doc_id long, text string, source string")
    rows = quality.judge_documents(docs, ["doc_id"]).collect()
    assert [(r.n_words, r.n_dup_lines, r.kept) for r in rows] == [(0, 0, False)] * 3


def test_a_suspect_host_alone_decides(spark):
    # made-up hosts: "bad" has many documents with one mild failure, the others hardly any
    good = " ".join(f"word{i}" for i in range(40))
    mild = good + " ##" * 14
    rows = [(i, good, f"fine{i % 9}") for i in range(900)] + [(900, mild, "fine1"), (901, mild, "bad"), (902, good, "bad")]
    rows += [(1000 + i, mild if i % 2 else good, "bad") for i in range(100)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"])
    kept = {r.kept_columns.doc_id: r.kept for r in judged.collect()}
    assert (kept[900], kept[901], kept[902]) == (True, False, True)
    assert judged.where("kept_columns.doc_id in (900, 901)").select("n_soft", "host_blocked").distinct().count() == 1


@pytest.mark.parametrize("text", ["eins zwei drei vier fünf ſechs ſieben acht", "one two three four fıve six seven eight",
                                  "ONE TWO THREE FOUR FİVE SIX SEVEN EIGHT"])
def test_digits_spelled_with_rare_letters(text):
    assert personal_data.find_identifiers(text)[0] == {kind: [] for kind in personal_data.KINDS}
    _, found = personal_data.find_identifiers("call plus 1 " + text + " now")
    assert len(found["phone"]) == 1


def test_columns_with_clashing_names(spark, tmp_path):
    passage = " ".join(f"term{i}" for i in range(60))
    rows = [(1, passage, 1, 2, 3), (2, passage + " more", 1, 2, 3), (3, "something else " * 9, 1, 2, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad_id long, later_id int, bad_version long")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = decontamination.drop_contaminated(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and [r.doc_id for r in left.collect()] == [3]
    one_each = near_duplicates.keep_one_of_each_class(spark, docs, str(tmp_path))
    assert one_each.columns == docs.columns and sorted(r.doc_id for r in one_each.collect()) == [1, 3]


def test_the_language_of_a_text_does_not_depend_on_its_neighbours():
    rng = random.Random(1)
    texts = ["", "a", "ab", "é", *("".join(rng.choices("abc é ", k=rng.randint(0, 9))) for _ in range(200))]

    def features(order):
        data = [texts[i].encode() for i in order]
        limits = np.cumsum([0, *map(len, data)])
        return language.trigram_features(Block(np.frombuffer(b"".join(data), np.uint8), limits))

    order = list(range(len(texts)))
    rng.shuffle(order)
    assert (features(range(len(texts)))[order] == features(order)).all()


def test_every_labelled_language_is_learned(spark):
    letters = [chr(0x4E00 + i) for i in range(70)]
    rows = [(i, (letters[i % 70] + " ") * 12, f"x{i % 70}") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs, most_texts=700)
    found = language.predict_language(docs, model, ["lang"])
    assert found.where("lang = lang_pred").agg(F.countDistinct("lang")).first()[0] > 64


def test_partial_interrupted_and_short_benchmark_passages(spark):
    rng = random.Random(6)
    filler = lambda n: " ".join(f"filler{rng.randint(0, 300)}" for _ in range(n))
    item = [f"item{i}" for i in range(59)]
    short = [f"brief{i}" for i in range(9)]
    texts = {1: [filler(30), *item[17:42], filler(30)], 2: [*item[:20], "new", *item[20:40], "words", *item[40:]],
             3: [filler(12), *short, filler(3)], 4: [*short[:8], filler(40)], 5: [filler(20), *item[5:15], filler(80)],
             6: [filler(200)], 7: ["tiny words", filler(9)], 8: [" ".join(item) + " "] * 50}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, "tiny words")], "item_id long, text string")
    found = {(r.id, r.item_id): r.same_words for r in decontamination.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 1), (3, 2), (8, 1)}
    assert found[1, 1] == 25 and found[2, 1] == found[8, 1] == 59 and found[3, 2] == 9


def test_passages_without_marks_go_wherever_they_start(spark):
    """Every window of 50 words that an earlier text holds loses most of its words; other texts stay whole."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    passages = [[word() for _ in range(60)] for _ in range(40)]
    texts = [[word() for _ in range(rng.randint(0, 40))] + p + [word() for _ in range(rng.randint(0, 40))]
             for _ in range(2) for p in passages]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    left = {r.kept_columns.doc_id: set(r.text.split())
            for r in sentence_dedup.remove_repeated_sentences(docs, ["doc_id"]).collect()}
    assert all(left[i] == set(texts[i]) for i in range(40))
    gone = [sum(w not in left[40 + i] for w in p) for i, p in enumerate(passages)]
    assert min(gone) >= 20 and sum(gone) > 0.6 * 60 * len(passages)
    own = [w for i in range(40, 80) for w in set(texts[i]) - set(passages[i - 40]) if w not in left[i]]
    assert len(own) < 5 * 40  # at most the edge of a piece


def test_every_large_source_gets_its_share_whatever_its_name(spark):
    sizes = {"vast": 6000, "big": 1500, "mid": 1500, "small": 600, **{f"tiny{i}": 3 for i in range(30)}, None: 20}
    rows = [(i, "word " * 5, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs, ["doc_id"], {"source": mixing.Tempered(power=0.5, most=0.3)}, {"source": F.col("source")}, share=0.2)
    drawn = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("n")).collect()}
    weights = {s: n**0.5 for s, n in sizes.items()}
    expected = {s: min(0.3, weights[s] / sum(weights.values())) for s in ("vast", "big", "mid", "small")}
    assert set(drawn) == {*expected, "other"}
    total = sum(drawn.values())
    # what the few tokens of the rest can't give goes to no one
    assert drawn["vast"] / drawn["small"] == pytest.approx(expected["vast"] / expected["small"], rel=0.01)
    assert drawn["big"] == pytest.approx(drawn["mid"]) and total <= 0.2 * 5 * len(rows) * 1.001
