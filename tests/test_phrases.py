"""Phrase look-up against a plain search over each file's terms."""

from __future__ import annotations

import random

from quarry.operators.text import phrase_hits


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = {f"f{i}": rng.choices("aa ab Aa b".split(), k=rng.randint(0, 60)) for i in range(30)}
    phrases = ["aa", "aa aa", "ab b", "aa aa aa", "Aa b ab aa", "none here", "", "aa aa"]
    expected = []
    for phrase in set(phrases) - {""}:
        terms = phrase.split(" ")
        for path, words in texts.items():
            places = [i for i in range(len(words)) if words[i : i + len(terms)] == terms]
            if places:
                expected.append((phrase, path, len(places), places[0]))
    files = spark.createDataFrame([(p, ", ".join(w)) for p, w in texts.items()] + [("null", None)], "path string, text string")
    got = phrase_hits(files, spark.createDataFrame([(p,) for p in phrases], "phrase string"))
    assert got.columns == ["phrase", "path", "hits", "first_pos"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert phrase_hits(files, spark.createDataFrame([], "phrase string")).count() == 0


def test_a_short_list_from_a_long_table_is_sent_to_the_texts(spark):
    """No run of terms is shuffled before it is known to be a phrase, so a common one fills no task."""
    files = spark.range(3000).selectExpr("cast(id as string) as path", "concat('of the ', id % 3) as text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        found = phrase_hits(files, files.selectExpr("substring(text, 1, 6) as phrase"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.where("phrase = 'of the' and hits = 1 and first_pos = 0").count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
