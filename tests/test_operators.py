"""Relational, ranking, text and profiling operators on small built rows."""

from __future__ import annotations

import random

import pytest

from quarry.operators.profiling import describe_numeric, field_count_profile
from quarry.operators.relational import build_lookup, cast_fields, drop_header, latest_by, parse_timestamps
from quarry.operators.sampling import random_split, train_validation_test
from quarry.operators.text import (
    file_chars,
    file_lines,
    file_stats,
    format_postings,
    forward_index,
    inverted_index,
    keep_listed_terms,
    load_stopwords,
    remove_stopwords,
    term_counts,
    tokenize_words,
)


def test_drop_header_drops_every_repeat_ignoring_case(spark):
    lines = spark.createDataFrame([(0, "movieId,title"), (1, "1,A"), (2, "MOVIEID,TITLE"), (3, "2,B")],
                                  "line_no long, line string")
    assert [r.line for r in drop_header(lines, "line", order_col="line_no").orderBy("line_no").collect()] == ["1,A", "2,B"]


def test_drop_header_per_file(spark):
    lines = spark.createDataFrame([(0, "f1", "date,data"), (1, "f1", "x"), (2, "f2", "date,data"), (3, "f2", "DATE,DATA"),
                                   (4, "f2", "y")], "line_id long, file_name string, line string")
    kept = drop_header(lines, "line", order_col="line_id", group_col="file_name")
    assert sorted(r.line for r in kept.collect()) == ["x", "y"]


def test_build_lookup_last_line_wins(spark):
    df = spark.createDataFrame([(1, 1, "First"), (2, 1, "Second"), (3, 2, None)], "line_no long, id long, title string")
    got = {r.id: r.title for r in build_lookup(df, "id", "title", "line_no").collect()}
    assert got == {1: "Second", 2: None}


def test_latest_by_breaks_time_ties_by_higher_value(spark):
    df = spark.createDataFrame([(7, 1, 3.0, 10), (7, 1, 4.0, 10), (7, 1, 5.0, 5), (8, 1, 2.0, 1)],
                               "u long, m long, rating double, at long")
    got = {(r.u, r.m): (r.rating, r.at) for r in latest_by(df, ["u", "m"], ["at", "rating"], ["rating", "at"]).collect()}
    assert got == {(7, 1): (4.0, 10), (8, 1): (2.0, 1)}


def test_describe_numeric_hand_case(spark):
    df = spark.createDataFrame([(40.0, -74.0), (40.2, -74.0), (41.0, -73.0), (41.2, -73.0)], "lat double, lon double")
    r = {x.column_name: x for x in describe_numeric(df, ["lat", "lon"]).collect()}["lat"]
    assert r["count"] == 4 and r.mean == pytest.approx(40.6)
    assert r.stddev_pop == pytest.approx(0.509902, abs=1e-6)
    assert r.stddev_samp == pytest.approx(0.588784, abs=1e-6)
    assert (r["min"], r["max"]) == (40.0, 41.2)


def test_describe_numeric_single_row_has_null_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    assert describe_numeric(df, ["x"]).first().stddev_samp is None


def test_field_count_profile(spark):
    df = spark.createDataFrame([(["a"],), (["a", "b"],), (["c"],), ([],)], "fields array<string>")
    assert {(r.fields, r.lines) for r in field_count_profile(df).collect()} == {(1, 2), (2, 1), (0, 1)}


def _index_fixture(spark):
    files = spark.createDataFrame([("d1", "the king's men and the king walked home"),
                                   ("d2", "The men sadly walked, and men sing")], "path string, text string")
    words = load_stopwords(spark.createDataFrame([(0, " the"), (1, "and\t"), (2, ""), (3, "the")],
                                                 "line_no long, line string"))
    return term_counts(tokenize_words(files)), words


def test_stopword_filters_partition_the_counts(spark):
    counts, words = _index_fixture(spark)
    keep = {(r.path, r.term, r.n) for r in keep_listed_terms(counts, words).collect()}
    drop = {(r.path, r.term, r.n) for r in remove_stopwords(counts, words).collect()}
    assert keep == {("d1", "and", 1), ("d1", "the", 2), ("d2", "and", 1)}
    assert drop == {("d1", "home", 1), ("d1", "k", 1), ("d1", "king", 1), ("d1", "men", 1), ("d1", "s", 1),
                    ("d1", "walk", 1), ("d2", "The", 1), ("d2", "men", 2), ("d2", "sad", 1), ("d2", "sing", 1),
                    ("d2", "walked", 1)}
    assert keep | drop == {(r.path, r.term, r.n) for r in counts.collect()}


def test_index_lines_in_both_directions(spark):
    counts, words = _index_fixture(spark)
    by_term = {r.term: r.line for r in format_postings(inverted_index(remove_stopwords(counts, words)), "term").collect()}
    assert by_term["men"] == "(men,(d1,1), (d2,2))"
    by_file = {r.path: r.line for r in format_postings(forward_index(keep_listed_terms(counts, words)), "path").collect()}
    assert by_file["d1"] == "(d1,(and,1), (the,2))"


def test_file_lines_chars_and_stats(spark):
    files = spark.createDataFrame([("a1", "x\ny\n"), ("a2", "p\r\nq"), ("a3", "one\n\nthree")], "path string, text string")
    stats = {r.path: (r.lines, r.chars) for r in file_stats(files).collect()}
    assert stats == {"a1": (2, 4), "a2": (2, 4), "a3": (3, 10)}
    lines = sorted((r.path, r.line_no, r.line) for r in file_lines(files).collect())
    assert lines == [("a1", 1, "x"), ("a1", 2, "y"), ("a2", 1, "p"), ("a2", 2, "q"),
                     ("a3", 1, "one"), ("a3", 2, ""), ("a3", 3, "three")]
    chars = [r.ch for r in file_chars(files.where("path = 'a2'")).orderBy("pos").collect()]
    assert chars == ["p", "\r", "\n", "q"]


def test_splits_are_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "key")
    a = {r.key: r.part for r in train_validation_test(df, ["key"], 11).collect()}
    b = {r.key: r.part for r in train_validation_test(df.repartition(13), ["key"], 11).collect()}
    assert a == b and len(a) == 5000
    shares = {p: sum(1 for v in a.values() if v == p) / 5000 for p in ("train", "validation", "test")}
    assert shares["train"] == pytest.approx(0.49, abs=0.03)
    assert shares["validation"] == pytest.approx(0.21, abs=0.03)
    assert shares["test"] == pytest.approx(0.30, abs=0.03)
    parts = random_split(df, [0.6, 0.4], 42, ["key"])
    ids = [set(r.key for r in p.collect()) for p in parts]
    assert not (ids[0] & ids[1]) and len(ids[0] | ids[1]) == 5000


def test_cast_and_time_parsing_strictness(spark):
    df = spark.createDataFrame([("1", "9/1/2014 0:01:00"), ("x", "")], "n string, t string")
    loose = cast_fields(df, {"n": "int"}, strict=False).collect()
    assert [r.n for r in loose] == [1, None]
    parsed = parse_timestamps(df.where("n = '1'"), "t").first().t
    assert parsed is not None
    with pytest.raises(Exception):
        cast_fields(df, {"n": "int"}, strict=True).collect()
    bad = spark.createDataFrame([("2/30/2014 0:00:00",)], "t string")
    with pytest.raises(Exception):
        parse_timestamps(bad, "t").collect()
    assert parse_timestamps(bad, "t", strict=False).first().t is None
