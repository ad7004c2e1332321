"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.functions import java_bucket, java_split, md5_unit, parse_mdy_time, split_terms, strip_quotes, trim_blanks
from quarry.functions.strings import glob_to_regex, is_plain_decimal


def _java_hash_bucket(s: str, n: int = 1000) -> int:
    """Brute-force String.hashCode over UTF-16 units, non-negative remainder."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % 2**32
    if h >= 2**31:
        h -= 2**32
    return h % n


def test_java_split_matches_string_split_rules(spark):
    rows = [("a,b,,",), (",a,,b",), ("",), (",,",), ("a",), (",",), ("a,,b,",)]
    df = spark.createDataFrame(rows, "s string").select("s", java_split("s", ",").alias("f"))
    got = {r.s: r.f for r in df.collect()}
    assert got["a,b,,"] == ["a", "b"]
    assert got[",a,,b"] == ["", "a", "", "b"]
    assert got[""] == [""]
    assert got[",,"] == []
    assert got[","] == []
    assert got["a,,b,"] == ["a", "", "b"]


def test_java_split_on_tab_and_space(spark):
    df = spark.createDataFrame([("x\t\ty\t\t",), ("  a  b  ",)], "s string")
    out = df.select(java_split("s", "\t").alias("t"), java_split("s", " ").alias("sp")).collect()
    assert out[0].t == ["x", "", "y"]
    assert out[1].sp == ["", "", "a", "", "b"]


@pytest.mark.parametrize("token,bucket", [
    ("free", 468), ("Free", 156), ("money", 552), ("meeting", 467),
    ("congratulations", 309), ("Aa", 112), ("BB", 112), ("", 0)])
def test_java_bucket_hand_cases(spark, token, bucket):
    assert spark.createDataFrame([(token,)], "t string").select(java_bucket("t")).first()[0] == bucket


def test_java_bucket_agrees_with_brute_force_on_odd_text(spark):
    # Made-up tokens: accents, emoji outside the basic plane, tabs and punctuation.
    tokens = ["é", "naïve", "😀", "a😀b", "𝔘𝔫𝔦", "tab\there", "\"quoted\"", "x" * 300, "日本語"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string").select("t", java_bucket("t").alias("b"))
    for r in df.collect():
        assert r.b == _java_hash_bucket(r.t), r.t


def test_md5_unit_matches_hashlib(spark):
    df = spark.createDataFrame([(i,) for i in (0, 1, 42, 123456789)], "k long")
    for r in df.select("k", md5_unit("5043", "k").alias("u")).collect():
        expected = int(hashlib.md5(f"5043:{r.k}".encode()).hexdigest()[:8], 16) / 2**32
        assert r.u == pytest.approx(expected, abs=1e-15)


@pytest.mark.parametrize("text,expected", [
    ("9/1/2014 0:01:00", "2014-09-01 00:01:00"),
    ("03/01/2025 01:02:03", "2025-03-01 01:02:03"),
    ("2/29/2024 23:59:59", "2024-02-29 23:59:59"),
    ("2/30/2014 0:00:00", None), ("13/1/2014 0:01:00", None), ("3/1/2025 25:00:00", None),
    ("3/1/25 0:02:44", None), ("2025-03-01 00:02:44", None), ("3/1/2025 1:02:03 PM", None),
    ("3/1/2025 1:02:60", None), ("n/a", None), ("", None), (None, None)])
def test_parse_mdy_time_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(F.date_format(parse_mdy_time("s"), "yyyy-MM-dd HH:mm:ss")).first()[0]
    assert got == expected


def test_parse_mdy_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("9/1/2014 0:01:00",)], "s string")
        assert df.select(F.unix_timestamp(parse_mdy_time("s"))).first()[0] == 1409529660
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_split_terms_hand_cases(spark):
    rows = [("the king's men and the king walked home",), ("The men sadly walked, and men sing",),
            ("the king is",), ("étion",), (",lead",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(split_terms("t")).collect()]
    assert got[0] == ["the", "king", "s", "men", "and", "the", "k", "walk", "home"]
    assert got[1] == ["The", "men", "sad", "walked", "and", "men", "sing"]
    assert got[2] == ["the", "k", "is"]
    assert got[3] == ["tion"]
    assert got[4] == ["lead"]


def test_strip_and_trim(spark):
    df = spark.createDataFrame([('"a""b"', " \tword\t ")], "q string, w string")
    r = df.select(strip_quotes("q").alias("q"), trim_blanks("w").alias("w")).first()
    assert r.q == "ab" and r.w == "word"


@pytest.mark.parametrize("text,ok", [("47.3710", True), ("-8.5", True), ("0.0", True), (".5", True),
                                     ("NaN", False), ("47,37", False), ("47.3x", False), ("", False), ("1e5", False)])
def test_plain_decimal(spark, text, ok):
    assert spark.createDataFrame([(text,)], "s string").select(is_plain_decimal("s")).first()[0] is ok


def test_glob_to_regex():
    import re
    rx = re.compile(glob_to_regex("a*"))
    assert rx.match("a_000.txt") and rx.match("ab_1.txt") and not rx.match("A_1.txt") and not rx.match("b.txt")


def test_trim_blanks_keeps_a_final_carriage_return(spark):
    df = spark.createDataFrame([("\t the \t",), ("the \r",), (" a b ",)], "s string")
    assert [r[0] for r in df.select(trim_blanks("s")).collect()] == ["the", "the \r", "a b"]
