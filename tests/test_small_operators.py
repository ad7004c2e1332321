"""The smaller building blocks, on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from quarry.operators.relational import (
    filter_correct,
    filter_field_count,
    label_rows,
    project_fields,
    split_fields,
    with_once,
)
from quarry.sources.text import scan_csv, scan_tsv


def test_tsv_records_with_arity(spark):
    lines = spark.createDataFrame([(1, "a\tb\tc"), (2, "a\tb\t\t"), (3, "")], "line_id long, line string")
    df = scan_tsv(lines, ["x", "y", "z"], arity=3)
    assert [(r.line_id, r.x, r.z) for r in df.collect()] == [(1, "a", "c")]
    loose = scan_tsv(lines, ["x", "y", "z"]).orderBy("line_id").collect()
    assert [(r.x, r.y, r.z) for r in loose] == [("a", "b", "c"), ("a", "b", None), ("", None, None)]


def test_csv_records_with_and_without_quoting(spark):
    # Made-up catalog lines; the second title holds a comma and doubled quotes.
    lines = spark.createDataFrame([(1, '1,Plain (1990),Drama'), (2, '2,"Big, ""Red"" (1991)",War'), (3, 'x,Bad,')],
                                  "line_no long, line string")
    schema = StructType([StructField("movie_id", LongType()), StructField("title", StringType())])
    quoted = {r.line_no: (r.movie_id, r.title) for r in scan_csv(lines, schema).collect()}
    assert quoted == {1: (1, "Plain (1990)"), 2: (2, 'Big, "Red" (1991)'), 3: (None, "Bad")}
    plain = {r.line_no: r.title for r in scan_csv(lines, schema, quoting=False).collect()}
    assert plain[2] == '"Big'


def test_fields_projection_and_labels(spark):
    lines = spark.createDataFrame([("a,b,c",), ("d,e",)], "line string")
    fields = filter_field_count(split_fields(lines, "line", ","), "fields", 3)
    got = project_fields(fields, "fields", {"first": 0, "third": 2}).collect()
    assert [(r.first, r.third) for r in got] == [("a", "c")]
    labelled = label_rows(lines, 1.0)
    assert labelled.schema["label"].dataType == DoubleType() and labelled.first().label == 1.0
    scored = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "label double, prediction double")
    assert filter_correct(scored).count() == 1


def test_with_once_keeps_rows_and_values(spark):
    df = spark.createDataFrame([("a b",), ("",)], "t string")
    out = with_once(df, "parts", F.split("t", " ")).where(F.size("parts") > 0).collect()
    assert [r.parts for r in out] == [["a", "b"], [""]]
