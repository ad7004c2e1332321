"""Results that must not depend on how Spark plans or deals out the rows."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quarry.functions.strings import is_integer_text, java_split
from quarry.operators.relational import drop_header
from quarry.plans import bookings, corpus, ratings
from quarry.streaming import common, jobs


@pytest.mark.parametrize("end", ["\r", "\n", "\u0085", " "])
def test_a_final_line_terminator_is_an_ordinary_character(spark, end):
    row = spark.createDataFrame([("a b  " + end, "5" + end)], "s string, n string").select(
        java_split("s", " ").alias("s"), is_integer_text("n").alias("n")).first()
    assert row.s == ["a", "b", "", end]
    assert row.n is False


def test_headers_go_from_a_file_that_holds_most_rows(spark):
    # Made-up lines: one large file with a repeated header, one small file with another.
    big = [(i, "big", "Head" if i % 100 == 0 else f"row {i}") for i in range(5000)]
    small = [(5000, "small", "row 1"), (5001, "small", "HEAD"), (5002, "small", "ROW 1")]
    lines = spark.createDataFrame(big + small, "line_id long, file_name string, line string")
    kept = drop_header(lines, "line", order_col="line_id", group_col="file_name")
    assert kept.groupBy("file_name").count().orderBy("file_name").collect() == [("big", 4950), ("small", 1)]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(file_name#\d+, lower", plan)


def test_a_stream_reads_a_table_that_is_a_folder(spark, sf0001):
    landing, state = tempfile.mkdtemp(prefix="quarry-landing-"), tempfile.mkdtemp(prefix="quarry-state-")
    table = spark.read.parquet(os.path.join(sf0001, "booking_lines.parquet"))
    table.repartition(3).write.parquet(os.path.join(landing, "booking_lines.parquet"))
    jobs.run_destination_counts(spark, landing, state)
    got = {tuple(r) for r in jobs.destination_counts_table(spark, state).collect()}
    assert got == {tuple(r) for r in bookings.complete_destination_counts(table).collect()}


def test_the_state_folder_does_not_depend_on_the_working_directory(spark, monkeypatch, tmp_path):
    before = common.job_dir(spark, "job", "store://bucket/raw")
    monkeypatch.chdir(tmp_path)
    assert common.job_dir(spark, "job", "store://bucket/raw/") == before


def test_a_model_that_cannot_be_read_is_an_error(spark, sf0001, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "model"))
    with pytest.raises(AnalysisException):
        jobs._saved_weights(spark, sf0001, scratch_dir)


def test_factor_tables_are_saved_and_replaced(spark, sf0001, scratch_dir):
    for _ in range(2):
        factors = ratings.run_als_factors(spark, sf0001, scratch_dir)
        saved = sum(spark.read.parquet(f"{scratch_dir}/{kind}_factors").count() for kind in ("user", "movie"))
        assert saved == factors.count() > 0


def test_places_of_a_file_are_complete(spark, sf0001):
    index = corpus.text_index_term_positions(spark, sf0001)
    places = index.select("path", F.explode("positions").alias("pos")).groupBy("path").agg(
        F.count("pos").alias("n"), F.countDistinct("pos").alias("different"), F.max("pos").alias("last"))
    assert places.where("n != different or last != n - 1").count() == 0


def test_revenue_counts_each_accepted_line_once(spark, odd):
    found = bookings.airline_monthly_revenue(spark, odd)
    lines = spark.read.parquet(os.path.join(odd, "booking_lines.parquet")).select("line").distinct()
    accepted = bookings.classify_bookings(lines).where("reason is null").count()
    assert found.agg(F.sum("bookings")).first()[0] == accepted
    assert found.groupBy("airlinescode", "month").count().where("count > 1").count() == 0
