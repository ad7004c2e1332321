"""Jobs give the same results from delivered text files as from the tables that the files were written from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import bookings, corpus, mail, pickups, ratings
from quarry.plans.deliveries import run_import_files
from quarry.sources.tables import read_table


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
        f.writelines(line + "\n" for line in lines)


@pytest.fixture(scope="module")
def imported(spark, sf0001, tmp_path_factory) -> str:
    """The tables of the smallest data set, written as text files and read back."""
    files, data = (str(tmp_path_factory.mktemp(name)) for name in ("files", "data"))

    def deliver(table: str, folder: str, name: str, order: str, line, rows=None) -> None:
        rows = (rows or read_table(spark, sf0001, table)).select(F.col(name).alias("name"), F.col(order).alias("at"), line.alias("line"))
        by_file: dict = {}
        for r in sorted(rows.collect()):
            by_file.setdefault(r.name, []).append(r.line)
        for file_name, lines in by_file.items():
            _write(f"{files}/{folder}", file_name, lines)

    deliver("booking_lines", "bookings", "file_name", "line_id", F.col("line"))
    once = read_table(spark, sf0001, "pickups").distinct()  # in a file, a copy is a line of its own
    fields = F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in ("pickup_at", "lat", "lon", "base")])
    deliver("pickups", "pickups", "file_name", "line_id", fields, once)
    for folder in ("spam", "ham"):
        part = read_table(spark, sf0001, "mail_lines").where(F.col("folder") == folder)
        deliver("mail_lines", f"mail/{folder}", "folder", "mail_id", F.col("text"), part)
    _write(files, "movies.csv", [r.line for r in read_table(spark, sf0001, "movie_lines").orderBy("line_no").collect()])
    _write(files, "stopwords.txt", [r.line for r in read_table(spark, sf0001, "stop_list").orderBy("line_no").collect()])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # several splits a file
    try:
        written = run_import_files(spark, files, data)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert written == ["booking_lines", "pickups", "mail_lines", "movie_lines", "stop_list"]
    return data


@pytest.mark.parametrize("job", [
    bookings.destination_ranking, bookings.booking_validation_report, pickups.pickups_per_base,
    pickups.pickup_validation_report, ratings.parse_movies, corpus.load_stopwords])
def test_same_results_from_files(spark, sf0001, imported, job):
    got, expected = (job(spark, folder) for folder in (imported, sf0001))
    if "copies" in got.columns and job is pickups.pickup_validation_report:
        got, expected = (df.drop("rows", "copies") for df in (got, expected))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_same_mails_from_files(spark, sf0001, imported):
    def totals(data_dir):
        rows = mail.labelled_mails(spark, data_dir).select("label", "text").collect()
        return sorted(map(tuple, rows))
    assert totals(imported) == totals(sf0001)


def test_ids_ascend_with_files_and_lines(spark, sf0001, imported):
    rows = read_table(spark, imported, "booking_lines").orderBy("line_id").collect()
    assert len({r.line_id for r in rows}) == len(rows)
    expected = read_table(spark, sf0001, "booking_lines").orderBy("file_name", "line_id").collect()
    assert [(r.file_name, r.line) for r in rows] == [(r.file_name, r.line) for r in expected]
