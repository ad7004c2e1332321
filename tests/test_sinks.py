"""Writers round-trip through a fresh folder and reruns replace earlier output."""

from __future__ import annotations

import os

import pytest

from quarry.plans import bookings, corpus, files, pickups, posts, ratings
from quarry.sources.text import list_files, scan_text_lines, scan_whole_files, select_glob


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_parse_jobs_write_tables_and_quarantines(spark, sf0001, scratch_dir):
    for _ in range(2):  # the rerun replaces the first run's output
        bookings.run_parse_bookings(spark, sf0001, scratch_dir)
        pickups.run_parse_pickups(spark, sf0001, scratch_dir)
        ratings.run_clean_ratings(spark, sf0001, scratch_dir)
        ratings.run_parse_movies(spark, sf0001, scratch_dir)
        posts.run_parse_posts(spark, sf0001, scratch_dir)
    assert _same(spark.read.parquet(f"{scratch_dir}/bookings"), bookings.parse_bookings(spark, sf0001))
    assert _same(spark.read.parquet(f"{scratch_dir}/pickups_clean"), pickups.parse_pickups(spark, sf0001))
    assert _same(spark.read.parquet(f"{scratch_dir}/ratings_clean"), ratings.clean_ratings(spark, sf0001))
    assert _same(spark.read.parquet(f"{scratch_dir}/movies"), ratings.parse_movies(spark, sf0001))
    total = spark.read.parquet(os.path.join(sf0001, "booking_lines.parquet")).count()
    kept = spark.read.parquet(f"{scratch_dir}/bookings").count()
    assert kept + spark.read.parquet(f"{scratch_dir}/bookings_quarantine").count() == total
    assert spark.read.parquet(f"{scratch_dir}/ratings_quarantine").where("reason IS NULL").count() == 0


def test_text_index_lines_round_trip(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/index"
    corpus.run_text_index(spark, sf0001, out)
    corpus.run_text_index(spark, sf0001, out)
    written = spark.read.text(out).withColumnRenamed("value", "line")
    assert _same(written, corpus.formatted_postings(spark, sf0001).select("line"))


def test_scored_pickups_export_as_csv_with_header(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/scored"
    df = pickups.run_pickup_scored_export(spark, sf0001, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == df.columns and back.count() == df.count()


def test_glob_export_and_folder_readers(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/lines"
    rows = files.run_export_glob(spark, sf0001, out, "line")
    assert spark.read.text(out).count() == rows.count()
    # Write the matching files to a real folder and read them back with the folder readers.
    folder = os.path.join(scratch_dir, "docs")
    os.makedirs(folder)
    for r in files.glob_files(spark, sf0001).collect():
        with open(os.path.join(folder, os.path.basename(r.path)), "w", encoding="utf-8", newline="") as fh:
            fh.write(r.text)
    open(os.path.join(folder, "a_empty.txt"), "w").close()
    whole = scan_whole_files(spark, folder)
    assert whole.count() == files.glob_files(spark, sf0001).count()
    assert select_glob(whole, "b*").count() == 0
    # Both folder readers skip the empty file.
    assert list_files(spark, os.path.join(folder, "a*")).count() == whole.count()
    assert scan_text_lines(spark, folder).count() > 0


def test_delimited_text_files_round_trip(spark, scratch_dir):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    from quarry.sources.text import read_csv_lines, read_tsv
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    # Made-up ride lines: a header, a repeated header in other case, a blank line, a quoted field.
    with open(os.path.join(folder, "rides-1.csv"), "w") as fh:
        fh.write('Date/Time,Lat,Lon,Base\n9/1/2014 0:01:00,40.1,-74.0,B1\nDATE/TIME,LAT,LON,BASE\n\n'
                 '"9/1/2014 0:02:00",40.2,-74.1,"B,2"\n')
    schema = StructType([StructField("date", StringType()), StructField("lat", DoubleType()),
                         StructField("lon", DoubleType()), StructField("base", StringType())])
    rows = sorted((r.date, r.lat, r.base) for r in read_csv_lines(spark, folder, schema).collect())
    assert rows == [("9/1/2014 0:01:00", 40.1, "B1"), ("9/1/2014 0:02:00", 40.2, "B,2")]
    tsv = os.path.join(scratch_dir, "travel.tsv")
    with open(tsv, "w") as fh:
        fh.write("A-B\tFrom\tTo\n\nX-Y\tFrom2\tTo2\t\t\n")
    got = sorted((r.c, r.t) for r in read_tsv(spark, tsv, ["c", "f", "t"], arity=3).collect())
    assert got == [("A-B", "To"), ("X-Y", "To2")]
