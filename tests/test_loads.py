"""Numbered lines from text files, and versions of the table that holds them."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from quarry.sources.loads import number_lines, read_load, save_load

# Made-up deliveries with all kinds of line ends
FILES = {
    "a.txt": "header\nfirst\r\nsecond\rthird\n\n  last without an end",
    "b.txt": "\n\n",
    "c.txt": "".join(f"line {i} {'x' * (i % 50)}\n" for i in range(3000)),
    "d.txt": "é ü 字\n" * 500,
    "e.txt": "",
}


@pytest.fixture()
def landing(scratch_dir):
    for name, text in FILES.items():
        with open(os.path.join(scratch_dir, name), "w", newline="", encoding="utf-8") as f:
            f.write(text)
    return scratch_dir


def _expected() -> list[tuple[str, int, str]]:
    out = []
    for name, text in FILES.items():
        lines = re.split("\r\n|\r|\n", text)
        out += [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines)]
    return sorted(out)


@pytest.mark.parametrize("split_bytes", ["128m", "1000", "333"])
def test_numbers_do_not_depend_on_splits(spark, landing, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines, counts = number_lines(spark, landing)
        got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
        n = {os.path.basename(r.path): r.lines for r in counts.collect()}
        parts = lines.select("path").rdd.getNumPartitions() if split_bytes != "128m" else 99
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == _expected()
    assert n == {name: sum(e[0] == name for e in _expected()) for name in FILES if FILES[name]}
    assert parts > 1


def test_the_earlier_load_stays_readable_until_the_new_one_is_complete(spark, landing, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    with pytest.raises(FileNotFoundError):
        read_load(spark, table)
    lines, counts = number_lines(spark, os.path.join(landing, "a.txt"))
    assert save_load(lines, counts, table) == 1
    first = read_load(spark, table).count()

    broken = lines.withColumn("line", F.when(F.col("line_no") > 2, F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        save_load(broken, counts, table)
    assert read_load(spark, table).count() == first

    with pytest.raises(RuntimeError, match="instead of"):
        save_load(lines.limit(2), counts, table)
    assert read_load(spark, table).count() == first

    assert save_load(*number_lines(spark, os.path.join(landing, "c.txt")), table) == 4
    assert read_load(spark, table).count() == 3000
    assert [r.lines for r in read_load(spark, table, "report").collect()] == [3000]
