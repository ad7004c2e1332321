"""File globs over a folder of whole files: listing, statistics and exports.

The input is ``corpus_files(path, text)``, one row per file.  A glob selects
files by the last segment of their path, case-sensitively; empty files are
skipped, as a folder reader skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.text import file_chars, file_lines, file_stats
from quarry.sources.sinks import export_file_contents
from quarry.sources.tables import read_table
from quarry.sources.text import select_glob

GLOB = "a*"


def glob_files(spark: SparkSession, data_dir: str, glob: str = GLOB) -> DataFrame:
    return select_glob(read_table(spark, data_dir, "corpus_files"), glob)


def list_glob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths of the non-empty files whose name matches ``a*``."""
    return glob_files(spark, data_dir).select("path")


def corpus_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and characters (code points) of each matching file."""
    return file_stats(glob_files(spark, data_dir))


def export_glob_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matching file's lines: path, 1-based line number and line."""
    return file_lines(glob_files(spark, data_dir))


def export_glob_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matching file's code points: path, 0-based position and character."""
    return file_chars(glob_files(spark, data_dir))


def run_export_glob(spark: SparkSession, data_dir: str, out_dir: str, unit: str = "line") -> DataFrame:
    """Write the matching files' contents by line or character under one folder,
    in one write that replaces earlier output."""
    return export_file_contents(glob_files(spark, data_dir), out_dir, unit)


# DuckDB SQL stating the same results, over the raw ``corpus_files`` table.
_GLOB_SQL = r"""
WITH g AS (SELECT path, text FROM corpus_files WHERE regexp_extract(path, '[^/]*$') LIKE 'a%' AND text <> '')
"""

LIST_GLOB_FILES_SQL = _GLOB_SQL + "SELECT path FROM g"

CORPUS_FILE_STATS_SQL = _GLOB_SQL + """
SELECT path, CAST(length(text) - length(replace(text, chr(10), '')) + CASE WHEN suffix(text, chr(10)) THEN 0 ELSE 1 END AS BIGINT) AS lines,
       CAST(length(text) AS BIGINT) AS chars
FROM g
"""

EXPORT_GLOB_LINES_SQL = _GLOB_SQL + r"""
, l AS (SELECT path, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line
        FROM (SELECT path, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS ls FROM g))
SELECT path, line_no, regexp_replace(line, '\r$', '') AS line FROM l
"""

EXPORT_GLOB_CHARS_SQL = _GLOB_SQL + """
SELECT path, CAST(generate_subscripts(cs, 1) - 1 AS BIGINT) AS pos, unnest(cs) AS ch
FROM (SELECT path, string_split(text, '') AS cs FROM g)
"""
