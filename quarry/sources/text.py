"""Text sources: lines, whole files, file listings and delimited records.

These read real folders of text files.  The jobs in ``quarry.plans`` take the
same shapes from parquet tables: ``value``/``line`` rows for lines and
``path``/``text`` rows for whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.strings import csv_fields, glob_to_regex, java_split, last_path_segment


def scan_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line, with the file it came from: ``path``, ``value``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), "value")


def scan_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One ``(path, text)`` row per file of a folder or glob.

    The text source skips empty files, as the folder readers do.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def list_files(spark: SparkSession, glob: str) -> DataFrame:
    """Paths matching a glob, without reading their contents."""
    return spark.read.format("binaryFile").load(glob).select("path")


def select_glob(files: DataFrame, glob: str, path_col: str = "path",
                text_col: str | None = "text") -> DataFrame:
    """Keep the rows of a ``(path, text)`` table whose file name matches ``glob``.

    The match is on the last path segment and is case-sensitive.  With a text
    column, empty files are skipped as a folder reader would skip them.
    """
    cond = last_path_segment(F.col(path_col)).rlike(glob_to_regex(glob))
    if text_col is not None:
        cond = cond & (F.col(text_col) != "")
    return files.where(cond)


def scan_tsv(lines: DataFrame, names: list[str], line_col: str = "line",
             arity: int | None = None, sep: str = "\t") -> DataFrame:
    """Delimited lines to an all-string table, one column per name.

    Fields follow ``java_split``.  With ``arity`` only lines with exactly that
    many fields are kept; missing fields are null.
    """
    fields = java_split(F.col(line_col), sep)
    df = lines.withColumn("_fields", fields)
    if arity is not None:
        df = df.where(F.size("_fields") == arity)
    keep = [c for c in lines.columns if c != line_col]
    return df.select(*keep, *[F.get(F.col("_fields"), i).alias(n) for i, n in enumerate(names)])


def scan_csv(lines: DataFrame, schema: StructType, line_col: str = "line",
             quoting: bool = True) -> DataFrame:
    """Comma-separated lines to typed columns of ``schema``.

    With ``quoting`` a quoted field may hold commas and doubled quotes;
    without it, lines are cut at every comma.  Values that do not cast are
    null (``try_cast``), so callers can quarantine them.
    """
    names = [f.name for f in schema.fields]
    keep = [c for c in lines.columns if c != line_col]
    if quoting:
        parsed = csv_fields(F.col(line_col), names)
        raw = [parsed.getField(n) for n in names]
    else:
        fields = java_split(F.col(line_col), ",")
        raw = [F.get(fields, i) for i in range(len(names))]
    cols = [r.try_cast(f.dataType).alias(f.name) for r, f in zip(raw, schema.fields)]
    return lines.select(*keep, *cols)


def read_tsv(spark: SparkSession, path: str | list[str], names: list[str], arity: int | None = None,
             sep: str = "\t") -> DataFrame:
    """Delimited text files without a header to an all-string table.

    Lines keep the file they came from (``path``); see ``scan_tsv`` for the
    field rules.
    """
    lines = scan_text_lines(spark, path).withColumnRenamed("value", "line")
    return scan_tsv(lines, names, "line", arity, sep)


def read_csv_lines(spark: SparkSession, path: str | list[str], schema: StructType, quoting: bool = True,
                   header: bool = True) -> DataFrame:
    """CSV text files to typed columns, dropping every header line.

    With ``header`` each file's first line is its header, and any later line
    equal to it (ignoring case) is dropped too, as headers recur inside
    delivered files.  Blank lines are skipped.
    """
    from quarry.operators.relational import drop_header

    # File order: the split's start offset, then the position within the split
    # (splits of one file may land in partitions out of order).
    order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"),
                                         order.alias("_order"), F.col("value").alias("line"))
    if header:
        lines = drop_header(lines, "line", order_col="_order", group_col="path")
    lines = lines.where(~F.col("line").rlike(r"^\s*$")).drop("_order")
    return scan_csv(lines, schema, "line", quoting)
