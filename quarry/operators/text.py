"""Text operators: tokens, term counts, stop-word filters and index builders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.strings import java_split, split_terms, trim_blanks
from quarry.session import stored


def load_stopwords(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The stop-word set: one entry per line, trimmed of spaces and tabs.

    Blank entries are dropped; case, inner spaces and apostrophes are kept.
    """
    word = trim_blanks(F.col(line_col))
    return lines.select(word.alias("word")).where(F.col("word") != "").distinct()


def tokenize_words(files: DataFrame, text_col: str = "text", key_col: str = "path") -> DataFrame:
    """Every term occurrence: ``(key, pos, term)`` with ``pos`` 0-based per file."""
    terms = split_terms(F.col(text_col))
    return files.select(key_col, F.posexplode(terms).alias("pos", "term"))


def tokenize_spaces(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Tokens split on single spaces (``String.split`` rules): ``(key, pos, token)``."""
    return df.select(key_col, F.posexplode(java_split(F.col(text_col), " ")).alias("pos", "token"))


def term_counts(tokens: DataFrame, key_col: str = "path", term_col: str = "term") -> DataFrame:
    """Occurrences of each term in each file, counted map-side before the shuffle."""
    return tokens.groupBy(key_col, term_col).agg(F.count(F.lit(1)).alias("n"))


def keep_listed_terms(counts: DataFrame, words: DataFrame, term_col: str = "term") -> DataFrame:
    """Rows whose term is in the word list (exact, case-sensitive semi join).

    The planner broadcasts the list when its estimated size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    return counts.join(words.withColumnRenamed("word", term_col), term_col, "left_semi").select(*counts.columns)


def remove_stopwords(counts: DataFrame, words: DataFrame, term_col: str = "term") -> DataFrame:
    """Rows whose term is not in the word list (anti join)."""
    return counts.join(words.withColumnRenamed("word", term_col), term_col, "left_anti").select(*counts.columns)


def inverted_index(counts: DataFrame, key_col: str = "path", term_col: str = "term") -> DataFrame:
    """Term to its postings ``[(path, n)]`` sorted by path, and the list length.

    The flat ``counts`` table is the form to keep for large corpora; the
    nested lists are built for output only.
    """
    postings = F.sort_array(F.collect_list(F.struct(F.col(key_col).alias("path"), F.col("n"))))
    return (counts.groupBy(term_col).agg(postings.alias("postings"))
            .withColumn("files", F.size("postings")))


def forward_index(counts: DataFrame, key_col: str = "path", term_col: str = "term") -> DataFrame:
    """File to its ``[(term, n)]`` list sorted by term."""
    postings = F.sort_array(F.collect_list(F.struct(F.col(term_col).alias("term"), F.col("n"))))
    return counts.groupBy(key_col).agg(postings.alias("postings"))


def phrase_hits(files: DataFrame, phrases: DataFrame, key_col: str = "path", text_col: str = "text") -> DataFrame:
    """Where phrases occur: ``phrase``, the file's key, ``hits`` and ``first_pos``.

    ``phrases`` has terms joined by single spaces in ``phrase``; repeats count once.  Occurrences
    may overlap.  Each run of as many terms as some phrase has is dropped unless it is a phrase, and
    only then counted, so what a task holds depends on the hits and not on the length of the texts.
    The list is stored, so that the planner knows its size and sends a short one to the texts.
    """
    wanted = stored(phrases.select("phrase").where(F.col("phrase") != "").distinct(), "phrases")
    sizes = [r[0] for r in wanted.select(F.size(F.split("phrase", " ")).alias("n")).distinct().collect()]
    terms = files.select(key_col, split_terms(F.col(text_col)).alias("terms"))
    runs = []
    for n in sorted(sizes):
        starts = F.sequence(F.lit(0), F.size("terms") - n)
        run = F.transform(starts, lambda i: F.array_join(F.slice("terms", i + 1, F.lit(n)), " "))
        runs.append(terms.where(F.size("terms") >= n).select(key_col, F.posexplode(run).alias("pos", "phrase")))
    if not runs:
        return terms.limit(0).select(F.lit("").alias("phrase"), key_col, F.lit(0).cast("long").alias("hits"),
                                     F.lit(0).alias("first_pos"))
    return reduce(DataFrame.union, runs).join(wanted, "phrase", "left_semi").groupBy("phrase", key_col).agg(
        F.count(F.lit(1)).alias("hits"), F.min("pos").cast("int").alias("first_pos"))


def format_postings(index: DataFrame, key_col: str = "term") -> DataFrame:
    """Render ``(key,(a,1), (b,2))`` lines from a postings index."""
    inner = index.schema["postings"].dataType.elementType.names
    first, second = inner[0], inner[1]
    pairs = F.transform("postings", lambda p: F.concat(
        F.lit("("), p[first].cast("string"), F.lit(","), p[second].cast("string"), F.lit(")")))
    line = F.concat(F.lit("("), F.col(key_col), F.lit(","), F.array_join(pairs, ", "), F.lit(")"))
    return index.select(key_col, line.alias("line"))


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of each ``(path, text)`` file: ``(path, line_no, line)``, 1-based.

    A final line feed does not add an empty line, one trailing carriage return
    is removed from each line, and inner empty lines are kept.
    """
    body = F.regexp_replace(F.col("text"), r"\n\z", "")
    lines = F.split(body, "\n", -1)
    exploded = files.select("path", F.posexplode(lines).alias("i", "line"))
    return exploded.select(
        "path", (F.col("i") + 1).cast("int").alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"))


def file_chars(files: DataFrame) -> DataFrame:
    """One row per code point of each file: ``(path, pos, ch)``, line ends included."""
    chars = F.regexp_extract_all(F.col("text"), F.lit("(?s)."), 0)
    return files.select("path", F.posexplode(chars).alias("pos", "ch")).withColumn(
        "pos", F.col("pos").cast("long"))


def file_stats(files: DataFrame) -> DataFrame:
    """Lines (line feeds, plus one for an unterminated last line) and code points."""
    text = F.col("text")
    lines = F.regexp_count(text, F.lit("\n")) + F.when(text.endswith("\n"), 0).otherwise(1)
    return files.select("path", lines.cast("long").alias("lines"), F.length(text).cast("long").alias("chars"))


def normalize_text(df: DataFrame, col: str, out_col: str | None = None) -> DataFrame:
    """Blank punctuation and the suffixes 's, ly, ed, ing, ness (before a space) in one pass."""
    from quarry.functions.strings import TERM_NOISE_PATTERN

    return df.withColumn(out_col or col, F.regexp_replace(F.col(col), TERM_NOISE_PATTERN, " "))
