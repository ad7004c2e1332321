"""Corpus text index: whole files to term counts, stop-word filters and indexes.

Raw inputs: ``corpus_files(path, text)``, one row per file, and
``stop_list(line_no, line)``, one stop word per line.  Terms of a file come
from one pass that replaces punctuation and the suffixes 's, ly, ed, ing and
ness (before a space) by spaces, then a split on runs of non-word characters;
case is kept.

The flat ``(path, term, n)`` table is the scalable form of the index.  The
nested posting lists are built from it for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import top_k, top_k_by_group
from quarry.operators.text import (
    format_postings,
    forward_index,
    inverted_index,
    keep_listed_terms,
    load_stopwords as stopwords_from_lines,
    phrase_hits,
    remove_stopwords,
    term_counts,
    tokenize_words,
)
from quarry.sources.sinks import sink_overwrite, sink_text
from quarry.sources.tables import read_table


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return stopwords_from_lines(read_table(spark, data_dir, "stop_list"))


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word set: trimmed entries, blanks dropped, case kept."""
    return stopwords(spark, data_dir)


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term occurrence: path, 0-based position among the file's terms, term."""
    return tokenize_words(corpus(spark, data_dir)).select("path", F.col("pos").cast("int"), "term")


def term_counts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(tokenize_words(corpus(spark, data_dir)))


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each file."""
    return term_counts_of(spark, data_dir)


def corpus_terms_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file term counts with stop words removed (exact, case-sensitive)."""
    return remove_stopwords(term_counts_of(spark, data_dir), stopwords(spark, data_dir))


def corpus_stopword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file term counts keeping only stop words."""
    return keep_listed_terms(term_counts_of(spark, data_dir), stopwords(spark, data_dir))


def text_index_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index without stop words: term, postings sorted by path, files."""
    return inverted_index(corpus_terms_without_stopwords(spark, data_dir)).select("term", "postings", "files")


def text_index_by_file_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index keyed by file keeping only stop words: path and its (term, n) list."""
    return forward_index(corpus_stopword_tokens(spark, data_dir))


def formatted_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index lines ``(term,(p1,n1), (p2,n2))``, one per term."""
    return format_postings(text_index_by_term(spark, data_dir), "term")


def run_text_index(spark: SparkSession, data_dir: str, out_dir: str, by: str = "term") -> None:
    """Write the formatted index as text part files, replacing earlier output.

    ``by="term"`` writes the inverted index without stop words;
    ``by="path"`` writes the per-file index of stop words.
    """
    if by == "term":
        index, key = text_index_by_term(spark, data_dir), "term"
    else:
        index, key = text_index_by_file_as_written(spark, data_dir), "path"
    sink_text(format_postings(index, key), out_dir, overwrite=True)


def text_index_term_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional index: for each term and file, the term's places in it.

    Stop words stay, so the words of a phrase have consecutive positions.
    """
    return (corpus_tokens(spark, data_dir).groupBy("term", "path")
            .agg(F.sort_array(F.collect_list("pos")).alias("positions")))


def run_term_positions(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the positional index, replacing an earlier one."""
    sink_overwrite(text_index_term_positions(spark, data_dir), out_dir)


def run_term_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the flat (path, term, n) index without stop words."""
    sink_overwrite(corpus_terms_without_stopwords(spark, data_dir), out_dir)


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-stop term: files containing it and total occurrences."""
    counts = corpus_terms_without_stopwords(spark, data_dir)
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("total"))


def top_terms_without_stopwords(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` commonest non-stop terms with rank and total."""
    terms = remove_stopwords(tokenize_words(corpus(spark, data_dir)), stopwords(spark, data_dir))
    totals = terms.groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    return top_k(totals, [F.col("total").desc(), F.col("term").asc()], k, "rank").select("rank", "term", "total")


def corpus_file_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` terms that say most about each file: frequent in it, but in few other files.

    A term's score is its count in the file times ``ln((files + 1) / (files with the term + 1))``.
    """
    files = corpus(spark, data_dir).count()
    counts = corpus_terms_without_stopwords(spark, data_dir)
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    scored = counts.join(spread, "term").withColumn(
        "score", F.col("n") * F.log(F.lit(files + 1.0) / (F.col("with_term") + 1)))
    order = [F.round("score", 9).desc(), F.col("term").asc()]
    return top_k_by_group(scored, ["path"], order, k).select("path", "rank", "term", "n", "score")


def search_phrases(spark: SparkSession, data_dir: str, phrases: DataFrame) -> DataFrame:
    """Files that hold each phrase of a list (column ``phrase``, terms joined by single spaces)."""
    return phrase_hits(corpus(spark, data_dir), phrases)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` commonest terms (stop words included) with their counts.

    Counts are merged map-side per partition and spill to disk, so memory is
    bounded without a sketch, and the reported counts are exact (well within
    any error allowance).  Only ``k`` rows reach the driver side.
    """
    terms = tokenize_words(corpus(spark, data_dir))
    totals = terms.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    return top_k(totals, [F.col("estimate").desc(), F.col("term").asc()], k).select("term", "estimate")


# DuckDB SQL stating the same results, over the raw ``corpus_files`` and ``stop_list`` tables.
_CORPUS_SQL = r"""
WITH t AS (
  SELECT path, list_filter(regexp_split_to_array(
           regexp_replace(text, '[^A-Za-z0-9_\s]|(''s|ly|ed|ing|ness)[ ]', ' ', 'g'), '[^A-Za-z0-9_]+'),
           lambda x: x <> '') AS terms
  FROM corpus_files),
tok AS (SELECT path, CAST(generate_subscripts(terms, 1) - 1 AS INTEGER) AS pos, unnest(terms) AS term FROM t),
counts AS (SELECT path, term, count(*) AS n FROM tok GROUP BY path, term),
sw AS (SELECT DISTINCT regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS word FROM stop_list
       WHERE regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') <> ''),
kept AS (SELECT * FROM counts WHERE term NOT IN (SELECT word FROM sw)),
stops AS (SELECT * FROM counts WHERE term IN (SELECT word FROM sw))
"""

LOAD_STOPWORDS_SQL = _CORPUS_SQL + "SELECT word FROM sw"
CORPUS_TOKENS_SQL = _CORPUS_SQL + "SELECT path, pos, term FROM tok"
TEXT_INDEX_TERM_POSITIONS_SQL = _CORPUS_SQL + "SELECT term, path, list(pos ORDER BY pos) AS positions FROM tok GROUP BY term, path"
CORPUS_TERM_COUNTS_SQL = _CORPUS_SQL + "SELECT path, term, n FROM counts"
CORPUS_TERMS_WITHOUT_STOPWORDS_SQL = _CORPUS_SQL + "SELECT path, term, n FROM kept"
CORPUS_STOPWORD_TOKENS_SQL = _CORPUS_SQL + "SELECT path, term, n FROM stops"
TEXT_INDEX_BY_TERM_SQL = _CORPUS_SQL + """
SELECT term, list({'path': path, 'n': n} ORDER BY path) AS postings, CAST(count(*) AS INTEGER) AS files
FROM kept GROUP BY term
"""
TEXT_INDEX_BY_FILE_AS_WRITTEN_SQL = _CORPUS_SQL + """
SELECT path, list({'term': term, 'n': n} ORDER BY term) AS postings FROM stops GROUP BY path
"""
FORMATTED_POSTINGS_SQL = _CORPUS_SQL + """
SELECT term, '(' || term || ',' || string_agg('(' || path || ',' || n || ')', ', ' ORDER BY path) || ')' AS line
FROM kept GROUP BY term
"""
TERM_DOCUMENT_FREQUENCY_SQL = _CORPUS_SQL + """
SELECT term, count(*) AS files, sum(n)::BIGINT AS total FROM kept GROUP BY term
"""
CORPUS_FILE_KEYWORDS_SQL = _CORPUS_SQL + """
, spread AS (SELECT term, count(*) AS with_term FROM kept GROUP BY term),
scored AS (SELECT path, term, n, n * ln(((SELECT count(*) FROM corpus_files) + 1) / (with_term + 1)) AS score
           FROM kept JOIN spread USING (term)),
ranked AS (SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, term) AS INTEGER) AS rank,
                  term, n, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""
TOP_TERMS_WITHOUT_STOPWORDS_SQL = _CORPUS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank, term, total
FROM (SELECT term, sum(n)::BIGINT AS total FROM kept GROUP BY term ORDER BY total DESC, term LIMIT 20)
"""
