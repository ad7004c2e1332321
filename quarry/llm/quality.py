"""Quality rules that also weigh where a document comes from.

Each document is measured and checked against rules.  Failures are counted for each host (any
column that names a document's origin).  Small hosts have noisy rates, so every rate is shrunk
towards the mean of all hosts with a beta prior that is fitted to the hosts themselves.  The
host's verdict then goes back to its documents: a host that is mostly junk loses all of them,
and a suspect host loses those that fail any soft rule.  Documents of other hosts may fail one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block, map_blocks
from quarry.session import stored
from quarry.sources.tables import read_table

WINDOW = 8
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _measure(block: Block) -> tuple[None, list[np.ndarray]]:
    starts, ends, limits = block.words
    solid = np.zeros(len(block.data) + 1, np.int8)
    solid[starts] += 1
    solid[ends] -= 1
    letters = (np.cumsum(solid[:-1], dtype=np.int8) > 0) & ((block.data & 0xC0) != 0x80)

    # lines that hold a word; a repeat is one equal to an earlier line of its text
    breaks = np.flatnonzero(block.data == 10)
    line_starts = np.union1d(block.limits[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))[: len(line_starts)]
    line_ends = line_ends - (block.data[line_ends - 1] == 10)
    used = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[used], line_ends[used]
    rows = np.searchsorted(block.limits, line_starts, "right") - 1
    keys = block.hashes(line_starts, line_ends) + rows.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False

    # words inside an eight-word window that the same text holds twice or more
    first, window = block.shingles(WINDOW, block.hashes(starts, ends))
    window = window + block.word_rows[first].astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    cover = np.zeros(len(starts) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, window), len(twice) - 1)
        hit = first[twice[at] == window]
        np.add.at(cover, hit, 1)
        np.add.at(cover, hit + WINDOW, -1)
    return None, [np.diff(limits), block.sums(letters), block.sums(_SYMBOL[block.data]),
                  np.bincount(rows[again], minlength=block.n),
                  block.sums(np.cumsum(cover[:-1]) > 0, limits), np.bincount(rows, minlength=block.n)]


def measure_documents(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` and the measures of every whole text; a null text counts as empty."""
    return map_blocks(docs, text, keep, MEASURES, _measure)


def base_failed() -> Column:
    """Too short to learn from, or mostly repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def soft_failures(symbols_per_word: float = 0.5, repeated_lines: float = 0.3,
                  word_length: tuple[float, float] = (2.0, 15.0)) -> Column:
    """How many of the soft rules a document fails."""
    words = F.greatest("n_words", F.lit(1))
    length = F.col("word_chars") / words
    rules = [F.col("n_symbols") > symbols_per_word * words,
             F.col("n_dup_lines") > repeated_lines * F.greatest("n_lines", F.lit(1)),
             ~length.between(*word_length)]
    return sum((r.cast("int") for r in rules[1:]), rules[0].cast("int"))


def clear_junk(symbols_per_word: float = 1.0, repeated_lines: float = 0.6) -> Column:
    """Mostly symbols, or mostly repeated lines: unfit whatever the host."""
    return ((F.col("n_symbols") > symbols_per_word * F.col("n_words"))
            | (F.col("n_dup_lines") > repeated_lines * F.greatest("n_lines", F.lit(1))))


def host_verdicts(measured: DataFrame, host: str = "host", blocked_rate: float = 0.7,
                  suspect_spread: float = 1.0) -> DataFrame:
    """One row for each host: documents, failures, the shrunk failure rate and two verdicts.

    The beta prior has the mean and the spread of the hosts' rates (method of moments).  With
    one host or no spread, it weighs as much as 1,000 documents.  A host is suspect if its rate
    lies more than ``suspect_spread`` standard deviations of the prior above the mean.
    """
    failed = F.col("base_failed") | (F.col("n_soft") > 0)
    hosts = stored(measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("host_documents"), F.sum(failed.cast("long")).alias("host_failed")), "hosts")
    rate = F.col("host_failed") / F.col("host_documents")
    mean, spread = hosts.agg(F.sum("host_failed") / F.greatest(F.sum("host_documents"), F.lit(1)),
                             F.var_pop(rate)).first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
    suspect = mean + suspect_spread * (mean * (1 - mean) / (weight + 1)) ** 0.5
    shrunk = (F.col("host_failed") + mean * weight) / (F.col("host_documents") + weight)
    return (hosts.withColumn("host_rate", shrunk)
            .withColumn("host_blocked", F.col("host_rate") > blocked_rate)
            .withColumn("host_suspect", F.col("host_rate") > min(suspect, blocked_rate)))


def judge_documents(docs: DataFrame, keep: list[str], host: str = "source", text: str = "text",
                    max_soft: int = 1) -> DataFrame:
    """Columns ``keep`` of every document with its measures and verdict.

    ``kept`` is false if a base rule fails, the document is clear junk, the host is blocked, more than
    ``max_soft`` soft rules fail, or the host is suspect and any soft rule fails.  Documents without a host form
    one host.  Rows stay apart when repeated; an empty table gives an empty result.
    """
    packed = docs.select(F.struct(*keep).alias("kept_columns"), F.col(host).cast("string").alias("host"),
                         F.col(text).alias("text"))

    def measured(columns: list[str]) -> DataFrame:
        return (measure_documents(packed, columns)
                .withColumn("base_failed", base_failed()).withColumn("n_soft", soft_failures()))

    hosts = host_verdicts(measured(["host"])).withColumnRenamed("host", "of_host")
    judged = measured(["kept_columns", "host"]).join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    bad = (F.col("base_failed") | clear_junk() | F.col("host_blocked") | (F.col("n_soft") > max_soft)
           | (F.col("host_suspect") & (F.col("n_soft") > 0)))
    return judged.withColumn("kept", ~bad).drop("of_host")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base rules and the final verdict for every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge_documents(docs, ["doc_id"]).select(
        "kept_columns.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_soft", "host", "host_rate")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, with all their columns."""
    return judge_documents(docs, docs.columns).where("kept").select("kept_columns.*")
