"""A training mixture that meets target shares of sources, languages and topics at once.

Tokens are counted for each combination of levels.  Iterative proportional fitting then scales the
combinations until every marginal has its target share, which changes their proportions within a
level as little as possible.  No combination can give more tokens than it has: one that is too small
for its share is taken whole.  The weights are sampling probabilities, and each document is drawn by
its own hash: the expected tokens have the target shares, and every run draws the same documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import RunTables
from quarry.sources.tables import read_table

REST = "other"


@dataclass(frozen=True)
class Tempered:
    """Targets that follow from the data: a level with n tokens gets a share in proportion to ``n ** power``.

    No level gets more than ``most``.  Levels with less than a part ``least`` of all tokens stay
    together as one, so there are at most ``1 / least`` targets."""

    power: float = 0.7
    least: float = 0.01
    most: float = 0.2

    def shares(self, tokens: DataFrame, level: str) -> dict[str, float]:
        """The share of each large level; ``tokens`` has rows of ``level`` and ``n_tokens``."""
        tokens = tokens.groupBy(level).agg(F.sum("n_tokens").cast("double").alias("n"))
        total, weights = tokens.agg(F.sum("n"), F.sum(F.col("n") ** self.power)).first()
        large = tokens.where(F.col(level).isNotNull() & (F.col("n") > 0) & (F.col("n") >= self.least * (total or 0)))
        return {name: min(self.most, n**self.power / weights) for name, n in sorted(map(tuple, large.collect()))}


# Shares of tokens; what they leave goes to all levels that aren't listed.
TARGETS = {
    "source": Tempered(),
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1},
    "topic": {"prose": 0.9, "table": 0.03, "notice": 0.02},
}

#: The part of all tokens that is drawn.
SHARE = 0.5


def topic_of(text: Column) -> Column:
    """A rough topic from the form of the text, for tables that have no topic column.

    Marks are dense if there is one for every 24 bytes, about four words.
    """
    dense = lambda marks: F.regexp_count(text, F.lit(marks)) * 24 > F.octet_length(text)
    return (F.when(~dense(r"[|#*$%&<>!]"), "prose").when(dense(r"\|"), "table")
            .when(text.isNotNull(), "notice").otherwise("prose"))


def rake(tokens: np.ndarray, targets: list[np.ndarray], share: float = 1.0, tolerance: float = 1e-9,
         most_steps: int = 1000) -> np.ndarray:
    """Factors up to 1 for an array of token counts, so that ``share`` of the tokens has the target marginals.

    Levels without tokens give their part to the others of their axis.  If the targets can't all be
    met with the tokens there are, the last step's factors come as close as the method gets.
    """
    fitted = tokens * share
    total = fitted.sum()
    for _ in range(most_steps if total else 0):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(fitted.ndim) if i != axis)
            have = fitted.sum(axis=others)
            want = np.where(have > 0, target, 0)
            if not want.sum():
                want = have
            scale = np.divide(want / want.sum() * total, have, out=np.zeros_like(have), where=have > 0)
            worst = max(worst, float(np.abs(scale[have > 0] - 1).max(initial=0)))
            shape = [1] * fitted.ndim
            shape[axis] = -1
            fitted = np.minimum(fitted * scale.reshape(shape), tokens)
        if worst < tolerance:
            break
    return np.divide(fitted, tokens, out=np.zeros_like(fitted), where=tokens > 0)


def mix_documents(docs: DataFrame, keep: list[str], targets: dict[str, dict[str, float] | Tempered], columns: dict[str, Column],
                  share: float = SHARE, doc_id: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """``kept_columns`` of every document with its levels, tokens, ``probability`` and ``sampled``.

    ``columns`` says how to get each axis named in ``targets``.  Null and unlisted levels count as
    one level, so the table of combinations is as small as the targets, whatever the data.  Rows that repeat an id are drawn together; a text without words,
    null ones included, has no tokens and the probability of its combination.
    """
    measured = docs.select(F.struct(*keep).alias("kept_columns"), F.col(doc_id).alias("draw_id"),
                           *(columns[name].alias(name) for name in targets),
                           F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"))
    tables = RunTables(docs.sparkSession, "mixture")
    counts = tables.store(measured.groupBy(*targets).agg(F.sum("n_tokens").alias("n_tokens")), "counts")
    targets = {name: x.shares(counts, name) if isinstance(x, Tempered) else x for name, x in targets.items()}
    axes = {name: [*shares, REST] for name, shares in targets.items()}
    in_levels = {name: F.when(F.col(name).isin(levels[:-1]), F.col(name)).otherwise(REST) for name, levels in axes.items()}
    tokens = np.zeros([len(levels) for levels in axes.values()])
    for *cell, n in counts.withColumns(in_levels).groupBy(*axes).agg(F.sum("n_tokens")).collect():
        tokens[tuple(levels.index(x) for levels, x in zip(axes.values(), cell, strict=True))] = n
    tables.remove("counts")
    measured = measured.withColumns(in_levels)
    shares = [np.array([*x.values(), max(0.0, 1 - sum(x.values()))]) for x in targets.values()]
    factors = np.where(tokens > 0, rake(tokens, shares, share), share)
    place = F.lit(0)
    for name, levels in axes.items():
        index = F.array_position(F.array(*map(F.lit, levels)), F.col(name)) - 1
        place = place * len(levels) + index
    probability = F.get(F.array(*(F.lit(float(x)) for x in factors.ravel())), place.cast("int"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "draw_id"), F.lit(1 << 40)) / float(1 << 40)
    return (measured.withColumn("probability", probability).withColumn("sampled", draw < F.col("probability"))
            .drop("draw_id"))


def _mix(docs: DataFrame, keep: list[str]) -> DataFrame:
    columns = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic_of(F.col("text"))}
    return mix_documents(docs, keep, TARGETS, columns)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels, sampling probability and draw of every document."""
    return _mix(read_table(spark, data_dir, "documents"), ["doc_id"]).select("kept_columns.doc_id", "*").drop("kept_columns")


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents drawn for the mixture, with all their columns."""
    return _mix(docs, docs.columns).where("sampled").select("kept_columns.*")
