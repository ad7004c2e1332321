"""Reproducible splits keyed on md5 of a seed and a row key.

``DataFrame.randomSplit`` depends on how rows are partitioned; these splits
depend only on each row's key, so reruns and repartitioning give the same
parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_unit


def split_key(keys: list[str]) -> Column:
    """``k1:k2:...`` in decimal text, the key a split hashes."""
    cols = [F.col(k).cast("string") for k in keys]
    return cols[0] if len(cols) == 1 else F.concat_ws(":", *cols)


def assign_parts(df: DataFrame, keys: list[str], weights: list[float], names: list[str],
                 seed: int | str, part_col: str = "part") -> DataFrame:
    """Label each row with a part by comparing its md5 unit with cumulative weights."""
    total = float(sum(weights))
    u = md5_unit(str(seed), split_key(keys))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(part_col, expr)


def random_split(df: DataFrame, weights: list[float], seed: int | str, keys: list[str]) -> list[DataFrame]:
    """Disjoint parts in the given proportions, one DataFrame per weight."""
    names = [f"p{i}" for i in range(len(weights))]
    labelled = assign_parts(df, keys, weights, names, seed, "_part")
    return [labelled.where(F.col("_part") == n).drop("_part") for n in names]


def train_validation_test(df: DataFrame, keys: list[str], seed: int = 11,
                          outer: float = 0.7, inner: float = 0.7,
                          part_col: str = "part") -> DataFrame:
    """70/30 off for test, then 70/30 of the rest: about 49/21/30.

    The inner split hashes ``<seed>:2:<key>`` so it is independent of the
    outer one (reusing the outer hash would leave validation empty).
    """
    k = split_key(keys)
    u1 = md5_unit(str(seed), k)
    u2 = md5_unit(f"{seed}:2", k)
    part = (F.when(u1 >= outer, F.lit("test"))
            .when(u2 < inner, F.lit("train"))
            .otherwise(F.lit("validation")))
    return df.withColumn(part_col, part)
