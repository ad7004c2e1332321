"""Binary logistic regression on hashed token buckets.

Two trainers are offered.  ``logreg_gd_fit`` takes the classic fixed number
of full-batch gradient steps with a decaying step and an L2 penalty; each
step is one Spark aggregate over the training rows and the weights (one per
bucket, so their size is fixed by the feature count) stay on the driver.
``logreg_lbfgs_fit`` minimises the same penalised loss to convergence with
``pyspark.ml``.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _weights_literal(w) -> tuple[Column, str]:
    """The weights as one array literal and the type to sum them in.

    Exact ``Decimal`` weights stay decimal, so margins that should be exactly
    zero are; float weights are doubles.  An array literal is shared by all
    rows and does not change the generated code when the weights change.
    """
    values = list(w)
    if values and all(isinstance(x, Decimal) for x in values):
        scale = max(0, max(-x.as_tuple().exponent for x in values))
        elem, acc = f"decimal(18,{scale})", f"decimal(38,{scale})"
        text = ",".join(str(x) for x in values)
    else:
        elem = acc = "double"
        text = ",".join(repr(float(x)) for x in values)
    # One string literal split and cast in the JVM: a single call from Python
    # however many weights there are, folded to a constant by the optimizer.
    return F.split(F.lit(text), ",").cast(f"array<{elem}>"), acc


def _fold_margin(buckets_col: str, weights) -> Column:
    """``w . x`` for a row whose features are its token bucket array, in the weights' own type.

    Summing the weight of every token's bucket equals the dot product with the
    per-bucket counts, and needs no shuffle.
    """
    w, acc_type = _weights_literal(weights)
    return F.aggregate(F.col(buckets_col), F.lit(0).cast(acc_type),
                       lambda acc, b: (acc + F.element_at(w, b + 1)).cast(acc_type))


def logreg_gd_fit(train: DataFrame, num_features: int = 1000, iterations: int = 100,
                  step: float = 1.0, reg: float = 0.01, tol: float = 0.001,
                  buckets_col: str = "buckets", label_col: str = "label",
                  train_rows: int | None = None) -> tuple[np.ndarray, int]:
    """Full-batch gradient steps; returns the weights and the steps taken.

    For t = 1, 2, ...: eta = step / sqrt(t); g is the mean over training rows
    of (sigmoid(w . x) - y) x; w <- w (1 - reg eta) - eta g.  After a step
    t > 1, stop when |w' - w| < tol max(|w'|, 1).  No intercept.

    ``train`` holds one row per training example with its bucket array (an
    example may have none).  Each example's buckets are counted once; the
    steps then work on as many numbers as it has different buckets.  The
    counts are persisted for the iterations, in the partitions of the scan.
    """
    buckets = F.col(buckets_col)
    cells = F.transform(F.array_distinct(buckets), lambda b: F.struct(
        b.alias("bucket"), F.size(F.filter(buckets, lambda x: x == b)).cast("double").alias("n")))
    picked = train.select(cells.alias("_cells"), F.col(label_col).cast("double").alias("_y"))
    n = train_rows if train_rows is not None else picked.count()
    data = picked.persist()
    try:
        w = np.zeros(num_features)
        steps = 0
        if n == 0:
            return w, steps
        for t in range(1, iterations + 1):
            weights, _ = _weights_literal(w)
            margin = F.aggregate("_cells", F.lit(0.0), lambda acc, c: acc + F.element_at(weights, c["bucket"] + 1) * c["n"])
            err = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) - F.col("_y")
            scored = data.select("_cells", err.alias("_err"))
            grad_rows = (scored.select(F.inline("_cells"), "_err")
                         .groupBy("bucket").agg(F.sum(F.col("_err") * F.col("n")).alias("g"))).collect()
            g = np.zeros(num_features)
            for r in grad_rows:
                g[r["bucket"]] = r["g"]
            g /= n
            eta = step / math.sqrt(t)
            new_w = w * (1.0 - reg * eta) - eta * g
            steps = t
            diff = float(np.linalg.norm(new_w - w))
            w = new_w
            if t > 1 and diff < tol * max(float(np.linalg.norm(w)), 1.0):
                break
        return w, steps
    finally:
        data.unpersist()


def logreg_predict(df: DataFrame, weights, buckets_col: str = "buckets") -> DataFrame:
    """Add ``margin`` and ``prediction`` (1.0 when the margin is positive).

    sigmoid(m) > 0.5 exactly when m > 0.  A row without tokens has margin 0
    and is predicted 0.
    """
    exact = _fold_margin(buckets_col, weights)
    return (df.withColumn("margin", exact.cast("double"))
            .withColumn("prediction", F.when(exact > 0, 1.0).otherwise(0.0)))


def accuracy(scored: DataFrame, denominator: int | None = None,
             prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Correct predictions and their share of the rows scored (or of ``denominator``)."""
    correct = F.count_if(F.col(prediction) == F.col(label))
    total = F.count(F.lit(1)) if denominator is None else F.lit(denominator)
    return scored.agg(correct.alias("correct"), total.alias("_total")).select(
        "correct", F.when(F.col("_total") > 0, F.col("correct") / F.col("_total")).alias("accuracy"))


def logreg_lbfgs_fit(train: DataFrame, reg: float = 0.01, max_iter: int = 100,
                     features_col: str = "features", label_col: str = "label"):
    """Penalised logistic regression fitted by L-BFGS (``pyspark.ml``).

    The loss is the mean log loss plus ``reg / 2`` times the squared weight
    norm, with no intercept and no standardisation.
    """
    lr = LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=reg,
                            elasticNetParam=0.0, fitIntercept=False, standardization=False,
                            maxIter=max_iter, tol=1e-9, family="binomial")
    return lr.fit(train)
