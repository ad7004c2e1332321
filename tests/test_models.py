"""Models checked against brute-force versions and planted structure."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from quarry.operators.classification import accuracy, logreg_gd_fit, logreg_predict


def _lloyd_numpy(points: np.ndarray, start: np.ndarray, iters: int, tol: float):
    c = start.copy()
    for _ in range(iters):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = c.copy()
        for k in range(len(c)):
            if (a == k).any():
                new[k] = points[a == k].mean(0)
        shift = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if shift <= tol:
            break
    return c


def _gd_numpy(X, y, iters=100, reg=0.01, tol=0.001):
    w = np.zeros(X.shape[1])
    for t in range(1, iters + 1):
        eta = 1 / np.sqrt(t)
        g = X.T @ (1 / (1 + np.exp(-(X @ w))) - y) / len(y)
        new = w * (1 - reg * eta) - eta * g
        diff = np.linalg.norm(new - w)
        w = new
        if t > 1 and diff < tol * max(np.linalg.norm(w), 1):
            break
    return w


def test_logreg_gd_matches_numpy_including_empty_rows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        label = float(i % 3 == 0)
        n = 0 if i % 17 == 0 else rnd.randint(1, 12)
        buckets = [rnd.randint(0, 9) + (10 if label else 0) * (rnd.random() < 0.6) for _ in range(n)]
        rows.append((label, [b % 20 for b in buckets]))
    df = spark.createDataFrame(rows, "label double, buckets array<int>")
    w, steps = logreg_gd_fit(df, num_features=20, iterations=30)
    X = np.zeros((len(rows), 20))
    for i, (_, bs) in enumerate(rows):
        for b in bs:
            X[i, b] += 1
    y = np.array([r[0] for r in rows])
    assert np.allclose(w, _gd_numpy(X, y, 30), atol=1e-12)
    scored = logreg_predict(df, w)
    acc = accuracy(scored).first()
    expected = ((X @ w > 0).astype(float) == y).mean()
    assert acc.accuracy == pytest.approx(expected)


def test_logreg_predict_exact_zero_margin_with_decimal_weights(spark):
    weights = [Decimal("0.1"), Decimal("0.2"), Decimal("-0.3")]
    df = spark.createDataFrame([([0, 1, 2],), ([],), ([1],)], "buckets array<int>")
    got = [(r.margin, r.prediction) for r in logreg_predict(df, weights).collect()]
    assert got == [(0.0, 0.0), (0.0, 0.0), (0.2, 1.0)]


def test_accuracy_counts_only_scored_rows_or_the_given_denominator(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (0.0, 0.0), (1.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    assert accuracy(scored).first().accuracy == 0.75
    assert accuracy(scored, denominator=6).first().accuracy == 0.5
