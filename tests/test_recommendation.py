"""Recommendations and similar movies against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.plans import ratings


def _model(seed: int = 1, users: int = 90, items: int = 70, rank: int = 3):
    """An invented factor model with ties, and pairs already seen (user 7 has seen everything but one)."""
    rng = np.random.default_rng(seed)
    u = rng.normal(size=(users, rank)).round(1).astype(np.float32)
    v = rng.normal(size=(items, rank)).round(1).astype(np.float32)
    v[::5] = v[0]
    seen = {(int(a), int(b)) for a, b in zip(rng.integers(0, users, 800), rng.integers(0, items, 800))}
    seen |= {(7, i) for i in range(1, items)} | {(8, i) for i in range(items)} | {(5000, 1), (1, 5000)}
    return u, v, seen


def test_a_fit_reads_the_cleaned_ratings_once(spark, sf0001, monkeypatch):
    cached = []
    fit = ratings.als_fit
    monkeypatch.setattr(ratings, "als_fit", lambda df, **kw: cached.append(df.is_cached) or fit(df, **kw))
    factors = ratings.als_fit_factors(spark, sf0001)
    assert cached == [True]
    assert factors.groupBy("kind", "id").count().where("count > 1").count() == 0


def test_a_grid_reads_few_ratings_in_few_tasks(spark, sf0001, monkeypatch):
    parts = []
    search = ratings.als_grid_search
    monkeypatch.setattr(ratings, "als_grid_search", lambda train, validation, *_: parts.append(
        train.rdd.getNumPartitions()) or search(train, validation, [(2, 1.0, 1)]))
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert ratings.rating_model_grid(spark, sf0001).count() == 1
        assert ratings.rating_model_test_rmse(spark, sf0001).first().test > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(parts) == 2 and max(parts) <= 8


def _ratings():
    """Invented ratings: two users rated nearly everything, most a few movies, and one movie has a user of its own."""
    rng = np.random.default_rng(4)
    pairs = {(int(a), int(b)) for a, b in zip(rng.integers(0, 200, 900), rng.integers(0, 150, 900))}
    pairs |= {(u, m) for u in (500, 501) for m in range(140)} | {(900, 999)}
    return [(u, m, float(rng.integers(1, 11)) / 2) for u, m in sorted(pairs)]
