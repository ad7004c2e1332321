"""Laws of the jobs whose output depends on a fit, on the real tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import mail, pickups, posts, ratings
from tests.oracle import duck_rows


def test_fixed_start_kmeans_matches_numpy(spark, sf0001):
    train = pickups.training_pickups(spark, sf0001).orderBy("line_id").collect()
    pts = np.array([(r.lat, r.lon) for r in train])
    seen, start = set(), []
    for p in map(tuple, pts):
        if p not in seen:
            seen.add(p)
            start.append(p)
        if len(start) == 20:
            break
    c = np.array(start)
    for _ in range(20):
        a = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([pts[a == k].mean(0) if (a == k).any() else c[k] for k in range(len(c))])
        shift = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if shift <= 1e-4:
            break
    sizes = np.bincount(((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1), minlength=len(c))
    got = pickups.pickup_kmeans_fixed_start(spark, sf0001).orderBy("cluster").collect()
    assert np.allclose([(r.lat, r.lon) for r in got], c, atol=1e-9)
    assert [r.size for r in got] == list(sizes)


def test_text_cluster_sizes_add_up(spark, sf0001):
    got = posts.text_clusters(spark, sf0001).orderBy("cluster").collect()
    feats, _ = posts._post_vectors(spark, sf0001)
    assert sum(r.train_size for r in got) == feats.where("part = 'train'").count()
    assert sum(r.test_size for r in got) == feats.where("part = 'test'").count()
    sizes = [r.train_size for r in got]
    assert sizes == sorted(sizes, reverse=True)


def test_spam_gradient_steps_match_numpy(spark, sf0001):
    _, feats = duck_rows(sf0001, mail._MAIL_SQL + "SELECT m.mail_id, m.label, m.part, b.bucket FROM m LEFT JOIN b USING (mail_id)")
    ids = sorted({r[0] for r in feats if r[2] == "train"})
    idx = {m: i for i, m in enumerate(ids)}
    X, y = np.zeros((len(ids), 1000)), np.zeros(len(ids))
    for mid, label, part, b in feats:
        if part == "train":
            y[idx[mid]] = label
            if b is not None:
                X[idx[mid], b] += 1
    w = np.zeros(1000)
    for t in range(1, 101):
        eta = 1 / np.sqrt(t)
        new = w * (1 - 0.01 * eta) - eta * (X.T @ (1 / (1 + np.exp(-(X @ w))) - y) / len(y))
        diff, w = np.linalg.norm(new - w), new
        if t > 1 and diff < 0.001 * max(np.linalg.norm(w), 1):
            break
    got = np.array([r.weight for r in mail.spam_logreg_gd_weights(spark, sf0001).orderBy("bucket").collect()])
    assert np.allclose(got, w, atol=1e-12)


def test_spam_reports_agree(spark, sf0001):
    acc = mail.spam_filter_accuracy(spark, sf0001).first()
    split = mail.mail_split(spark, sf0001)
    assert acc.train_rows == split.where("part = 'train'").count()
    assert acc.test_rows == split.where("part = 'test'").count()
    assert acc.accuracy == pytest.approx(acc.correct / acc.test_rows)
    assert mail.spam_correct_predictions(spark, sf0001).count() == acc.correct
    written = mail.spam_accuracy_as_written(spark, sf0001).first()
    assert written.correct == acc.correct and written.accuracy == pytest.approx(acc.correct / acc.train_rows)
    lbfgs = mail.spam_filter_lbfgs(spark, sf0001).first()
    assert (lbfgs.train_rows, lbfgs.test_rows) == (acc.train_rows, acc.test_rows)
    top = mail.spam_top_weights(spark, sf0001).collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    assert [r.weight for r in top] == sorted((r.weight for r in top), reverse=True)


def test_rating_model_grid_and_factors(spark, sf0001):
    grid = ratings.rating_model_grid(spark, sf0001).collect()
    assert len(grid) == 8 and sum(r.best for r in grid) == 1
    split = ratings.split_ratings(spark, sf0001)
    train = split.where("part = 'train'")
    scored = (split.where("part = 'validation'")
              .join(train.select("user_id").distinct(), "user_id", "left_semi")
              .join(train.select("movie_id").distinct(), "movie_id", "left_semi").count())
    assert all(r.scored == scored for r in grid)
    best = min(grid, key=lambda r: (r.rmse, r.rank, r.reg, r.max_iter))
    assert next(r for r in grid if r.best) == best
    test = ratings.rating_model_test_rmse(spark, sf0001).first()
    assert test.test == split.where("part = 'test'").count()
    assert (test.rank, test.reg, test.max_iter) == (best.rank, best.reg, best.max_iter)
    factors = ratings.als_fit_factors(spark, sf0001)
    users = factors.where("kind = 'user'").select("id")
    assert users.count() == users.distinct().count() == train.select("user_id").distinct().count()
    assert factors.where(F.size("features") != 8).count() == 0
    assert factors.where(F.exists("features", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))).count() == 0


def test_recommendations_follow_the_best_model(spark, sf0001):
    split = ratings.split_ratings(spark, sf0001)
    rated = {(r.user_id, r.movie_id) for r in split.collect()}
    train = split.where("part = 'train'")
    users = {r.user_id for r in train.collect()}
    movies = {r.movie_id for r in train.collect()}
    titles = {r.movie_id: r.title for r in ratings.parse_movies(spark, sf0001).collect()}
    by_user: dict[int, list] = {}
    for r in ratings.movie_recommendations(spark, sf0001).collect():
        by_user.setdefault(r.user_id, []).append(r)
        assert (r.user_id, r.movie_id) not in rated and r.movie_id in movies and r.title == titles.get(r.movie_id)
    for user in users:
        left = len(movies - {m for u, m in rated if u == user})
        rows = sorted(by_user.pop(user, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(10, left) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
    assert not by_user


def test_text_cluster_terms_describe_the_same_clusters(spark, sf0001):
    sizes = {r.cluster: r.train_size + r.test_size for r in posts.text_clusters(spark, sf0001).collect()}
    rows = posts.text_cluster_terms(spark, sf0001).orderBy("cluster", "rank").collect()
    assert rows and all(r.posts <= r.cluster_posts == sizes[r.cluster] for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a.cluster < b.cluster or (b["rank"] == a["rank"] + 1 and (-a.posts, a.term) < (-b.posts, b.term))


def test_demand_by_hour_counts_every_timed_pickup(spark, sf0001):
    valid = pickups.valid_pickups(spark, sf0001).where("pickup_at IS NOT NULL")
    hours = {(r.weekday, r.hour): r.n for r in valid.select(
        (F.weekday("pickup_at") + 1).alias("weekday"), F.hour("pickup_at").alias("hour")).groupBy("weekday", "hour").agg(
        F.count("*").alias("n")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # clock times must not move with it
    try:
        rows = pickups.pickup_demand_by_hour(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got: dict = {}
    for r in rows:
        got[r.weekday, r.hour] = got.get((r.weekday, r.hour), 0) + r.pickups
    assert got == hours
    centres = {(r.cluster, r.lat, r.lon) for r in pickups.pickup_kmeans_fixed_start(spark, sf0001).collect()}
    assert {(r.cluster, r.lat, r.lon) for r in rows} <= centres


def test_spam_filter_errors_agree_with_all_pairs(spark, sf0001):
    _, _, scored = mail._test_scores(spark, sf0001)
    rows = [(r.label, r.prediction, round(r.margin, 9)) for r in scored.collect()]
    spam, ham = [s for y, _, s in rows if y == 1], [s for y, _, s in rows if y == 0]
    got = mail.spam_filter_errors(spark, sf0001).first()
    assert (got.spam, got.ham) == (len(spam), len(ham))
    assert got.caught_spam == sum(y == p == 1 for y, p, _ in rows) and got.lost_ham == sum(y == 0 < p for y, p, _ in rows)
    wins = sum((a > b) + (a == b) / 2 for a in spam for b in ham)
    assert got.auc == pytest.approx(wins / (len(spam) * len(ham)))
    murmur = mail.spam_filter_murmur_accuracy(spark, sf0001).first()
    assert murmur.test_rows == got.spam + got.ham and 0 <= murmur.accuracy <= 1
