"""Streaming jobs: files arrive in several deliveries, the job stops and
restarts, and the kept table still equals the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from quarry.operators.classification import logreg_predict
from quarry.operators.features import token_buckets
from quarry.plans import bookings, corpus, mail, pickups, ratings
from quarry.streaming import jobs


def _deliver(src_dir: str, table: str, landing: str, start: int, stop: int, parts: int, name: str) -> None:
    """Write rows [start, stop) of a table into the landing folder as ``parts`` files."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    rows = t.slice(start, stop - start)
    step = max(1, -(-rows.num_rows // parts))
    for i in range(parts):
        chunk = rows.slice(i * step, step)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(landing, f"{table}-{name}-{i:03d}.parquet"))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="quarry-landing-")


def test_destination_counts_survive_restarts(spark, sf0001, landing):
    n = pq.read_metadata(os.path.join(sf0001, "booking_lines.parquet")).num_rows
    state = tempfile.mkdtemp(prefix="quarry-state-")
    _deliver(sf0001, "booking_lines", landing, 0, n // 2, 2, "a")
    jobs.run_destination_counts(spark, landing, state, snapshot_every=2, files_per_batch=1)
    _deliver(sf0001, "booking_lines", landing, n // 2, n, 3, "b")
    jobs.run_destination_counts(spark, landing, state, snapshot_every=2, files_per_batch=1)
    jobs.run_destination_counts(spark, landing, state, snapshot_every=2, files_per_batch=1)
    assert os.path.isdir(os.path.join(state, "counts_snapshots"))
    got = jobs.destination_counts_table(spark, state)
    expected = bookings.complete_destination_counts(spark.read.parquet(os.path.join(sf0001, "booking_lines.parquet")))
    assert _rows(got, ["tolocation", "bookings"]) == _rows(expected, ["tolocation", "bookings"])


def test_corpus_index_counts_each_file_once(spark, sf0001, landing):
    n = pq.read_metadata(os.path.join(sf0001, "corpus_files.parquet")).num_rows
    state = tempfile.mkdtemp(prefix="quarry-state-")
    import shutil
    shutil.copy(os.path.join(sf0001, "stop_list.parquet"), os.path.join(landing, "stop_list.parquet"))
    _deliver(sf0001, "corpus_files", landing, 0, n // 2, 1, "a")
    jobs.run_corpus_index(spark, landing, state, snapshot_every=2, files_per_batch=1)
    _deliver(sf0001, "corpus_files", landing, 0, n, 2, "b")
    jobs.run_corpus_index(spark, landing, state, snapshot_every=2, files_per_batch=1)
    postings = jobs.corpus_postings_table(spark, state)
    expected = corpus.corpus_terms_without_stopwords(spark, sf0001)
    assert _rows(postings, ["path", "term", "n"]) == _rows(expected, ["path", "term", "n"])


def test_ratings_merge_keeps_the_latest_rating(spark, sf0001, landing):
    n = pq.read_metadata(os.path.join(sf0001, "ratings.parquet")).num_rows
    state = tempfile.mkdtemp(prefix="quarry-state-")
    _deliver(sf0001, "ratings", landing, n // 2, n, 2, "late-first")
    jobs.run_ratings_merge(spark, landing, state, snapshot_every=3, files_per_batch=1)
    _deliver(sf0001, "ratings", landing, 0, n // 2, 2, "early-second")
    jobs.run_ratings_merge(spark, landing, state, snapshot_every=3, files_per_batch=1)
    jobs.run_ratings_merge(spark, landing, state, snapshot_every=3, files_per_batch=1)
    assert os.path.isdir(os.path.join(state, "changes_snapshots"))
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    assert _rows(jobs.current_ratings(spark, state), cols) == _rows(ratings.clean_ratings(spark, sf0001), cols)
    rejected = spark.read.parquet(f"{state}/quarantine").count()
    assert rejected == ratings.rating_checks(spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))) \
        .where("reason IS NOT NULL").count()


def test_spam_scoring_scores_every_mail_once(spark, sf0001, landing):
    n = pq.read_metadata(os.path.join(sf0001, "mail_lines.parquet")).num_rows
    state = tempfile.mkdtemp(prefix="quarry-state-")
    weights = mail.stand_in_weights()
    _deliver(sf0001, "mail_lines", landing, 0, n // 3, 1, "a")
    jobs.run_spam_scoring(spark, landing, state, weights)
    _deliver(sf0001, "mail_lines", landing, n // 3, n, 2, "b")
    jobs.run_spam_scoring(spark, landing, state, weights)
    jobs.run_spam_scoring(spark, landing, state, weights)
    got = spark.read.parquet(f"{state}/scores")
    mails = spark.read.parquet(os.path.join(sf0001, "mail_lines.parquet"))
    expected = logreg_predict(token_buckets(mails, "text"), weights)
    assert _rows(got, ["mail_id", "prediction"]) == _rows(expected, ["mail_id", "prediction"])


def test_stream_query_over_a_data_folder_is_repeatable(spark, sf0001):
    first = _rows(jobs.stream_destination_counts(spark, sf0001), ["tolocation", "bookings"])
    again = _rows(jobs.stream_destination_counts(spark, sf0001), ["tolocation", "bookings"])
    assert first == again


def test_ratings_merge_survives_a_failure_inside_a_batch(spark, sf0001, landing, monkeypatch):
    n = pq.read_metadata(os.path.join(sf0001, "ratings.parquet")).num_rows
    state = tempfile.mkdtemp(prefix="quarry-state-")
    _deliver(sf0001, "ratings", landing, 0, n, 3, "all")
    real = jobs.logged_batch_writer
    failed = []

    def flaky(*args, **kwargs):
        write = real(*args, **kwargs)

        def write_then_fail_once(batch, batch_id):
            write(batch, batch_id)
            if batch_id == 1 and not failed:
                failed.append(batch_id)
                raise RuntimeError("simulated loss after the batch output was written")

        return write_then_fail_once

    monkeypatch.setattr(jobs, "logged_batch_writer", flaky)
    with pytest.raises(Exception):
        jobs.run_ratings_merge(spark, landing, state, files_per_batch=1)
    assert failed == [1]
    jobs.run_ratings_merge(spark, landing, state, files_per_batch=1)
    cols = ["user_id", "movie_id", "rating", "rated_at"]
    assert _rows(jobs.current_ratings(spark, state), cols) == _rows(ratings.clean_ratings(spark, sf0001), cols)
    rejected = spark.read.parquet(f"{state}/quarantine").count()
    assert rejected == ratings.rating_checks(spark.read.parquet(os.path.join(sf0001, "ratings.parquet"))) \
        .where("reason IS NOT NULL").count()
