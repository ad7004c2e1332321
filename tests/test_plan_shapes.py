"""The physical plans look the way the jobs are designed to run."""

from __future__ import annotations

from quarry.plans import bookings, corpus, mail, pickups


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_row_level_jobs(spark, sf0001):
    for job in (bookings.parse_bookings, pickups.parse_pickups, corpus.text_index_by_term,
                mail.mail_hashed_features, mail.spam_predict_given_weights):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_stop_words_are_broadcast(spark, sf0001):
    plan = _plan(corpus.corpus_terms_without_stopwords(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_booking_scan_reads_only_the_line_column(spark, sf0001):
    df = bookings.top_destinations(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_pickup_copies_collapse_in_a_hash_aggregate(spark, sf0001):
    plan = _plan(pickups.parse_pickups(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_counts_merge_map_side_before_the_shuffle(spark, sf0001):
    df = bookings.destination_ranking(spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_a_key_holding_a_third_of_the_rows_is_counted_whole(spark):
    from quarry.plans.ratings import clean_ratings_from
    # Made-up ratings: user 7 rates movie 1 again and again, a third of all rows.
    hot = [(7, 1, float(1 + i % 9) / 2, 1_000 + i) for i in range(3000)]
    rest = [(u, m, 3.0, 500) for u in range(100, 130) for m in range(200)]
    rows = hot + rest
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, rated_at long").repartition(8)
    clean = {(r.user_id, r.movie_id): (r.rating, r.rated_at) for r in clean_ratings_from(df).collect()}
    assert clean[(7, 1)] == (float(1 + 2999 % 9) / 2, 3999)
    assert len(clean) == 1 + 30 * 200
