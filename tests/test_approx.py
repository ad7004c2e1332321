"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import bisect
from quarry.plans import bookings, corpus, pickups, ratings
from tests.oracle import duck_rows


def test_pickup_quantiles_have_ranks_near_q(spark, sf001):
    valid = pickups.parse_pickups(spark, sf001)
    for col in ("lat", "lon"):
        values = sorted(r[0] for r in valid.select(col).collect())
        n = len(values)
        got = pickups.approx_pickup_quantiles(spark, sf001).where(f"column_name = '{col}'").collect()
        assert len(got) == 5
        for r in got:
            lo, hi = bisect.bisect_left(values, r.value), bisect.bisect_right(values, r.value)
            assert r.value in values
            # Some rank of the value (ties span lo..hi) lies within 0.001 n of q n.
            assert lo - 0.001 * n <= r.q * n <= hi + 0.001 * n


def test_distinct_counts_within_tolerance(spark, sf001):
    got = bookings.approx_distinct_destinations(spark, sf001).first()
    _, exact = duck_rows(sf001, bookings._BOOKING_FIELDS_SQL + """
        SELECT count(DISTINCT nullif(fields[3], '')), count(DISTINCT nullif(fields[2], '')) FROM f WHERE len(fields) >= 3""")
    assert abs(got.destinations - exact[0][0]) <= 0.05 * exact[0][0]
    assert abs(got.origins - exact[0][1]) <= 0.05 * exact[0][1]
    raters = ratings.approx_distinct_raters(spark, sf001).first()
    _, exact = duck_rows(sf001, "SELECT count(DISTINCT user_id), count(DISTINCT movie_id) FROM ratings")
    assert abs(raters.users - exact[0][0]) <= 0.02 * exact[0][0]
    assert abs(raters.movies - exact[0][1]) <= 0.02 * exact[0][1]


def test_top_terms_cover_every_clear_heavy_hitter(spark, sf001):
    got = {r.term: r.estimate for r in corpus.approx_top_terms(spark, sf001).collect()}
    exact = {r.term: r.n for r in corpus.corpus_term_counts(spark, sf001).groupBy("term").sum("n")
             .withColumnRenamed("sum(n)", "n").collect()}
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[49] if len(ranked) >= 50 else 0
    assert len(got) == min(50, len(exact))
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.01 * exact[term]
    for term, n in exact.items():
        if n > 1.02 * cut:
            assert term in got
