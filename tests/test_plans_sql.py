"""Each job with an exact result matches its DuckDB SQL."""

from __future__ import annotations

import pytest

from quarry.plans import bookings, corpus, files, inventory, mail, pickups, posts, ratings
from tests.oracle import assert_same

CASES = [
    (bookings.top_destinations, bookings.TOP_DESTINATIONS_SQL),
    (bookings.destination_ranking, bookings.DESTINATION_RANKING_SQL),
    (bookings.destination_counts_all_lines, bookings.DESTINATION_COUNTS_ALL_LINES_SQL),
    (bookings.booking_field_profile, bookings.BOOKING_FIELD_PROFILE_SQL),
    (bookings.parse_bookings, bookings.PARSE_BOOKINGS_SQL),
    (bookings.booking_fill_empty, bookings.BOOKING_FILL_EMPTY_SQL),
    (bookings.booking_validation_report, bookings.BOOKING_VALIDATION_REPORT_SQL),
    (bookings.booking_route_counts, bookings.BOOKING_ROUTE_COUNTS_SQL),
    (bookings.destination_passengers, bookings.DESTINATION_PASSENGERS_SQL),
    (pickups.parse_pickups, pickups.PARSE_PICKUPS_SQL),
    (pickups.pickup_header_rows, pickups.PICKUP_HEADER_ROWS_SQL),
    (pickups.invalid_pickup_times, pickups.INVALID_PICKUP_TIMES_SQL),
    (pickups.pickup_validation_report, pickups.PICKUP_VALIDATION_REPORT_SQL),
    (pickups.pickup_preview, pickups.PICKUP_PREVIEW_SQL),
    (pickups.pickup_split, pickups.PICKUP_SPLIT_SQL),
    (pickups.pickup_feature_vectors, pickups.PICKUP_FEATURE_VECTORS_SQL),
    (pickups.pickup_training_summary, pickups.PICKUP_TRAINING_SUMMARY_SQL),
    (pickups.pickup_train_means, pickups.PICKUP_TRAIN_MEANS_SQL),
    (pickups.pickups_per_base, pickups.PICKUPS_PER_BASE_SQL),
    (pickups.pickup_assign_fixed_centres, pickups.PICKUP_ASSIGN_FIXED_CENTRES_SQL),
    (pickups.pickup_cluster_sizes_fixed, pickups.PICKUP_CLUSTER_SIZES_FIXED_SQL),
    (pickups.pickup_scored_export, pickups.PICKUP_SCORED_EXPORT_SQL),
    (posts.parse_posts, posts.PARSE_POSTS_SQL),
    (posts.post_text_features, posts.POST_TEXT_FEATURES_SQL),
    (files.list_glob_files, files.LIST_GLOB_FILES_SQL),
    (files.corpus_file_stats, files.CORPUS_FILE_STATS_SQL),
    (files.export_glob_lines, files.EXPORT_GLOB_LINES_SQL),
    (files.export_glob_chars, files.EXPORT_GLOB_CHARS_SQL),
    (corpus.load_stopwords, corpus.LOAD_STOPWORDS_SQL),
    (corpus.corpus_tokens, corpus.CORPUS_TOKENS_SQL),
    (corpus.corpus_term_counts, corpus.CORPUS_TERM_COUNTS_SQL),
    (corpus.corpus_terms_without_stopwords, corpus.CORPUS_TERMS_WITHOUT_STOPWORDS_SQL),
    (corpus.corpus_stopword_tokens, corpus.CORPUS_STOPWORD_TOKENS_SQL),
    (corpus.text_index_term_positions, corpus.TEXT_INDEX_TERM_POSITIONS_SQL),
    (corpus.text_index_by_term, corpus.TEXT_INDEX_BY_TERM_SQL),
    (corpus.text_index_by_file_as_written, corpus.TEXT_INDEX_BY_FILE_AS_WRITTEN_SQL),
    (corpus.formatted_postings, corpus.FORMATTED_POSTINGS_SQL),
    (corpus.corpus_file_keywords, corpus.CORPUS_FILE_KEYWORDS_SQL),
    (corpus.term_document_frequency, corpus.TERM_DOCUMENT_FREQUENCY_SQL),
    (corpus.top_terms_without_stopwords, corpus.TOP_TERMS_WITHOUT_STOPWORDS_SQL),
    (mail.mail_space_tokens, mail.MAIL_SPACE_TOKENS_SQL),
    (mail.mail_hashed_features, mail.MAIL_HASHED_FEATURES_SQL),
    (mail.labelled_mails, mail.LABELLED_MAILS_SQL),
    (mail.mail_split, mail.MAIL_SPLIT_SQL),
    (mail.spam_predict_given_weights, mail.SPAM_PREDICT_GIVEN_WEIGHTS_SQL),
    (ratings.clean_ratings, ratings.CLEAN_RATINGS_SQL),
    (ratings.ratings_validation_report, ratings.RATINGS_VALIDATION_REPORT_SQL),
    (ratings.rating_splits, ratings.RATING_SPLITS_SQL),
    (ratings.rating_split_counts, ratings.RATING_SPLIT_COUNTS_SQL),
    (ratings.movie_mean_baseline_rmse, ratings.MOVIE_MEAN_BASELINE_RMSE_SQL),
    (ratings.als_predict_fixed_factors, ratings.ALS_PREDICT_FIXED_FACTORS_SQL),
    (ratings.als_rmse_fixed_factors, ratings.ALS_RMSE_FIXED_FACTORS_SQL),
    (ratings.rmse_as_written, ratings.RMSE_AS_WRITTEN_SQL),
    (ratings.movie_rating_stats, ratings.MOVIE_RATING_STATS_SQL),
    (ratings.distinct_raters, ratings.DISTINCT_RATERS_SQL),
    (ratings.top_movies_by_ratings, ratings.TOP_MOVIES_BY_RATINGS_SQL),
    (ratings.similar_movies, ratings.SIMILAR_MOVIES_SQL),
    (ratings.parse_movies, ratings.PARSE_MOVIES_SQL),
    (ratings.movie_lines_unquoted, ratings.MOVIE_LINES_UNQUOTED_SQL),
    (inventory.table_row_counts, inventory.TABLE_ROW_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_top_destinations_order(spark, sf0001):
    got = [(r.tolocation, r.bookings) for r in bookings.top_destinations(spark, sf0001).collect()]
    counts = [n for _, n in got]
    assert counts == sorted(counts, reverse=True) and len(got) <= 5
    for (a, n), (b, m) in zip(got, got[1:]):
        assert n > m or (n == m and a.encode() < b.encode())
