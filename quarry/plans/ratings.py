"""Movie ratings and the movie catalog: cleaning, splits, baselines and ALS.

Raw inputs: ``ratings(user_id, movie_id, rating, rated_at)``, a typed export
with nulls, out-of-range scores, re-ratings and exact copies; and
``movie_lines(line_no, line)``, the catalog as CSV lines ``movieId,title,
genres`` whose header recurs and whose ids may recur with a corrected title.

A clean rating has a score in [0.5, 5.0] and a time; each (user, movie)
keeps its latest rating, ties going to the higher score.  Clean pairs are
split 70/30 into a test part and the rest, and the rest 70/30 into training
and validation, by md5 of the seed and the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from quarry.functions.strings import csv_fields, is_integer_text, java_split
from quarry.operators.profiling import approx_distinct, distinct_values
from quarry.operators.ranking import global_rank, top_k
from quarry.operators.recommendation import (
    SETTINGS_GRID,
    als_fit,
    als_grid_search,
    als_predict,
    factor_tables,
    recommend,
    rmse,
    similar_items,
)
from quarry.operators.relational import build_lookup, drop_header, latest_by, with_once
from quarry.operators.sampling import train_validation_test
from quarry.session import RunTables, stored
from quarry.sources.sinks import sink_overwrite
from quarry.sources.tables import read_table

SPLIT_SEED = 11
PAIR = ["user_id", "movie_id"]


# ---- ratings ----------------------------------------------------------------

def rating_checks(ratings: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid row, else the first rule it breaks."""
    r = F.col("rating")
    reason = (F.when(r.isNull(), F.lit("null_rating"))
              .when((r < 0.5) | (r > 5.0), F.lit("out_of_range"))
              .when(F.col("rated_at").isNull(), F.lit("null_time")))
    return ratings.withColumn("reason", reason)


def clean_ratings_from(ratings: DataFrame) -> DataFrame:
    """Valid rows reduced to the latest rating per (user, movie).

    One aggregate with map-side merging: a heavy rater or a popular movie is
    merged in pieces before the shuffle.
    """
    valid = rating_checks(ratings).where(F.col("reason").isNull())
    return latest_by(valid, PAIR, ["rated_at", "rating"], ["rating", "rated_at"])


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie): user_id, movie_id, rating, rated_at."""
    return clean_ratings_from(read_table(spark, data_dir, "ratings"))


def run_clean_ratings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``ratings_clean`` and ``ratings_quarantine``, replacing earlier output."""
    raw = read_table(spark, data_dir, "ratings")
    sink_overwrite(clean_ratings_from(raw), f"{out_dir}/ratings_clean")
    sink_overwrite(rating_checks(raw).where(F.col("reason").isNotNull()), f"{out_dir}/ratings_quarantine")


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with ``part``: train, validation or test (about 49/21/30)."""
    return train_validation_test(clean_ratings(spark, data_dir), PAIR, SPLIT_SEED)


def rating_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_ratings(spark, data_dir).select("user_id", "movie_id", "part")


def rating_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs in each part."""
    return split_ratings(spark, data_dir).groupBy("part").agg(F.count(F.lit(1)).alias("pairs"))


def movie_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of predicting each movie's mean training rating.

    Validation pairs whose movie has no training rating are unscored.
    """
    split = split_ratings(spark, data_dir)
    means = (split.where(F.col("part") == "train").groupBy("movie_id")
             .agg(F.avg("rating").alias("prediction")))
    validation = split.where(F.col("part") == "validation")
    scored = validation.join(means, "movie_id", "left")
    return rmse(scored).select("scored", (F.col("rows") - F.col("scored")).alias("unscored"), "rmse")


def stand_in_factors(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factor tables computed from ids, for users and movies with a training rating.

    User u gets ((1 + u mod 7) / 7, (1 + u mod 5) / 5); movie m gets
    ((1 + m mod 3) / 3, (1 + m mod 11) / 11).  They let the scoring step be
    checked exactly, independent of any fit.
    """
    train = split.where(F.col("part") == "train")
    u = F.col("id")
    users = train.select(F.col("user_id").alias("id")).distinct().select(
        "id", F.array((1 + u % 7) / 7.0, (1 + u % 5) / 5.0).alias("features"))
    movies = train.select(F.col("movie_id").alias("id")).distinct().select(
        "id", F.array((1 + u % 3) / 3.0, (1 + u % 11) / 11.0).alias("features"))
    return users, movies


def _fixed_factor_predictions(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    split = split_ratings(spark, data_dir)
    users, movies = stand_in_factors(split)
    validation = split.where(F.col("part") == "validation").select(*PAIR, "rating")
    return als_predict(validation, users, movies, how=how)


def als_predict_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in factor predictions for validation pairs, beside the actual rating."""
    return _fixed_factor_predictions(spark, data_dir, "inner").select("user_id", "movie_id", "rating", "prediction")


def als_rmse_fixed_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE of the stand-in factors over the pairs actually scored."""
    scored = _fixed_factor_predictions(spark, data_dir, "left")
    return rmse(scored).select("scored", F.col("rows").alias("validation"), "rmse")


def rmse_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared errors of scored pairs divided by the whole validation count."""
    scored = _fixed_factor_predictions(spark, data_dir, "left")
    return rmse(scored, divide_by="rows").select(F.col("rows").alias("validation"), "rmse")


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id seen in the export, valid rows or not."""
    return distinct_values(read_table(spark, data_dir, "ratings"), "user_id")


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog counts of distinct users and movies."""
    return approx_distinct(read_table(spark, data_dir, "ratings"), {"users": "user_id", "movies": "movie_id"}, 0.005)


def _movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: catalog title, clean rating count and mean, and rank by count."""
    stats = _movie_counts(spark, data_dir).join(parse_movies(spark, data_dir), "movie_id", "left")
    ranked = global_rank(stats, [F.col("ratings").desc(), F.col("movie_id").asc()])
    return ranked.select("movie_id", "title", "ratings", "mean_rating", "rank")


def top_movies_by_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies with titles; titles are joined to ``k`` rows only."""
    order = [F.col("ratings").desc(), F.col("movie_id").asc()]
    top = top_k(_movie_counts(spark, data_dir).select("movie_id", "ratings"), order, k)
    titled = top.join(parse_movies(spark, data_dir), "movie_id", "left")
    return top_k(titled, order, k, rank_col="rank").select("rank", "movie_id", "title", "ratings")


# ---- catalog ----------------------------------------------------------------

def _catalog_body(lines: DataFrame) -> DataFrame:
    """Catalog lines without headers (line 0 and its repeats) and blank lines."""
    body = drop_header(lines, "line", order_col="line_no")
    return body.where(~F.col("line").rlike(r"^\s*$"))


def classify_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse catalog lines honouring quotes; ``reason`` marks lines without an integer id."""
    fields = csv_fields(F.col("line"), ["movie_id", "title"])
    parsed = with_once(_catalog_body(lines).select("line_no", "line"), "f", fields)
    raw_id = F.col("f.movie_id")
    ok = F.coalesce(is_integer_text(raw_id) & raw_id.try_cast("long").isNotNull(), F.lit(False))
    return parsed.select("line_no", "line", raw_id.try_cast("long").alias("movie_id"),
                         F.col("f.title").alias("title"),
                         F.when(~ok, F.lit("bad_movie_id")).alias("reason"))


def movies_from_lines(lines: DataFrame) -> DataFrame:
    """Movie id to title, the line with the largest ``line_no`` winning."""
    good = classify_movie_lines(lines).where(F.col("reason").isNull())
    return build_lookup(good, "movie_id", "title", "line_no")


def parse_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-to-title lookup of the catalog."""
    return movies_from_lines(read_table(spark, data_dir, "movie_lines"))


def run_parse_movies(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``movies`` and ``movies_quarantine``, replacing earlier output."""
    lines = read_table(spark, data_dir, "movie_lines")
    sink_overwrite(movies_from_lines(lines), f"{out_dir}/movies")
    bad = classify_movie_lines(lines).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    sink_overwrite(bad, f"{out_dir}/movies_quarantine")


def movie_lines_unquoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog cut at every comma, quotes ignored and ids kept as text."""
    lines = drop_header(read_table(spark, data_dir, "movie_lines"), "line", order_col="line_no")
    fields = lines.select("line_no", java_split(F.col("line"), ",").alias("fields"))
    kept = fields.where(F.size("fields") >= 2).select(
        "line_no", F.get(F.col("fields"), 0).alias("movie_id"), F.get(F.col("fields"), 1).alias("title"))
    return build_lookup(kept, "movie_id", "title", "line_no")


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of the export, matching what cleaning rejects and collapses.

    Exact copies come from one grouping of whole rows whose group sizes also
    carry the other row counts, so the export is shuffled once for them.
    """
    raw = rating_checks(read_table(spark, data_dir, "ratings"))
    groups = raw.groupBy("user_id", "movie_id", "rating", "rated_at", "reason").agg(F.count(F.lit(1)).alias("c"))
    c, reason = F.col("c"), F.col("reason")
    rows_part = groups.agg(
        F.coalesce(F.sum(c), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("rating").isNull(), c)), F.lit(0)).alias("null_rating"),
        F.coalesce(F.sum(F.when(F.col("rating").isNotNull() & ((F.col("rating") < 0.5) | (F.col("rating") > 5.0)), c)),
                   F.lit(0)).alias("out_of_range"),
        F.coalesce(F.sum(F.when(F.col("rated_at").isNull(), c)), F.lit(0)).alias("null_time"),
        F.coalesce(F.sum(c) - F.count(F.lit(1)), F.lit(0)).alias("exact_copies"),
        F.coalesce(F.sum(F.when(reason.isNull(), c)), F.lit(0)).alias("_valid"),
    ).withColumn("_k", F.lit(0))
    clean = clean_ratings_from(read_table(spark, data_dir, "ratings")).select("movie_id")
    movies = parse_movies(spark, data_dir).select("movie_id", F.lit(True).alias("_known"))
    pairs_part = clean.join(movies, "movie_id", "left").agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(F.col("_known").isNull()).alias("unknown_movie")).withColumn("_k", F.lit(0))
    both = rows_part.join(pairs_part, "_k")
    return both.select("rows", "null_rating", "out_of_range", "null_time", "exact_copies",
                       (F.col("_valid") - F.col("clean")).alias("superseded"), "clean", "unknown_movie")


# ---- factor models ------------------------------------------------------------

def _parts(split: DataFrame):
    cols = [*PAIR, "rating"]
    return tuple(split.where(F.col("part") == p).select(*cols) for p in ("train", "validation", "test"))


def _train_validation(spark: SparkSession, data_dir: str):
    return _parts(split_ratings(spark, data_dir))


@contextmanager
def _kept_split(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """The clean, split ratings, persisted for as long as the fits need them.

    They are written once first: a table is read in as many parts as its size asks for, while rows
    persisted straight from a shuffle keep all its partitions, which every fit would then visit.
    """
    tables = RunTables(spark, "rating-parts")
    split = tables.store(split_ratings(spark, data_dir), "split").persist()
    try:
        yield split
    finally:
        split.unpersist()
        tables.remove("split")


def _grid_on(split: DataFrame):
    """Run the grid on a persisted split; returns the rows and the best model."""
    train, validation, _ = _parts(split)
    return als_grid_search(train, validation, SETTINGS_GRID, SPLIT_SEED)


def _grid_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    best = None
    for i, r in enumerate(rows):
        if r["rmse"] is not None and (best is None or r["rmse"] < rows[best]["rmse"]):
            best = i
    schema = StructType([StructField("rank", IntegerType()), StructField("reg", DoubleType()),
                         StructField("max_iter", IntegerType()), StructField("scored", LongType()),
                         StructField("rmse", DoubleType()), StructField("best", BooleanType())])
    data = [(r["rank"], float(r["reg"]), r["max_iter"], int(r["scored"]), r["rmse"], i == best)
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def rating_model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight ALS settings (rank 8/12, reg 1/10, 10/20 iterations) fitted on the
    training part and scored on validation; the lowest RMSE is flagged best.

    The cleaned, split ratings are persisted once for all eight fits.
    """
    with _kept_split(spark, data_dir) as split:
        rows, _ = _grid_on(split)
    return _grid_frame(spark, rows)


def rating_model_test_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out test RMSE of the best grid model."""
    with _kept_split(spark, data_dir) as split:
        rows, best_model = _grid_on(split)
        best = _grid_frame(spark, rows).where("best").first()
        test = _parts(split)[2]
        if best_model is None:
            scored = test.withColumn("prediction", F.lit(None).cast("double"))
        else:
            users, items = factor_tables(best_model)
            scored = als_predict(test, users, items, how="left")
        result = rmse(scored).first()
    schema = "rank int, reg double, max_iter int, test bigint, scored bigint, rmse double"
    return spark.createDataFrame([(best["rank"] if best else None, best["reg"] if best else None,
                                   best["max_iter"] if best else None, result["rows"], result["scored"],
                                   result["rmse"])], schema)


def movie_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies that each user would rate highest among those they have not rated.

    Predictions come from the best model of the settings grid.  Users and movies without a
    training rating are unknown to it and absent.
    """
    with _kept_split(spark, data_dir) as split:
        _, model = _grid_on(split)
        if model is None:
            return spark.createDataFrame([], "user_id long, rank int, movie_id long, title string, score double")
        users, movies = factor_tables(model)
        top = stored(recommend(users, movies, split.select(*PAIR), k), "recommendations")
    return top.join(parse_movies(spark, data_dir), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", "score")


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each movie the ``k`` movies most alike in who rated them and how highly, with titles."""
    titles = parse_movies(spark, data_dir).withColumnRenamed("movie_id", "similar_id")
    return similar_items(clean_ratings(spark, data_dir), k).join(titles, "similar_id", "left").select(
        "movie_id", "rank", "similar_id", "title", "common_users", "score")


def run_rating_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The rating model job: grid results and the best model's factors, saved."""
    with _kept_split(spark, data_dir) as split:
        rows, best_model = _grid_on(split)
        grid = _grid_frame(spark, rows)
        sink_overwrite(grid, f"{out_dir}/grid")
        if best_model is not None:
            users, items = factor_tables(best_model)
            sink_overwrite(users, f"{out_dir}/best_user_factors")
            sink_overwrite(items, f"{out_dir}/best_movie_factors")
    return grid


def als_fit_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie factors of one fit (rank 8, reg 1.0, 10 iterations, seed 11)."""
    train = _train_validation(spark, data_dir)[0].persist()
    try:
        model = als_fit(train, rank=8, max_iter=10, reg=1.0, seed=SPLIT_SEED)
    finally:
        train.unpersist()
    users, items = factor_tables(model)
    return (users.select(F.lit("user").alias("kind"), "id", "features")
            .unionByName(items.select(F.lit("movie").alias("kind"), "id", "features")))


def run_als_factors(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Save the factors of that fit as ``user_factors`` and ``movie_factors``."""
    factors = stored(als_fit_factors(spark, data_dir), "factors")
    for kind in ("user", "movie"):
        sink_overwrite(factors.where(F.col("kind") == kind).drop("kind"), f"{out_dir}/{kind}_factors")
    return factors


# DuckDB SQL stating the same results, over the raw ``ratings`` and ``movie_lines`` tables.
_CLEAN_RATINGS_SQL = """
WITH v AS (SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND rated_at IS NOT NULL),
clean AS (SELECT DISTINCT ON (user_id, movie_id) user_id, movie_id, rating, rated_at
          FROM v ORDER BY user_id, movie_id, rated_at DESC, rating DESC),
s AS (SELECT *, CASE WHEN ('0x' || substr(md5('11:' || user_id || ':' || movie_id), 1, 8))::UBIGINT / 4294967296.0 >= 0.7 THEN 'test'
                     WHEN ('0x' || substr(md5('11:2:' || user_id || ':' || movie_id), 1, 8))::UBIGINT / 4294967296.0 < 0.7 THEN 'train'
                     ELSE 'validation' END AS part
      FROM clean),
tu AS (SELECT DISTINCT user_id FROM s WHERE part = 'train'),
tm AS (SELECT DISTINCT movie_id FROM s WHERE part = 'train'),
fixed AS (SELECT s.user_id, s.movie_id, s.rating,
                 ((1 + s.user_id % 7) / 7.0) * ((1 + s.movie_id % 3) / 3.0)
                 + ((1 + s.user_id % 5) / 5.0) * ((1 + s.movie_id % 11) / 11.0) AS prediction
          FROM s JOIN tu USING (user_id) JOIN tm USING (movie_id) WHERE s.part = 'validation')
"""

_MOVIES_SQL = r"""
, header AS (SELECT lower(line) AS h FROM movie_lines ORDER BY line_no LIMIT 1),
body AS (SELECT line_no, line FROM movie_lines, header WHERE lower(line) <> h AND NOT regexp_matches(line, '^\s*$')),
f AS (SELECT line_no,
             regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*)', 1) AS f0,
             CASE WHEN regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"]*),')
                  THEN regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*)', 1) END AS f1
      FROM body),
u AS (SELECT line_no,
             nullif(CASE WHEN f0 LIKE '"%' THEN replace(f0[2:-2], '""', '"') ELSE f0 END, '') AS id_text,
             nullif(CASE WHEN f1 LIKE '"%' THEN replace(f1[2:-2], '""', '"') ELSE f1 END, '') AS title
      FROM f),
movies AS (SELECT CAST(id_text AS BIGINT) AS movie_id, arg_max(title, line_no) AS title
           FROM u WHERE regexp_matches(id_text, '^[+-]?[0-9]+$') GROUP BY 1)
"""

CLEAN_RATINGS_SQL = _CLEAN_RATINGS_SQL + "SELECT user_id, movie_id, rating, rated_at FROM clean"

RATING_SPLITS_SQL = _CLEAN_RATINGS_SQL + "SELECT user_id, movie_id, part FROM s"

RATING_SPLIT_COUNTS_SQL = _CLEAN_RATINGS_SQL + "SELECT part, count(*) AS pairs FROM s GROUP BY part"

MOVIE_MEAN_BASELINE_RMSE_SQL = _CLEAN_RATINGS_SQL + """
, means AS (SELECT movie_id, avg(rating) AS m FROM s WHERE part = 'train' GROUP BY movie_id)
SELECT count(m) AS scored, count(*) - count(m) AS unscored, sqrt(avg((m - rating) ^ 2)) AS rmse
FROM s LEFT JOIN means USING (movie_id) WHERE part = 'validation'
"""

ALS_PREDICT_FIXED_FACTORS_SQL = _CLEAN_RATINGS_SQL + "SELECT user_id, movie_id, rating, prediction FROM fixed"

ALS_RMSE_FIXED_FACTORS_SQL = _CLEAN_RATINGS_SQL + """
SELECT (SELECT count(*) FROM fixed) AS scored, (SELECT count(*) FROM s WHERE part = 'validation') AS validation,
       (SELECT sqrt(avg((prediction - rating) ^ 2)) FROM fixed) AS rmse
"""

RMSE_AS_WRITTEN_SQL = _CLEAN_RATINGS_SQL + """
, n AS (SELECT count(*) AS validation FROM s WHERE part = 'validation')
SELECT validation, CASE WHEN validation > 0
                        THEN sqrt(coalesce((SELECT sum((prediction - rating) ^ 2) FROM fixed), 0) / validation) END AS rmse
FROM n
"""

DISTINCT_RATERS_SQL = "SELECT DISTINCT user_id FROM ratings"

PARSE_MOVIES_SQL = "WITH x AS (SELECT 1)" + _MOVIES_SQL + "SELECT movie_id, title FROM movies"

MOVIE_LINES_UNQUOTED_SQL = r"""
WITH header AS (SELECT lower(line) AS h FROM movie_lines ORDER BY line_no LIMIT 1),
body AS (SELECT line_no, line FROM movie_lines, header WHERE lower(line) <> h),
f AS (SELECT line_no, CASE WHEN line = '' THEN ['']
                           WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM body)
SELECT fields[1] AS movie_id, arg_max(fields[2], line_no) AS title FROM f WHERE len(fields) >= 2 GROUP BY 1
"""

MOVIE_RATING_STATS_SQL = _CLEAN_RATINGS_SQL + _MOVIES_SQL + """
, st AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM clean GROUP BY movie_id)
SELECT st.movie_id, movies.title, ratings, mean_rating,
       CAST(row_number() OVER (ORDER BY ratings DESC, st.movie_id) AS INTEGER) AS rank
FROM st LEFT JOIN movies USING (movie_id)
"""

TOP_MOVIES_BY_RATINGS_SQL = _CLEAN_RATINGS_SQL + _MOVIES_SQL + """
, st AS (SELECT movie_id, count(*) AS ratings FROM clean GROUP BY movie_id ORDER BY ratings DESC, movie_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, st.movie_id) AS INTEGER) AS rank, st.movie_id, movies.title, ratings
FROM st LEFT JOIN movies USING (movie_id)
"""

SIMILAR_MOVIES_SQL = _CLEAN_RATINGS_SQL + _MOVIES_SQL + """
, norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM clean GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common_users, sum(a.rating * b.rating) AS product
          FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
scored AS (SELECT p.*, product / (x.norm * y.norm) AS score
           FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = p.similar_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, similar_id) AS INTEGER) AS rank
           FROM scored)
SELECT r.movie_id, rank, similar_id, title, common_users, score
FROM ranked r LEFT JOIN movies m ON m.movie_id = r.similar_id WHERE rank <= 10
"""

RATINGS_VALIDATION_REPORT_SQL = _CLEAN_RATINGS_SQL + _MOVIES_SQL + """
SELECT (SELECT count(*) FROM ratings) AS rows,
       (SELECT count(*) FROM ratings WHERE rating IS NULL) AS null_rating,
       (SELECT count(*) FROM ratings WHERE rating < 0.5 OR rating > 5.0) AS out_of_range,
       (SELECT count(*) FROM ratings WHERE rated_at IS NULL) AS null_time,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_copies,
       (SELECT count(*) FROM v) - (SELECT count(*) FROM clean) AS superseded,
       (SELECT count(*) FROM clean) AS clean,
       (SELECT count(*) FROM clean WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie
"""
