"""Timestamped posts: CSV lines to typed posts, text features and text clusters.

Raw input: ``post_lines(line_id, file_name, line)``.  Each file opens with
the header ``date,data``, which may recur in other case; fields follow CSV
quoting.  ``date`` is ``M/d/yyyy H:m:s`` wall-clock text read in UTC.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.functions.strings import csv_fields, split_terms, strip_quotes
from quarry.functions.timestamps import parse_mdy_time
from quarry.operators.features import bucket_count_vectors, hashing_tf, l2_normalize_rows, token_buckets
from quarry.operators.ranking import top_k_by_group
from quarry.operators.relational import drop_header, with_once
from quarry.operators.sampling import assign_parts
from quarry.operators.text import load_stopwords, remove_stopwords
from quarry.sources.sinks import sink_overwrite
from quarry.sources.tables import read_table

NUM_FEATURES = 1000
SPLIT_SEED = 5043
TRAIN_SHARE = 0.7
K = 20
MAX_ITER = 20


def classify_posts(lines: DataFrame) -> DataFrame:
    """Header lines dropped (each file's first line and its repeats); the rest
    parsed, with ``reason`` set for lines whose time cannot be read."""
    body = drop_header(lines, "line", order_col="line_id", group_col="file_name")
    f = csv_fields(F.col("line"), ["date", "data"])
    parsed = with_once(body.select("line_id", "file_name", "line"), "f", f)
    date = strip_quotes(F.col("f.date"))
    parsed = with_once(parsed, "ts", parse_mdy_time(date))
    empty = date.isNull() | (date == "")
    return parsed.select(
        "line_id", "file_name", "line",
        F.when(~empty, F.col("ts")).alias("posted_at"),
        F.col("f.data").alias("data"),
        F.when(~empty & F.col("ts").isNull(), F.lit("bad_time")).alias("reason"))


def parsed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classify_posts(read_table(spark, data_dir, "post_lines"))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed posts: line_id, posted_at (UTC) and data."""
    return parsed_posts(spark, data_dir).where(F.col("reason").isNull()).select("line_id", "posted_at", "data")


def run_parse_posts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``posts`` and ``posts_quarantine``, replacing earlier output."""
    c = parsed_posts(spark, data_dir).persist()
    try:
        sink_overwrite(c.where(F.col("reason").isNull()).select("line_id", "posted_at", "data"), f"{out_dir}/posts")
        sink_overwrite(c.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason"),
                       f"{out_dir}/posts_quarantine")
    finally:
        c.unpersist()


def post_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts of each post's text, divided by their Euclidean norm.

    Posts are hash-partitioned by ``line_id`` once; the per-post bucket counts
    and the per-post norm then need no further shuffle.
    """
    posts = parse_posts(spark, data_dir).where(F.col("data").isNotNull()).repartition("line_id")
    counts = hashing_tf(posts, "data", "line_id", NUM_FEATURES, "java")
    return l2_normalize_rows(counts, "line_id").select("line_id", "bucket", "value")


def _post_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    """Posts with text (``data``), their part and L2-normalised bucket count vectors."""
    posts = parse_posts(spark, data_dir).where(F.col("data").isNotNull()).select("line_id", "data")
    parts = assign_parts(posts, ["line_id"], [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"], SPLIT_SEED)
    with_buckets = token_buckets(parts, "data", NUM_FEATURES).select("line_id", "part", "data", "buckets")
    return bucket_count_vectors(with_buckets, normalize=True)


def _fit_clusters(data: DataFrame) -> tuple[KMeansModel, dict[int, tuple[int, int]], list[int]]:
    """Fit on the training rows: the model, training and test posts of each of its clusters, and
    its clusters in the order of their final numbers (descending training size)."""
    km = KMeans(k=K, seed=SPLIT_SEED, maxIter=MAX_ITER, initSteps=5, featuresCol="features",
                predictionCol="raw_cluster")
    model = km.fit(data.where(F.col("part") == "train"))
    sizes = model.transform(data).groupBy("raw_cluster").agg(
        F.count_if(F.col("part") == "train"), F.count_if(F.col("part") == "test")).collect()
    by_raw = {raw: (train, test) for raw, train, test in sizes}
    order = sorted(range(len(model.clusterCenters())), key=lambda c: (-by_raw.get(c, (0, 0))[0], c))
    return model, by_raw, order


def _renumber(order: list[int]) -> Column:
    """The final number of ``raw_cluster``."""
    return F.element_at(F.array(*[F.lit(order.index(c)) for c in range(len(order))]), F.col("raw_cluster") + 1)


def text_clusters(spark: SparkSession, data_dir: str, centres_dir: str | None = None,
                  scored_dir: str | None = None) -> DataFrame:
    """k-means (k=20, seed 5043) of post features fitted on training posts.

    Features are the L2-normalised bucket counts of ``post_text_features``
    as sparse vectors.  Clusters are numbered by descending training size
    (ties by the fitted order); each row has the training and test posts
    nearest its centre.  With ``centres_dir`` / ``scored_dir`` the centres
    (as ``bucket, value`` entries) and the scored test posts are saved.
    """
    vectors, vocabulary = _post_vectors(spark, data_dir)
    data = vectors.drop("data").persist()
    try:
        model, by_raw, order = _fit_clusters(data)
        if centres_dir:
            entries = [(new, vocabulary[j], float(v)) for new, raw in enumerate(order)
                       for j, v in enumerate(model.clusterCenters()[raw]) if v != 0.0]
            sink_overwrite(spark.createDataFrame(entries, "cluster int, bucket int, value double"), centres_dir)
        if scored_dir:
            test = model.transform(data).where(F.col("part") == "test")
            sink_overwrite(test.select("line_id", _renumber(order).alias("cluster")), scored_dir)
    finally:
        data.unpersist()
    schema = StructType([StructField("cluster", IntegerType(), False), StructField("train_size", LongType(), False),
                         StructField("test_size", LongType(), False)])
    rows = [(new, int(by_raw.get(raw, (0, 0))[0]), int(by_raw.get(raw, (0, 0))[1])) for new, raw in enumerate(order)]
    return spark.createDataFrame(rows, schema)


def text_cluster_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What each text cluster is about: the ``k`` terms that most of its posts hold, stop words apart.

    The clusters and their numbers are those of ``text_clusters``.
    """
    vectors, _ = _post_vectors(spark, data_dir)
    data = vectors.drop("data").persist()
    try:
        model, by_raw, order = _fit_clusters(data)
    finally:
        data.unpersist()
    posts = model.transform(vectors).select(_renumber(order).alias("cluster"), "data")
    terms = posts.select("cluster", F.explode(F.array_distinct(split_terms("data"))).alias("term"))
    counts = terms.groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("posts"))
    counts = remove_stopwords(counts, load_stopwords(read_table(spark, data_dir, "stop_list")))
    top = top_k_by_group(counts, ["cluster"], [F.col("posts").desc(), F.col("term").asc()], k)
    sizes = spark.createDataFrame([(new, sum(by_raw.get(raw, (0, 0)))) for new, raw in enumerate(order)],
                                  "cluster int, cluster_posts long")
    return top.join(F.broadcast(sizes), "cluster").select("cluster", "rank", "term", "posts", "cluster_posts")


# DuckDB SQL stating the same results, over the raw ``post_lines`` table.
_POSTS_SQL = r"""
WITH heads AS (SELECT file_name, lower(arg_min(line, line_id)) AS h FROM post_lines GROUP BY file_name),
body AS (SELECT p.line_id, p.line FROM post_lines p JOIN heads USING (file_name) WHERE lower(p.line) <> h),
f AS (SELECT line_id,
             regexp_extract(line, '^("(?:[^"]|"")*"?|[^,"]*)', 1) AS f0,
             CASE WHEN regexp_matches(line, '^(?:"(?:[^"]|"")*"|[^,"]*),')
                  THEN regexp_extract(line, '^(?:"(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"?|[^,"]*)', 1) END AS f1
      FROM body),
u AS (SELECT line_id,
             replace(nullif(CASE WHEN f0 LIKE '"%' THEN replace(regexp_replace(f0[2:], '"$', ''), '""', '"') ELSE f0 END, ''), '"', '') AS d,
             nullif(CASE WHEN f1 LIKE '"%' THEN replace(regexp_replace(f1[2:], '"$', ''), '""', '"') ELSE f1 END, '') AS data
      FROM f),
t AS (SELECT line_id, data, d,
             CASE WHEN regexp_matches(d, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$')
                  THEN try_strptime(d, '%m/%d/%Y %H:%M:%S') END AS posted_at
      FROM u),
posts AS (SELECT line_id, posted_at, data FROM t WHERE coalesce(d, '') = '' OR posted_at IS NOT NULL)
"""

PARSE_POSTS_SQL = _POSTS_SQL + "SELECT line_id, posted_at, data FROM posts"

POST_TEXT_FEATURES_SQL = _POSTS_SQL + r"""
, tok AS (SELECT line_id, unnest(CASE WHEN data = '' THEN [''] WHEN rtrim(data, ' ') = '' THEN []::VARCHAR[]
                                      ELSE string_split(rtrim(data, ' '), ' ') END) AS token
          FROM posts WHERE data IS NOT NULL),
hashed AS (
  SELECT line_id,
         CASE WHEN token = '' THEN 0 ELSE
         list_reduce(list_transform(string_split(token, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                     lambda h, c: CASE WHEN c > 65535
                                       THEN (((h * 31 + 55296 + ((c - 65536) >> 10)) % 4294967296) * 31
                                             + 56320 + ((c - 65536) & 1023)) % 4294967296
                                       ELSE (h * 31 + c) % 4294967296 END,
                     CAST(0 AS BIGINT)) END AS uh
  FROM tok),
counts AS (SELECT line_id, CAST(((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 1000 + 1000) % 1000 AS INTEGER) AS bucket,
                  count(*) AS n FROM hashed GROUP BY 1, 2)
SELECT line_id, bucket, n / sqrt(sum(n * n) OVER (PARTITION BY line_id)) AS value FROM counts
"""
