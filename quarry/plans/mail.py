"""Spam filter: mails to hashed token counts, a linear model and its accuracy.

Raw input: ``mail_lines(mail_id, folder, text)``, one mail per line, filed
under ``spam`` or ``ham``.  A mail's tokens are its text split on single
spaces (``String.split`` rules, so trailing empty tokens are dropped); each
token falls into one of 1,000 buckets by the classic Java string hash.
Mails are split 60/40 into training and test by md5 of ``42:<mail_id>``.

The model is logistic regression without intercept, trained by 100 plain
full-batch gradient steps (step 1/sqrt(t), L2 penalty 0.01), or to the
optimum of the same loss by L-BFGS.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from quarry.operators.classification import (
    accuracy,
    logreg_gd_fit,
    logreg_lbfgs_fit,
    logreg_predict,
)
from quarry.operators.features import bucket_count_vectors, hashing_tf, token_buckets
from quarry.operators.ranking import top_k
from quarry.operators.relational import filter_correct
from quarry.operators.sampling import assign_parts
from quarry.operators.text import tokenize_spaces
from quarry.sources.sinks import sink_overwrite
from quarry.sources.tables import read_table

NUM_FEATURES = 1000
SPLIT_SEED = 42
TRAIN_SHARE = 0.6
ITERATIONS = 100


def _mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw mails of a data folder, spread over the cores for tokenising."""
    return read_table(spark, data_dir, "mail_lines")


def labelled(mails: DataFrame) -> DataFrame:
    """Add ``label``: 1.0 for the spam folder, 0.0 for ham."""
    return mails.withColumn("label", F.when(F.col("folder") == "spam", 1.0).otherwise(0.0))


def with_split(df: DataFrame) -> DataFrame:
    """Add ``part``: train when md5 of ``42:<mail_id>`` falls below 0.6."""
    return assign_parts(df, ["mail_id"], [TRAIN_SHARE, 1 - TRAIN_SHARE], ["train", "test"], SPLIT_SEED)


def mail_table(spark: SparkSession, data_dir: str, hash: str = "java") -> DataFrame:
    """Each mail with its label, part and token bucket array."""
    mails = _mails(spark, data_dir).select("mail_id", "folder", "text")
    return token_buckets(with_split(labelled(mails)), "text", NUM_FEATURES, hash=hash).select(
        "mail_id", "label", "part", "buckets")


def mail_space_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mail's space-separated tokens: mail_id, 0-based position, token."""
    mails = _mails(spark, data_dir)
    return tokenize_spaces(mails, "text", "mail_id").select("mail_id", F.col("pos").cast("int"), "token")


def mail_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per mail and Java-hash bucket."""
    return hashing_tf(_mails(spark, data_dir), "text", "mail_id", NUM_FEATURES, "java")


def mail_hashed_features_murmur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per mail and Murmur3 bucket (``HashingTF``)."""
    return hashing_tf(_mails(spark, data_dir), "text", "mail_id", NUM_FEATURES, "murmur3")


def labelled_mails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam and ham in one labelled set: mail_id, label, text."""
    return labelled(_mails(spark, data_dir)).select("mail_id", "label", "text")


def mail_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mail's part, train or test (60/40, seed 42)."""
    return with_split(_mails(spark, data_dir).select("mail_id")).select("mail_id", "part")


def train_gd_model(spark: SparkSession, data_dir: str, hash: str = "java") -> tuple[np.ndarray, DataFrame]:
    """Fit the gradient-step model; returns the weights and the mail table.

    Only the training rows' buckets and labels are cached, for the
    iterations; scoring afterwards reads the mails once more.
    """
    mails = mail_table(spark, data_dir, hash)
    weights, _ = logreg_gd_fit(mails.where(F.col("part") == "train"), NUM_FEATURES, ITERATIONS)
    return weights, mails


def _weights_frame(spark: SparkSession, weights) -> DataFrame:
    schema = StructType([StructField("bucket", IntegerType(), False), StructField("weight", DoubleType(), False)])
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], schema)


def _test_scores(spark: SparkSession, data_dir: str, hash: str = "java"):
    weights, mails = train_gd_model(spark, data_dir, hash)
    scored = logreg_predict(mails.where(F.col("part") == "test"), weights)
    return weights, mails, scored


def spam_filter_accuracy(spark: SparkSession, data_dir: str, hash: str = "java") -> DataFrame:
    """Held-out accuracy of the gradient-step model: train_rows, test_rows, correct, accuracy."""
    weights, mails, _ = _test_scores(spark, data_dir, hash)
    scored = logreg_predict(mails, weights)
    test = F.col("part") == "test"
    return scored.agg(
        F.count_if(F.col("part") == "train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.count_if(test & (F.col("prediction") == F.col("label"))).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("test_rows") > 0, F.col("correct") / F.col("test_rows")))


def spam_filter_murmur_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """``spam_filter_accuracy`` with Murmur3 buckets, to compare the two hashes on equal terms."""
    return spam_filter_accuracy(spark, data_dir, "murmur3")


def spam_filter_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the filter does to held-out mail: spam caught, ham lost, and how well scores separate them.

    ``auc`` is the share of pairs of a spam and a ham mail in which the spam scores higher, ties
    counting half; scores are equal if they agree to nine decimals.
    """
    _, _, scored = _test_scores(spark, data_dir)
    scored = scored.select("label", "prediction", F.round("margin", 9).alias("score")).persist()
    try:
        spam, ham = F.col("label") == 1, F.col("label") == 0
        counts = scored.agg(F.count_if(spam), F.count_if(ham), F.count_if(spam & (F.col("prediction") == 1)),
                            F.count_if(ham & (F.col("prediction") == 1))).first()
        auc = None
        if counts[0] and counts[1]:  # numBins=0: from all distinct scores
            auc = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(scored)
    finally:
        scored.unpersist()
    return spark.createDataFrame([(*counts, auc)], "spam long, ham long, caught_spam long, lost_ham long, auc double")


def spam_accuracy_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct test predictions divided by the training count."""
    weights, mails, _ = _test_scores(spark, data_dir)
    scored = logreg_predict(mails, weights)
    test = F.col("part") == "test"
    return scored.agg(
        F.count_if(test & (F.col("prediction") == F.col("label"))).alias("correct"),
        F.count_if(F.col("part") == "train").alias("train_rows"),
    ).withColumn("accuracy", F.when(F.col("train_rows") > 0, F.col("correct") / F.col("train_rows")))


def spam_correct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test mails the model classifies correctly: mail_id, label, prediction."""
    _, _, scored = _test_scores(spark, data_dir)
    return filter_correct(scored).select("mail_id", "label", "prediction")


def spam_logreg_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gradient-step model: one weight per bucket 0-999."""
    weights, _ = train_gd_model(spark, data_dir)
    return _weights_frame(spark, weights)


def spam_top_weights(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` buckets with the largest weights (towards spam)."""
    weights = spam_logreg_gd_weights(spark, data_dir)
    return top_k(weights, [F.col("weight").desc(), F.col("bucket").asc()], k, "rank").select("rank", "bucket", "weight")


def run_spam_filter(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The spam filter job: fit, save the weight table, report accuracy."""
    weights, mails = train_gd_model(spark, data_dir)
    sink_overwrite(_weights_frame(spark, weights), f"{out_dir}/weights")
    return accuracy(logreg_predict(mails.where(F.col("part") == "test"), weights))


def stand_in_weights() -> list[Decimal]:
    """A known linear model from bucket numbers: w_b = ((b mod 7) - 3) / 10."""
    return [Decimal((b % 7) - 3) / Decimal(10) for b in range(NUM_FEATURES)]


def spam_predict_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mail scored by the stand-in weights: label, margin and prediction."""
    mails = mail_table(spark, data_dir)
    return logreg_predict(mails, stand_in_weights()).select("mail_id", "label", "margin", "prediction")


def spam_filter_lbfgs(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The same penalised loss minimised by L-BFGS; held-out accuracy.

    Features are sparse bucket count vectors; their column order (the
    vocabulary of occurring buckets) does not change the fitted predictions.
    With ``model_dir`` the fitted model is saved there.
    """
    vectors, _ = bucket_count_vectors(mail_table(spark, data_dir))
    data = vectors.select("mail_id", "label", "part", "features").persist()
    try:
        model = logreg_lbfgs_fit(data.where(F.col("part") == "train"), reg=0.01)
        if model_dir:
            model.write().overwrite().save(model_dir)
        scored = model.transform(data)
        test = F.col("part") == "test"
        result = scored.agg(
            F.count_if(F.col("part") == "train").alias("train_rows"),
            F.count_if(test).alias("test_rows"),
            F.count_if(test & (F.col("prediction") == F.col("label"))).alias("correct")).first()
    finally:
        data.unpersist()
    accuracy_value = result["correct"] / result["test_rows"] if result["test_rows"] else None
    schema = "train_rows bigint, test_rows bigint, correct bigint, accuracy double"
    return spark.createDataFrame([(result["train_rows"], result["test_rows"], result["correct"], accuracy_value)],
                                 schema)


# DuckDB SQL stating the same results, over the raw ``mail_lines`` table.
_MAIL_SQL = r"""
WITH m AS (
  SELECT mail_id, folder, text, CASE WHEN folder = 'spam' THEN 1.0 ELSE 0.0 END AS label,
         CASE WHEN ('0x' || substr(md5('42:' || mail_id), 1, 8))::UBIGINT / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS part,
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
  FROM mail_lines),
tok AS (SELECT mail_id, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM m),
hashed AS (
  SELECT mail_id, pos, token,
         CASE WHEN token = '' THEN 0 ELSE
         list_reduce(list_transform(string_split(token, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                     lambda h, c: CASE WHEN c > 65535
                                       THEN (((h * 31 + 55296 + ((c - 65536) >> 10)) % 4294967296) * 31
                                             + 56320 + ((c - 65536) & 1023)) % 4294967296
                                       ELSE (h * 31 + c) % 4294967296 END,
                     CAST(0 AS BIGINT)) END AS uh
  FROM tok),
b AS (SELECT mail_id, pos, token,
             CAST(((CASE WHEN uh >= 2147483648 THEN uh - 4294967296 ELSE uh END) % 1000 + 1000) % 1000 AS INTEGER) AS bucket
      FROM hashed)
"""

MAIL_SPACE_TOKENS_SQL = _MAIL_SQL + "SELECT mail_id, pos, token FROM tok"

MAIL_HASHED_FEATURES_SQL = _MAIL_SQL + "SELECT mail_id, bucket, count(*) AS n FROM b GROUP BY mail_id, bucket"

LABELLED_MAILS_SQL = _MAIL_SQL + "SELECT mail_id, label, text FROM m"

MAIL_SPLIT_SQL = _MAIL_SQL + "SELECT mail_id, part FROM m"

SPAM_PREDICT_GIVEN_WEIGHTS_SQL = _MAIL_SQL + """
, margins AS (SELECT mail_id, sum((bucket % 7) - 3) AS tenths FROM b GROUP BY mail_id)
SELECT m.mail_id, m.label, coalesce(tenths, 0) / 10.0 AS margin,
       CASE WHEN coalesce(tenths, 0) > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM m LEFT JOIN margins USING (mail_id)
"""
