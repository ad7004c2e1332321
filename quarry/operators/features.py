"""Feature builders: hashed term counts, normalisation and vector packing."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import java_bucket
from quarry.functions.strings import java_split


def token_buckets(df: DataFrame, text_col: str, num_features: int = 1000,
                  out_col: str = "buckets", hash: str = "java") -> DataFrame:
    """Each row's space tokens mapped to hash buckets, one array per row.

    ``hash`` is that of ``hashing_tf``; with ``"murmur3"`` the buckets come in ascending order.

    This is the compact form the linear models work on: a model's margin is a
    fold over the array and needs no shuffle.
    """
    if hash == "murmur3":
        counts = _murmur_counts(df, text_col, num_features)
        repeated = F.transform("_v", lambda n, i: F.array_repeat(i.cast("int"), n.cast("int")))
        return counts.withColumn(out_col, F.flatten(repeated)).drop("_v")
    tokens = java_split(F.col(text_col), " ")
    return df.withColumn(out_col, F.transform(tokens, lambda t: java_bucket(t, num_features)))


def _murmur_counts(df: DataFrame, text_col: str, num_features: int) -> DataFrame:
    """Add ``_v``, the number of tokens in each Murmur3 bucket."""
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    counts = tf.transform(df.withColumn("_tokens", java_split(F.col(text_col), " ")))
    return counts.withColumn("_v", vector_to_array("_tf")).drop("_tokens", "_tf")


def hashing_tf(df: DataFrame, text_col: str, key_col: str, num_features: int = 1000,
               hash: str = "java") -> DataFrame:
    """Raw token counts per hashed bucket: ``(key, bucket, n)`` rows.

    ``hash="java"`` uses the classic ``String.hashCode`` buckets;
    ``hash="murmur3"`` uses ``ml.feature.HashingTF`` (Murmur3 of UTF-8 bytes,
    seed 42), which the SQL ``hash`` function does not reproduce.
    """
    if hash == "java":
        rows = token_buckets(df.select(key_col, text_col), text_col, num_features)
        exploded = rows.select(key_col, F.explode("buckets").alias("bucket"))
        return exploded.groupBy(key_col, "bucket").agg(F.count(F.lit(1)).alias("n"))
    if hash == "murmur3":
        dense = _murmur_counts(df.select(key_col, text_col), text_col, num_features)
        cells = F.transform("_v", lambda n, i: F.struct(i.cast("int").alias("bucket"), n.cast("long").alias("n")))
        return dense.select(key_col, F.inline(F.filter(cells, lambda c: c["n"] > 0)))
    raise ValueError(f"hash must be java or murmur3, not {hash!r}")


def l2_normalize_rows(counts: DataFrame, key_col: str, value_col: str = "n",
                      out_col: str = "value") -> DataFrame:
    """Divide each row's value by the Euclidean norm of its key's values.

    Input is expected to be clustered by ``key_col`` already (it usually
    comes straight from a ``groupBy(key, bucket)``), so the window adds no
    shuffle of its own when the key is the first grouping column.
    """
    norm = F.sqrt(F.sum(F.col(value_col).cast("double") ** 2).over(Window.partitionBy(key_col)))
    return counts.withColumn(out_col, F.col(value_col) / norm)


def bucket_count_vectors(df: DataFrame, buckets_col: str = "buckets", out_col: str = "features",
                         normalize: bool = False) -> tuple[DataFrame, list[int]]:
    """Sparse count vectors over hash buckets, for ``pyspark.ml`` estimators.

    Each row's bucket numbers are counted by ``CountVectorizer``, whose
    vocabulary holds only the buckets that occur, so vectors stay sparse and
    narrow.  Vector columns follow the vocabulary order; the returned list
    maps each column back to its bucket.  That order is a permutation of the
    buckets, which leaves Euclidean distances and L2-penalised linear models
    unchanged.  With ``normalize`` each vector is divided by its Euclidean
    norm (a row without tokens stays zero).
    """
    tokens = df.withColumn("_bucket_tokens", F.transform(F.col(buckets_col), lambda b: b.cast("string")))
    cv = CountVectorizer(inputCol="_bucket_tokens", outputCol="_counts", minDF=1.0).fit(tokens)
    out = cv.transform(tokens)
    if normalize:
        out = Normalizer(inputCol="_counts", outputCol=out_col, p=2.0).transform(out).drop("_counts")
    else:
        out = out.withColumnRenamed("_counts", out_col)
    return out.drop("_bucket_tokens"), [int(t) for t in cv.vocabulary]


def assemble_features(df: DataFrame, cols: list[str], out_col: str = "features") -> DataFrame:
    """Pack numeric columns into an unscaled vector column."""
    return VectorAssembler(inputCols=cols, outputCol=out_col).transform(df)
