"""quarry: batch and streaming text analytics on Spark DataFrames.

The package turns raw text inputs -- delimited lines, whole files and typed
exports -- into cleaned tables, profiles, text indexes, reproducible splits and
fitted models.  Every job is a function from DataFrames (or a data folder) to
DataFrames, built on Spark SQL expressions and ``pyspark.ml``.

Layout:

* ``quarry.sources``    readers for text lines, whole files, CSV/TSV and the
                        parquet tables, plus sinks that write results back.
* ``quarry.functions``  column expressions (Java-style splits, strict time
                        parsing, string hashes, md5 split units, term rules).
* ``quarry.operators``  reusable DataFrame operators (relational, ranking,
                        text, profiling, sampling, features and models).
* ``quarry.plans``      the end-to-end jobs, one module per data domain.
* ``quarry.streaming``  Structured Streaming versions of the jobs that must
                        keep a table current as new files land.
"""

__all__ = ["session"]
