"""End-to-end jobs, one module per data domain.

Each public job takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants beside them state the same results in DuckDB SQL over
the raw tables and serve as test oracles.
"""
