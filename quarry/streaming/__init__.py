"""Structured Streaming jobs that keep result tables current as files land.

Every job reads a folder of arriving parquet files, keeps its progress (and
any de-duplication state) in a checkpoint, and writes each micro-batch
idempotently under its batch id, so a restart after a stop at any point
neither loses nor repeats input.
"""
