"""Column expressions shared by the jobs; all of them run inside the JVM."""

from quarry.functions.hashing import java_bucket, java_string_hash, md5_unit
from quarry.functions.strings import (
    csv_fields,
    fill_empty,
    is_integer_text,
    is_plain_decimal,
    java_split,
    last_path_segment,
    split_terms,
    strip_quotes,
    trim_blanks,
)
from quarry.functions.timestamps import parse_mdy_time

__all__ = [
    "csv_fields",
    "fill_empty",
    "is_integer_text",
    "is_plain_decimal",
    "java_bucket",
    "java_split",
    "java_string_hash",
    "last_path_segment",
    "md5_unit",
    "parse_mdy_time",
    "split_terms",
    "strip_quotes",
    "trim_blanks",
]
