"""Travel bookings: tab-separated booking lines to destination reports.

The raw input is ``booking_lines(line_id, file_name, line)``, one booking per
line and no header.  Fields are split on tabs the way ``String.split`` does
(trailing empty fields dropped).  A complete record has exactly 17 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.strings import fill_empty, is_integer_text, is_plain_decimal, java_split
from quarry.operators.profiling import approx_distinct, field_count_profile
from quarry.operators.ranking import global_rank, top_k
from quarry.operators.relational import with_once
from quarry.session import stored
from quarry.sources.sinks import sink_overwrite
from quarry.sources.tables import read_table

# Field names by position in a booking line (0-18).
BOOKING_FIELDS = [
    "citypair", "fromlocation", "tolocation", "producttype",
    "adults", "seniors", "children", "youth", "infant",
    "dateoftravel", "timeoftravel", "dateofreturn", "timeofreturn",
    "priceofbooking", "v1", "v2", "airlinescode", "airlinename", "hotelname",
]
COUNT_POSITIONS = range(3, 9)
PRICE_POSITIONS = range(13, 16)
COMPLETE_FIELDS = 17


def booking_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the tab-separated fields of ``line`` (split once per line)."""
    return with_once(lines, "fields", java_split(F.col("line"), "\t"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw booking lines of a data folder."""
    return read_table(spark, data_dir, "booking_lines")


def _load(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_fields(_lines(spark, data_dir))


def complete_destination_counts(lines: DataFrame) -> DataFrame:
    """Bookings per destination (field 2 as written) among 17-field lines."""
    complete = booking_fields(lines).where(F.size("fields") == COMPLETE_FIELDS)
    return (complete.groupBy(F.get(F.col("fields"), 2).alias("tolocation"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def top_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most booked destinations among complete records.

    Plan: scan ``line`` only, split and filter in one codegen stage, partial
    count, one shuffle of (destination, partial count) rows, final count and
    a take-ordered of ``k`` rows.
    """
    counts = complete_destination_counts(_lines(spark, data_dir).select("line"))
    return top_k(counts, [F.col("bookings").desc(), F.col("tolocation").asc()], k)


def destination_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every destination of complete records with its count and 1-based rank."""
    counts = complete_destination_counts(_lines(spark, data_dir).select("line"))
    ranked = global_rank(counts, [F.col("bookings").desc(), F.col("tolocation").asc()])
    return ranked.select("tolocation", "bookings", "rank")


def destination_counts_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per trimmed destination over every line with a destination field,
    and how many of those lines are complete records."""
    df = _load(spark, data_dir).select("fields")
    dest = F.get(F.col("fields"), 2)
    kept = df.where((F.size("fields") >= 3) & (dest != ""))
    trimmed = F.regexp_replace(dest, r"^\s+|\s+$", "")
    return kept.groupBy(trimmed.alias("tolocation")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.size("fields") == COMPLETE_FIELDS).alias("complete"))


def booking_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of fields per line: how many lines the 17-field rule keeps."""
    return field_count_profile(_load(spark, data_dir).select("fields"))


def _field_checks(fields: str = "fields"):
    arr = F.col(fields)
    n = F.size(arr)
    arity_ok = (n >= 17) & (n <= 19)
    ints_ok = F.lit(True)
    for i in COUNT_POSITIONS:
        v = F.get(arr, i)
        ints_ok = ints_ok & (F.coalesce(v, F.lit("")).eqNullSafe("") | (is_integer_text(v) & v.try_cast("int").isNotNull()))
    decs_ok = F.lit(True)
    for i in PRICE_POSITIONS:
        v = F.get(arr, i)
        decs_ok = decs_ok & (F.coalesce(v, F.lit("")).eqNullSafe("") | is_plain_decimal(v))
    return arity_ok, ints_ok, decs_ok


def classify_bookings(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for an accepted line, else why it was rejected."""
    df = booking_fields(lines)
    arity_ok, ints_ok, decs_ok = _field_checks()
    reason = (F.when(~arity_ok, F.lit("field_count"))
              .when(~ints_ok, F.lit("bad_integer"))
              .when(~decs_ok, F.lit("bad_decimal")))
    return df.withColumn("reason", reason)


def typed_bookings(classified: DataFrame) -> DataFrame:
    """Accepted lines as typed columns; empty or missing fields become null."""
    arr = F.col("fields")
    cols = []
    for i, name in enumerate(BOOKING_FIELDS):
        v = F.get(arr, i)
        v = F.when(v != "", v)
        if i in COUNT_POSITIONS:
            v = v.cast("int")
        elif i in PRICE_POSITIONS:
            v = v.cast("double")
        cols.append(v.alias(name))
    return classified.where(F.col("reason").isNull()).select("line_id", *cols)


def parse_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw booking lines to the typed booking table (accepted lines only)."""
    return typed_bookings(classify_bookings(_lines(spark, data_dir)))


def airline_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings and revenue per airline and travel month, repeated lines counted once.

    An airline's name is the commonest one its code has, ties to the first in order.
    """
    lines = _lines(spark, data_dir).groupBy("line").agg(F.min("line_id").alias("line_id"))
    date = F.col("dateoftravel")
    real = date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & date.try_cast("date").isNotNull()
    groups = (typed_bookings(classify_bookings(lines))
              .groupBy("airlinescode", F.when(real, F.substring(date, 1, 7)).alias("month"), "airlinename")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("priceofbooking").alias("paid")))
    groups = stored(groups, "revenue")
    names = groups.where("airlinename is not null and airlinescode is not null").groupBy("airlinescode", "airlinename").agg(F.sum("n").alias("n"))
    names = names.groupBy("airlinescode").agg(F.min(F.struct(-F.col("n"), "airlinename"))["airlinename"].alias("airlinename"))
    totals = groups.groupBy("airlinescode", "month").agg(
        F.sum("n").alias("bookings"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("revenue"))
    return totals.join(names, "airlinescode", "left").select("airlinescode", "month", "airlinename", "bookings", "revenue")


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected booking lines with ``line_id``, the raw line and a reason."""
    classified = classify_bookings(_lines(spark, data_dir))
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def run_parse_bookings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``bookings`` and ``bookings_quarantine`` tables, replacing earlier output."""
    classified = classify_bookings(_lines(spark, data_dir)).persist()
    try:
        sink_overwrite(typed_bookings(classified), f"{out_dir}/bookings")
        sink_overwrite(classified.where(F.col("reason").isNotNull())
                       .select("line_id", "file_name", "line", "reason"), f"{out_dir}/bookings_quarantine")
    finally:
        classified.unpersist()


def booking_fill_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's fields with every empty field replaced by the text ``null``."""
    df = _load(spark, data_dir)
    return df.select("line_id", F.transform("fields", lambda x: fill_empty(x)).alias("fields"))


def booking_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file quality counts: lines, complete, accepted, empty and repeated lines.

    ``repeated`` counts lines whose text occurred at a smaller line_id in any
    file.  It is computed without comparing texts across files: a file's
    repeats are its lines minus the lines that are the first occurrence of
    their text.  First occurrences come from a minimum ``line_id`` per text
    (a hash aggregate that merges a very common text, such as the empty
    line, map-side) and a semi join on the unique ``line_id``.
    """
    classified = classify_bookings(_lines(spark, data_dir))
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("fields") == COMPLETE_FIELDS).alias("complete"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("line") == "").alias("empty_lines"))
    lines = _lines(spark, data_dir).select("line_id", "file_name", "line")
    first_ids = lines.groupBy("line").agg(F.min("line_id").alias("line_id")).select("line_id")
    firsts = (lines.select("line_id", "file_name").join(first_ids, "line_id", "left_semi")
              .groupBy("file_name").agg(F.count(F.lit(1)).alias("_firsts")))
    report = per_file.join(firsts, "file_name", "left")
    repeated = F.col("lines") - F.coalesce(F.col("_firsts"), F.lit(0))
    return report.select("file_name", "lines", "complete", "accepted", "empty_lines",
                         repeated.cast("long").alias("repeated"))


def approx_distinct_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog counts of distinct destinations and origins (lines with 3+ fields)."""
    df = _load(spark, data_dir).where(F.size("fields") >= 3)
    dest, orig = F.get(F.col("fields"), 2), F.get(F.col("fields"), 1)
    df = df.select(F.when(dest != "", dest).alias("d"), F.when(orig != "", orig).alias("o"))
    return approx_distinct(df, {"destinations": "d", "origins": "o"}, rsd=0.01)


# DuckDB SQL stating the same results, over the raw ``booking_lines`` table.
_BOOKING_FIELDS_SQL = r"""
WITH f AS (
  SELECT line_id, file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM booking_lines)
"""

TOP_DESTINATIONS_SQL = _BOOKING_FIELDS_SQL + """
SELECT fields[3] AS tolocation, count(*) AS bookings
FROM f WHERE len(fields) = 17
GROUP BY 1 ORDER BY bookings DESC, tolocation LIMIT 5
"""

DESTINATION_RANKING_SQL = _BOOKING_FIELDS_SQL + """
SELECT tolocation, bookings, CAST(row_number() OVER (ORDER BY bookings DESC, tolocation) AS INTEGER) AS rank
FROM (SELECT fields[3] AS tolocation, count(*) AS bookings FROM f WHERE len(fields) = 17 GROUP BY 1)
"""

DESTINATION_COUNTS_ALL_LINES_SQL = _BOOKING_FIELDS_SQL + r"""
SELECT regexp_replace(fields[3], '^\s+|\s+$', '', 'g') AS tolocation, count(*) AS bookings,
       count(*) FILTER (WHERE len(fields) = 17) AS complete
FROM f WHERE len(fields) >= 3 AND fields[3] <> ''
GROUP BY 1
"""

BOOKING_FIELD_PROFILE_SQL = _BOOKING_FIELDS_SQL + """
SELECT CAST(len(fields) AS INTEGER) AS fields, count(*) AS lines FROM f GROUP BY 1
"""

_BOOKING_ACCEPTED_SQL = r"""
, checked AS (
  SELECT *, len(fields) BETWEEN 17 AND 19
            AND list_bool_and([coalesce(x, '') = '' OR (regexp_matches(x, '^[+-]?[0-9]+$') AND TRY_CAST(x AS INTEGER) IS NOT NULL)
                               FOR x IN [fields[4], fields[5], fields[6], fields[7], fields[8], fields[9]]])
            AND list_bool_and([coalesce(x, '') = '' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                               FOR x IN [fields[14], fields[15], fields[16]]]) AS accepted
  FROM f)
"""

PARSE_BOOKINGS_SQL = _BOOKING_FIELDS_SQL + _BOOKING_ACCEPTED_SQL + "SELECT line_id, " + ", ".join(
    (f"CAST(nullif(fields[{i + 1}], '') AS INTEGER) AS {n}" if i in range(3, 9)
     else f"CAST(nullif(fields[{i + 1}], '') AS DOUBLE) AS {n}" if i in range(13, 16)
     else f"nullif(fields[{i + 1}], '') AS {n}")
    for i, n in enumerate(BOOKING_FIELDS)) + " FROM checked WHERE accepted"

BOOKING_FILL_EMPTY_SQL = _BOOKING_FIELDS_SQL + """
SELECT line_id, [CASE WHEN x = '' THEN 'null' ELSE x END FOR x IN fields] AS fields FROM f
"""

BOOKING_VALIDATION_REPORT_SQL = _BOOKING_FIELDS_SQL + _BOOKING_ACCEPTED_SQL + """
, firsts AS (SELECT line, arg_min(line_id, line_id) AS first_id FROM booking_lines GROUP BY line)
SELECT c.file_name, count(*) AS lines,
       count(*) FILTER (WHERE len(fields) = 17) AS complete,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE c.line = '') AS empty_lines,
       count(*) FILTER (WHERE c.line_id > firsts.first_id) AS repeated
FROM checked c JOIN firsts USING (line)
GROUP BY c.file_name
"""

DESTINATION_COUNTS_SQL = _BOOKING_FIELDS_SQL + """
SELECT fields[3] AS tolocation, count(*) AS bookings FROM f WHERE len(fields) = 17 GROUP BY 1
"""


def booking_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings per route (origin and destination as written) among complete records."""
    complete = _load(spark, data_dir).select("fields").where(F.size("fields") == COMPLETE_FIELDS)
    return complete.groupBy(F.get(F.col("fields"), 1).alias("fromlocation"),
                            F.get(F.col("fields"), 2).alias("tolocation")).agg(F.count(F.lit(1)).alias("bookings"))


def destination_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination of accepted bookings: bookings, travellers (all five
    passenger counts, empty as zero) and the mean booking price."""
    typed = parse_bookings(spark, data_dir)
    travellers = sum(F.coalesce(F.col(c), F.lit(0)) for c in BOOKING_FIELDS[4:9])
    return typed.groupBy("tolocation").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum(travellers).cast("long").alias("passengers"),
        F.avg("priceofbooking").alias("mean_price"))


BOOKING_ROUTE_COUNTS_SQL = _BOOKING_FIELDS_SQL + """
SELECT fields[2] AS fromlocation, fields[3] AS tolocation, count(*) AS bookings
FROM f WHERE len(fields) = 17 GROUP BY 1, 2
"""

DESTINATION_PASSENGERS_SQL = "WITH p AS (" + PARSE_BOOKINGS_SQL + """)
SELECT tolocation, count(*) AS bookings,
       CAST(sum(coalesce(adults, 0) + coalesce(seniors, 0) + coalesce(children, 0)
                + coalesce(youth, 0) + coalesce(infant, 0)) AS BIGINT) AS passengers,
       avg(priceofbooking) AS mean_price
FROM p GROUP BY tolocation
"""
