"""Row-level and keyed relational operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_header(lines: DataFrame, line_col: str, header: str | None = None,
                order_col: str | None = None, ignore_case: bool = True,
                group_col: str | None = None) -> DataFrame:
    """Drop every line equal to the header, wherever it recurs.

    The header is ``header`` when given.  Otherwise it is the first line by
    ``order_col``: of the whole input, or of each ``group_col`` group (one
    header per file).  Lines are then dropped by an anti join on group and
    text, so the lines of one large file spread over all tasks.
    """
    norm = (lambda c: F.lower(c)) if ignore_case else (lambda c: c)
    if header is not None:
        return lines.where(norm(F.col(line_col)) != norm(F.lit(header)))
    if order_col is None:
        raise ValueError("order_col is needed to find the first line")
    if group_col is None:
        first = lines.orderBy(order_col).select(line_col).first()
        if first is None:
            return lines
        return lines.where(norm(F.col(line_col)) != norm(F.lit(first[0])))
    # The first line of each group: its smallest order value (a hash aggregate
    # for numeric orders), then a semi join to fetch that line's text.
    first_keys = lines.groupBy(group_col).agg(F.min(order_col).alias(order_col))
    heads = (lines.join(first_keys, [group_col, order_col], "left_semi")
             .select(F.col(group_col).alias("_group"), norm(F.col(line_col)).alias("_header")))
    same = (F.col(group_col) == F.col("_group")) & (norm(F.col(line_col)) == F.col("_header"))
    return lines.where(F.col(line_col).isNotNull()).join(heads, same, "left_anti")


def filter_field_count(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep records with exactly ``n`` fields."""
    return df.where(F.size(col) == n)


def project_fields(df: DataFrame, col: str, positions: dict[str, int], keep: list[str] = ()) -> DataFrame:
    """Pick fields by position from an array column and name them."""
    return df.select(*keep, *[F.get(F.col(col), i).alias(name) for name, i in positions.items()])


def label_rows(df: DataFrame, label: float, col: str = "label") -> DataFrame:
    """Add a constant class label."""
    return df.withColumn(col, F.lit(float(label)))


def filter_correct(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Rows whose prediction equals the label."""
    return scored.where(F.col(prediction) == F.col(label))


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """A one-row global count (partial counts, one tiny final merge)."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by_key(df: DataFrame, keys: list[str] | str, alias: str = "n") -> DataFrame:
    """Rows per key with map-side partial counts before the shuffle."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack inputs by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    ``max`` over a struct compares its fields left to right, so ties on the
    first order column fall to the next one.  It is a plain aggregate with
    map-side partial merging, so a hot key never reaches one task whole.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def build_lookup(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Key to value, the row with the largest ``order`` winning (null values too).

    ``order`` must be unique within a key (a line number).  The winning order
    per key is a hash aggregate; a semi join then fetches its value, so no
    sort by key is needed.
    """
    latest = df.groupBy(key).agg(F.max(order).alias(order))
    return df.join(latest, [key, order], "left_semi").select(key, value)


def split_fields(df: DataFrame, col: str, sep: str, out_col: str = "fields") -> DataFrame:
    """Add the ``String.split`` fields of a line (trailing empty fields dropped)."""
    from quarry.functions.strings import java_split

    return df.withColumn(out_col, java_split(F.col(col), sep))


def cast_fields(df: DataFrame, types: dict[str, str], strict: bool = True) -> DataFrame:
    """Cast string columns to the given types.

    Strict casts follow ANSI rules, so one bad value fails the job with the
    offending text in the error; otherwise bad values become null
    (``try_cast``) for the caller to quarantine.
    """
    out = df
    for name, dtype in types.items():
        c = F.col(name)
        out = out.withColumn(name, c.cast(dtype) if strict else c.try_cast(dtype))
    return out


def parse_timestamps(df: DataFrame, col: str, strict: bool = True, out_col: str | None = None) -> DataFrame:
    """Parse ``M/d/yyyy H:m:s`` text to timestamps (UTC); empty text gives null.

    A non-empty value that is not a real date and time fails the job when
    ``strict`` and becomes null otherwise.
    """
    from quarry.functions.timestamps import parse_mdy_time

    text = F.col(col)
    ts = parse_mdy_time(text)
    bad = text.isNotNull() & (text != "") & ts.isNull()
    if strict:
        ts = F.when(bad, F.raise_error(F.concat(F.lit("unreadable time: "), text))).otherwise(ts)
    return df.withColumn(out_col or col, F.when(text != "", ts))


def with_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed once per row, even for later filters.

    The optimizer substitutes a projected expression into every filter and
    column that uses it; for an expensive value (a split line, a parsed CSV
    record) that repeats the work many times per row.  Producing the value
    from a one-element ``explode`` keeps it in its own plan node, which
    filters on it cannot be pushed below.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
