"""Strict parsing of month/day/year wall-clock text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# M/d/yyyy H:m:s with one- or two-digit parts and a four-digit year.
MDY_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mdy_time(c: Column | str) -> Column:
    """Wall-clock ``M/d/yyyy H:m:s`` text to a timestamp read in UTC.

    The whole text must have that shape and name a real date and time:
    30 February, month 13, hour 25 or second 60 give null instead of rolling
    over.  An explicit ``+0000`` offset is appended before parsing, so the
    result does not depend on the session time zone.  Both steps are single
    compiled expressions (the pattern is prepared once per task), which keeps
    the cost low even where the optimizer repeats the expression inside a
    pushed-down filter.
    """
    c = _col(c)
    ts = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("M/d/yyyy H:m:s Z"))
    return F.when(c.rlike(MDY_TIME_PATTERN), ts)
