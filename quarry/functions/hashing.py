"""Hash expressions: the classic Java string hash and md5-based split units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_string_hash(c: Column | str) -> Column:
    """``String.hashCode`` of a string column as a signed 32-bit value.

    The hash folds ``h = 31 * h + unit`` over UTF-16 code units modulo 2^32.
    Characters are taken as code points; one above U+FFFF is folded as its
    two surrogate units.  Runs in the JVM as a higher-order aggregate.
    """
    code_points = F.transform(F.regexp_extract_all(_col(c), F.lit("(?s)."), 0), lambda ch: F.ascii(ch).cast("long"))

    def step(h, cp):
        plain = F.pmod(h * 31 + cp, F.lit(_TWO_32))
        off = cp - 65536
        high = F.lit(0xD800) + F.shiftright(off, 10)
        low = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))
        pair = F.pmod(F.pmod(h * 31 + high, F.lit(_TWO_32)) * 31 + low, F.lit(_TWO_32))
        return F.when(cp > 65535, pair).otherwise(plain)

    unsigned = F.aggregate(code_points, F.lit(0).cast("long"), step)
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def java_bucket(c: Column | str, num_buckets: int = 1000) -> Column:
    """Non-negative remainder of the Java string hash by ``num_buckets``."""
    return F.pmod(java_string_hash(c), F.lit(num_buckets)).cast("int")


def md5_unit(salt: str, key: Column | str) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5("<salt>:<key>").

    It depends only on the key, so a split made with it is reproducible and
    does not change with partitioning or row order.
    """
    text = F.concat(F.lit(f"{salt}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / float(_TWO_32)
