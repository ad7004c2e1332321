"""String column expressions: splitting, cleaning and validating text fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are replaced by a space before terms are split out: anything
# outside ASCII word characters and white space, or one of the suffixes 's, ly,
# ed, ing, ness directly followed by a space.  One left-to-right pass.
TERM_NOISE_PATTERN = r"[^A-Za-z0-9_\s]|('s|ly|ed|ing|ness)[ ]"
# Terms are the runs of ASCII word characters left after that replacement.
TERM_SEPARATOR_PATTERN = r"[^A-Za-z0-9_]+"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator the way ``String.split`` does.

    Trailing empty fields are dropped while leading and inner ones are kept;
    an empty string gives one empty field and a string made only of
    separators gives none.  Spark's own ``split`` keeps trailing empties, so
    they are stripped first.
    """
    c = _col(c)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(c, f"(?:{quoted})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def strip_quotes(c: Column | str) -> Column:
    """Remove every double quote, inner ones included."""
    return F.translate(_col(c), '"', "")


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def fill_empty(c: Column | str, default: str = "null") -> Column:
    """Replace an empty string by ``default``; other values pass through."""
    c = _col(c)
    return F.when(c == "", F.lit(default)).otherwise(c)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(c).rlike(_INTEGER)


def is_plain_decimal(c: Column | str) -> Column:
    """True for plain decimal notation such as ``-12``, ``3.5`` or ``.25``."""
    return _col(c).rlike(_DECIMAL)


def split_terms(text: Column | str) -> Column:
    """Terms of a text: noise replaced by spaces, split on non-word runs.

    Case is kept and non-ASCII letters act as separators.  Empty pieces from a
    leading or trailing separator are removed.
    """
    cleaned = F.regexp_replace(_col(text), TERM_NOISE_PATTERN, " ")
    return F.array_remove(F.split(cleaned, TERM_SEPARATOR_PATTERN, -1), "")


def csv_fields(line: Column | str, names: list[str]) -> Column:
    """Parse one CSV line into a struct of string fields named ``names``.

    A field opening with a double quote runs to its closing quote and a
    doubled quote inside stands for one quote.  Missing and empty fields are
    null; fields beyond ``names`` are ignored.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return F.from_csv(_col(line), schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})


def last_path_segment(path: Column | str) -> Column:
    """The part of a path after its final slash."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``) into an anchored regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"
