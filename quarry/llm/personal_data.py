"""Personal data in texts, also where it is disguised; spans always refer to the original text.

Plain identifiers (e-mail and IP addresses, payment cards, phone numbers) are found by pattern.
Then transducers rewrite the text and keep, for every character written, the part of the original
that it came from: look-alike letters and wide digits become ASCII, spelled-out digits become
digits, and "at" and "dot" in their disguises become "@" and ".".  Identifiers that appear only in
the rewritten text are mapped back to the characters that hide them.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like a Latin one.
_LOOKALIKES = dict(zip("аеорсхуіјѕԁһԛԝАВЕКМНОРСТХУІЈЅαονρικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcxyijsdhqwABEKMHOPCTXYIJSaovpikABEZHIKMNOPTYX", strict=True))
_FOREIGN = re.compile("[­Ͱ-ԯ٠-٩۰-۹०-९​-‏⁠﻿！-～]")
_UNSEEN = re.compile("[­​-‏⁠﻿]")

# The digits from zero to nine in four languages, and "oh".
_NUMBERS = ["zero null zéro cero oh", "one eins un uno", "two zwei deux dos", "three drei trois tres",
            "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
            "eight acht huit ocho", "nine neun neuf nueve"]
_VALUE = {word: str(i) for i, words in enumerate(_NUMBERS) for word in words.split()}
_NUMBER = "(?:" + "|".join(sorted(_VALUE, key=len, reverse=True)) + ")"
_SPELLED = re.compile(rf"(?<!\w){_NUMBER}(?:[\s,.-]+{_NUMBER}(?!\w)){{6,}}", re.IGNORECASE)
_WORD = re.compile(_NUMBER + r"(?!\w)", re.IGNORECASE)

_PLUS = re.compile(r"(?<!\w)plus\s+(?=[0-9])", re.IGNORECASE)
# A dot in brackets or spelled out.  A bare "at" counts only before a name with such a dot: "look at example.org" has no address.
_HIDDEN_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_AT = re.compile(rf"\s*[\[({{<]\s*(?:at|@)\s*[\])}}>]\s*|\s+at\s+(?=[\w-]+(?:\.[\w-]+)*{_HIDDEN_DOT}\w)", re.IGNORECASE)
_DOT = re.compile(rf"(?<=\w){_HIDDEN_DOT}(?=\w)", re.IGNORECASE)
# Every match of _AT and _DOT holds one of these or the word "dot".
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|@|dot|\.)\s*[\])}>]", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> dict[str, list[Span]]:
    """Undisguised identifiers by kind, leftmost first and not overlapping within a kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    end, at = 0, text.find("@")
    while at >= 0:
        start = len(text[end:at].rstrip(_LOCAL)) + end
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found["email"].append((start, end))
        else:
            end = at + 1
        at = text.find("@", end)
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Rewritten:
    """A text and, for each of its characters, the span of the original behind it."""

    def __init__(self, text: str):
        self.text, self.origin = text, [(i, i + 1) for i in range(len(text))]
        self.changed = [False] * len(text)

    def replace(self, pattern: re.Pattern, new) -> None:
        """Rewrite each match; ``new`` gives the characters with their spans within the match."""
        text, origin, changed, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            text.append(self.text[last : m.start()])
            origin += self.origin[last : m.start()]
            changed += self.changed[last : m.start()]
            for char, a, b in new(m):
                text.append(char)
                origin.append((self.origin[m.start() + a][0], self.origin[m.start() + b - 1][1]))
                changed.append(True)
            last = m.end()
        self.text = "".join(text) + self.text[last:]
        self.origin = origin + self.origin[last:]
        self.changed = changed + self.changed[last:]


def _ascii(m: re.Match) -> list[tuple[str, int, int]]:
    char = m[0]
    if _UNSEEN.match(char):
        return []
    plain = _LOOKALIKES.get(char) or (str(unicodedata.digit(char)) if unicodedata.digit(char, None) is not None
                                      else unicodedata.normalize("NFKC", char))
    return [(plain[:1] or char, 0, 1)]


def _usual(word: str) -> str:
    """Lower case, also for letters that equal another one only in upper case (long s, dotless i)."""
    return word.upper().lower().replace("\u0307", "")


def find_disguised(text: str) -> dict[str, list[Span]]:
    """Identifiers that only the rewritten text shows, as spans of the original."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    low = text.casefold()
    foreign = not text.isascii() and _FOREIGN.search(text)
    if not (foreign or "dot" in low or "plus" in low and _PLUS.search(text) or _BRACKETED.search(text) or _SPELLED.search(text)):
        return found
    new = Rewritten(text)
    if foreign:
        new.replace(_FOREIGN, _ascii)
    new.replace(_SPELLED, lambda m: [(_VALUE[_usual(w[0])], w.start() - m.start(), w.end() - m.start())
                                     for w in _WORD.finditer(m.string, m.start(), m.end())])
    new.replace(_PLUS, lambda m: [("+", 0, len(m[0]))])
    new.replace(_AT, lambda m: [("@", 0, len(m[0]))])
    new.replace(_DOT, lambda m: [(".", 0, len(m[0]))])
    for kind, spans in find_plain(new.text).items():
        found[kind] = [(new.origin[a][0], new.origin[b - 1][1]) for a, b in spans if any(new.changed[a:b])
                       or new.origin[b - 1][1] - new.origin[a][0] != b - a]
    return found


def find_identifiers(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans, and plain and disguised ones together.  A disguised one never replaces a plain one."""
    text = text or ""
    plain, hidden = find_plain(text), find_disguised(text)
    return plain, {kind: sorted(plain[kind] + [(a, b) for a, b in hidden[kind]
                                               if all(b <= x or a >= y for x, y in plain[kind])]) for kind in KINDS}


def redact(text: str | None, spans: dict[str, list[Span]]) -> str | None:
    """Put ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` in the place of each span; overlapping spans become one."""
    parts, last = [], 0
    for start, end, kind in sorted((a, -b, k) for k, found in spans.items() for a, b in found):
        end = -end
        if start >= last:
            parts += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]]) if parts else text


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def identifiers(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with the counts and spans of every whole text, and the redacted text.

    Spans are ``kind:start:end`` in code points, end exclusive, by kind and start.  ``plain_spans``
    has the undisguised ones, ``spans`` all of them.  A null text has none and stays null.
    """
    names = ["kept_columns", *(f"n_{kind}" for kind in KINDS), "plain_spans", "spans", "redacted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [find_identifiers(x) for x in texts]
            counts = [pa.array([len(plain[kind]) for plain, _ in found], pa.int64()) for kind in KINDS]
            strings = [[_listed(plain) for plain, _ in found], [_listed(every) for _, every in found],
                       [redact(x, every) for x, (_, every) in zip(texts, found, strict=True)]]
            yield pa.RecordBatch.from_arrays([batch["kept_columns"], *counts, *(pa.array(x, pa.string()) for x in strings)],
                                             names=names)

    docs = docs.select(F.struct(*keep).alias("kept_columns"), F.col(text).alias("text"))
    kind = docs.schema["kept_columns"].dataType.simpleString()
    return docs.mapInArrow(run, f"kept_columns {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
                           + ", plain_spans string, spans string, redacted string")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the personal data in every document."""
    found = identifiers(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("kept_columns.doc_id", *(f"n_{kind}" for kind in KINDS),
                        F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in ``text`` replaced by its kind and ``n_chars`` to match."""
    found = identifiers(docs, docs.columns)
    new = {"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}
    return found.select(*(new.get(c, F.col("kept_columns")[c]).alias(c) for c in docs.columns))
