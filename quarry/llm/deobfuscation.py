"""Restores disguised words: digits and signs for letters, spaced-out letters, repeated letters.

A disguised span is what a noisy channel made of a word.  It becomes a lattice of what each
character may stand for, and the Viterbi algorithm finds the likeliest way through it under a
character language model of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bytetext import IS_SPACE, Block, blocks

#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = ".-_*"
# Costs of the channel in nats: a sign for a letter, a sign that means itself, a separator or a run of
# letters too many, and one letter too many
SIGN, LITERAL, EXTRA, DOUBLED = 1.5, 3.0, 0.7, 5.0

CODES = 28  # 0: between words, 1 to 26: a to z, 27: any other letter
ORDER = 4
_CODE = np.array([b - 96 if 97 <= b <= 122 else 27 if b >= 0xC0 else 0 for b in range(256)], np.int32)
_CONTINUES = np.isin(np.arange(256), np.arange(0x80, 0xC0))
_ASCII = (_CODE > 0) & (_CODE < 27)
_LETTER = _ASCII | (np.arange(256) >= 0x80)
_SIGN = np.isin(np.arange(256), [ord(c) for c in STANDS_FOR])
_ENDING_SIGN = np.isin(np.arange(256), [ord(c) for c in STANDS_FOR if c not in "!|+"])  # others end sentences
_STOP = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])
_SEPARATOR = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])


def separated(block: Block) -> Block:
    """The block with a blank after each text, so that nothing reaches from one into the next."""
    return Block(np.insert(block.data, block.limits[1:], 32), block.limits + np.arange(block.n + 1))


def _cells(block: Block) -> np.ndarray:
    """The number of each letter or gap with the ORDER - 1 letters before it in its word."""
    codes = _CODE[block.data[~_CONTINUES[block.data]]]
    codes = codes[(codes > 0) | (np.diff(codes, prepend=0) != 0)]  # one gap between words
    cell, place, inside = codes.copy(), CODES, np.ones(len(codes), bool)
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.int32), codes])[: len(codes)]
        inside &= earlier > 0
        cell += earlier * inside * np.int32(place)
        place *= CODES
    return cell


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each run of ORDER characters occurs in all texts: an array of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CODES**ORDER, np.int64)
        for batch in batches:
            for _, _, block in blocks(batch.column(0)):
                total += np.bincount(_cells(separated(block)), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["cell", "n"])

    parts = docs.select(F.lower(text).alias("text")).mapInArrow(count, "cell int, n long")
    rows = parts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CODES**ORDER)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts.reshape((CODES,) * ORDER)


@dataclass
class Restorer:
    """Decodes disguised spans with the costs of characters under a language model."""

    costs: np.ndarray
    known: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def fit(cls, counts: np.ndarray, weight: float = 5.0) -> Restorer:
        """Estimates of each order lean on those of the order below, with ``weight`` pseudo-counts."""
        chance = np.full(CODES, 1 / CODES)
        for back in range(ORDER):
            n = counts.sum(axis=tuple(range(ORDER - 1 - back)))
            chance = (n + weight * chance) / (n.sum(axis=-1, keepdims=True) + weight)
        return cls(-np.log(chance).astype(np.float32).ravel())

    def __getstate__(self):
        return {"costs": self.costs, "known": {}}

    def restore(self, span: str) -> str:
        """The likeliest text behind a lower-case span."""
        found = self.known.get(span)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[span] = self._decode(_lattice(span))
        return found

    def _decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        keep = CODES ** (ORDER - 1)
        states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}  # by the last letters of the word
        for options in [*lattice, [(" ", 0.0)]]:
            after: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, way) in states.items():
                for text, price in options:
                    now, total = state, cost + price
                    for char in text:
                        code = ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0
                        if code or now:
                            total += float(self.costs[now * CODES + code])
                        now = (now * CODES + code) % keep if code else 0
                    if now not in after or total < after[now][0]:
                        after[now] = (total, (way, text))
            states = after
        way, pieces = min(states.values(), key=lambda s: s[0])[1], []
        while way:
            way, text = way
            pieces.append(text)
        return "".join(pieces[:0:-1])

    def restore_block(self, block: Block) -> Block:
        """All disguised spans restored, in a separated block of lower-case texts."""
        starts, ends = disguised_spans(block)
        if not len(starts):
            return block
        data, at, pieces = block.data.tobytes(), 0, []
        grown = np.zeros(len(starts) + 1, np.int64)
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
            new = self.restore(data[a:b].decode()).encode()
            pieces += [data[at:a], new]
            grown[i + 1] = grown[i] + len(new) - (b - a)
            at = b
        pieces.append(data[at:])
        return Block(np.frombuffer(b"".join(pieces), np.uint8), block.limits + grown[np.searchsorted(starts, block.limits)])


def _lattice(span: str) -> list[list[tuple[str, float]]]:
    """What each character of a span, or each run of the same letter, may stand for."""
    out, at = [], 0
    while at < len(span):
        char, end = span[at], at + 1
        if char.isalpha():
            while end < len(span) and span[end] == char:
                end += 1
            run = end - at
            out.append([(char, 0.0)] if run == 1 else [(char, DOUBLED if run == 2 else EXTRA), (2 * char, 0.0)])
        elif char in STANDS_FOR:
            out.append([*((letter, SIGN) for letter in STANDS_FOR[char]), (char, LITERAL)])
        elif char.isspace() or char in SEPARATORS:
            while end < len(span) and span[end].isspace():
                end += 1
            out.append([("", EXTRA), (span[at:end], 0.0)])
        else:
            out.append([(char, 0.0)])
        at = end
    return out


def disguised_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words, or rows of single letters, that may be disguised (in a separated block)."""
    starts, ends, _ = block.words
    if not len(starts):
        return starts, ends
    n = len(block.data)
    data = np.concatenate([block.data, np.full(5, 32, np.uint8)])
    letter, plain, separator = _LETTER[data], _ASCII[data], _SEPARATOR[data]
    mark = _SIGN[data[:n]] & letter[1 : n + 1]
    mark |= letter[:n] & _ENDING_SIGN[data[1 : n + 1]]
    mark |= plain[:n] & (data[:n] == data[1 : n + 1]) & (data[:n] == data[2 : n + 2])
    mark |= plain[:n] & separator[1 : n + 1] & plain[2 : n + 2] & separator[3 : n + 3] & plain[4 : n + 4]
    marked = np.add.reduceat(np.append(mark, False), np.stack([starts, ends], axis=1).ravel(), dtype=np.int64)[::2] > 0

    opens = plain[starts] | _SIGN[data[starts]]
    single = opens & (ends - starts == 1)
    closing = single | (opens & (ends - starts == 2) & _STOP[data[starts + 1]])
    near = (starts[1:] - ends[:-1] <= 3) & (block.word_rows[1:] == block.word_rows[:-1])
    first = np.flatnonzero(np.append(True, ~(single[:-1] & closing[1:] & near)))  # other words stand alone
    last = np.append(first[1:], len(starts)) - 1
    wanted = (last - first >= 2) | (np.add.reduceat(marked, first, dtype=np.int64) > 0)
    return starts[first[wanted]], ends[last[wanted]]
