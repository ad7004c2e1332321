"""Groups of spelling variants: rare words that are one letter away from a much commoner word.

The vocabulary is a finite-state acceptor.  Composed with a transducer that makes exactly one
edit, and with itself again, it accepts the pairs of words one edit apart.  The composition runs
in pieces, one set of initial states each: an edit lies in the first or in the second half of the
shorter word, so both words share the other half, and that half names the initial state.  Halves
shared by very many words are cut further, down to single letters.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.acceptor import Acceptor
from quarry.llm.bytetext import Block, blocks
from quarry.session import RunTables
from quarry.sources.tables import read_table

SHORTEST = 6
#: One run in this many loses a letter, chosen by a checksum of its document and itself.
DAMAGED = 199
_CRC = np.array([zlib.crc32(bytes([i]), 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_ASCII_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes, continued from the checksum ``prefixes`` of what precedes it."""
    out = prefixes.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)
    order = np.argsort(-lengths, kind="stable")
    long = int((lengths > 64).sum())
    for i in order[:long]:
        out[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]].tobytes(), int(prefixes[i])) ^ 0xFFFFFFFF
    order = order[long:]
    at, state, ascending = starts[order], out[order], -lengths[order]
    for k in range(int(lengths[order].max(initial=0))):
        n = int(np.searchsorted(ascending, -k, "left"))
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + k]) & 0xFF] ^ (state[:n] >> np.uint32(8))
    out[order] = state
    return out ^ np.uint32(0xFFFFFFFF)


def _words_of(block: Block, ids: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """Distinct words of at least SHORTEST letters in a block, with their number."""
    data = block.data
    accented = np.zeros(len(data) + 1, bool)
    accented[:-1] = data == 0xC3  # leads U+00C0 to U+00FF
    letter = _ASCII_LETTER[data] | accented[:-1]
    letter[1:] |= accented[:-2]
    edge = np.zeros(len(data) + 1, bool)
    edge[block.limits] = True
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1] | edge[1:-1]
    ends[:-1] &= ~letter[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(accented[:-1], out=before[1:])
    points = ends - starts - (before[ends] - before[starts])
    starts, ends, points = (x[points >= SHORTEST] for x in (starts, ends, points))

    lower = Block(np.where(_UPPER[data], data | 32, data).astype(np.uint8), block.limits)
    row = np.searchsorted(block.limits, starts, "right") - 1
    prefixes = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in ids], np.uint32)
    sums = checksums(lower.data, starts, ends - starts, prefixes[row])
    damaged = sums % DAMAGED == 0
    words, counts = [], []
    for i in np.flatnonzero(damaged & (points > SHORTEST)):
        word = lower.data[starts[i] : ends[i]].tobytes().decode()
        cut = int(sums[i]) % len(word)
        words.append((word[:cut] + word[cut + 1 :]).encode())
        counts.append(1)
    starts, ends = starts[~damaged], ends[~damaged]
    _, example, n = np.unique(lower.hashes(starts, ends), return_index=True, return_counts=True)
    raw = lower.data.tobytes()
    words += [raw[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
    return words, np.concatenate([np.array(counts, np.int64), n])


def vocabulary(docs: DataFrame, key: str, text: str, least: int = 5) -> DataFrame:
    """Words found at least ``least`` times in all texts, with their number ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, block in blocks(batch.column(1)):
                words, n = _words_of(block, batch.column(0).slice(at, end - at).to_pylist())
                for i in range(0, len(words), 50_000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words[i : i + 50_000], pa.binary()).cast(pa.string()), pa.array(n[i : i + 50_000])],
                        names=["word", "n"])

    found = docs.select(F.col(key).cast("string"), text).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _region(short: Column, start: Column, end: Column) -> Column:
    """Where the edit may lie: letters ``start`` to ``end`` of a shorter word of ``short`` letters."""
    return F.struct(short.cast("int").alias("short"), start.cast("int").alias("start"), end.cast("int").alias("end"))


def _keyed(rows: DataFrame) -> DataFrame:
    """Add ``shared``, all that both words of a pair have in common, and ``free``, the rest."""
    r, size = F.col("region"), F.length("word")
    tail = r["short"] - r["end"]
    return rows.select(
        "word", "n", "region",
        F.concat_ws(":", r["short"], r["start"], r["end"], F.col("word").substr(F.lit(1), r["start"]),
                    F.col("word").substr(size - tail + 1, tail)).alias("shared"),
        F.col("word").substr(r["start"] + 1, size - tail - r["start"]).alias("free"))


def _halves(short: Column, start: Column, end: Column) -> list[Column]:
    middle = F.floor((start + end) / 2)
    return [_region(short, start, middle), _region(short, middle, end)]


def _near_words(table: pa.Table) -> pa.Table:
    """Number of near words and the commonest of them, for every word of a set of initial states."""
    free = table["free"].combine_chunks()
    letters = np.frombuffer("".join(free.to_pylist()).encode("utf-32-le"), np.uint32)
    symbols, letters = np.unique(letters, return_inverse=True)
    lengths = pc.utf8_length(free).to_numpy().astype(np.int64)
    groups = table["shared"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    acceptor, numbers = Acceptor.build(groups, letters, np.cumsum(lengths) - lengths, lengths)
    row = np.empty(len(numbers), np.int64)
    row[numbers] = np.arange(len(numbers))
    a, b, at_end = acceptor.one_edit_pairs()
    a, b = row[a], row[b]
    region = table["region"].combine_chunks()
    short, start, end = (region.field(i).to_numpy() for i in range(3))
    longer = lengths > end - start
    # two longer words meet again as shorter ones; a letter added at the end belongs to the next region
    kept = ~(longer[a] & longer[b]) & ~(at_end & (end[a] < short[a]))
    a, b = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]])
    by_use = pc.sort_indices(table.select(["n", "word"]), [("n", "descending"), ("word", "ascending")]).to_numpy()
    rank = np.empty(len(by_use), np.int64)
    rank[by_use] = np.arange(len(by_use))
    order = np.lexsort((rank[b], a))
    words, first, count = np.unique(a[order], return_index=True, return_counts=True)
    best = table.take(pa.array(b[order][first]))
    return pa.table({"word": table["word"].take(pa.array(words)), "near": pa.array(count),
                     "best_n": best["n"], "best": best["word"]})


def variant_pairs(words: DataFrame, tables: RunTables, shortest: int = 1, largest_group: int = 20_000,
                  words_a_task: int = 60_000) -> DataFrame:
    """For each word with near words: their number ``near`` and the commonest, ``best`` with ``best_n``.

    ``words`` has distinct values of at least ``shortest`` letters in ``word``, their number in ``n``.
    Ties go to the first word in code-point order.
    """
    size = F.length("word")
    roles = F.array(size, size - 1)  # the shorter or equal word of a pair, or the longer one
    rows = words.select("word", "n", F.explode(roles).alias("short")).where(F.col("short") >= shortest)
    rows = rows.select("word", "n", F.explode(F.array(*_halves(F.col("short"), F.lit(0), F.col("short")))).alias("region"))
    done, turn = None, 0
    while True:
        rows = tables.store(_keyed(rows.where("region.end > region.start")), f"regions-{turn}")
        crowded = tables.store(rows.where("region.end - region.start > 1").groupBy("shared").count()
                               .where(F.col("count") > largest_group).select("shared"), f"crowded-{turn}")
        fitting = rows.join(crowded, "shared", "left_anti")
        done = fitting if done is None else done.unionByName(fitting)
        if crowded.isEmpty():
            break
        r = F.col("region")
        rows = rows.join(crowded, "shared", "left_semi").select(
            "word", "n", F.explode(F.array(*_halves(r["short"], r["start"], r["end"]))).alias("region"))
        turn += 1

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield from _near_words(pa.Table.from_batches(batches)).combine_chunks().to_batches()

    tasks = max(1, -(-done.count() // words_a_task))
    parts = done.repartition(tasks, "shared").mapInArrow(compose, "word string, near long, best_n long, best string")
    near = tables.store(parts.groupBy("word").agg(
        F.sum("near").alias("near"), F.min(F.struct((-F.col("best_n")).alias("n"), "best")).alias("first")).select(
        "word", "near", (-F.col("first.n")).alias("best_n"), "first.best"), "near")
    tables.remove(*[f"{name}-{i}" for i in range(turn + 1) for name in ("regions", "crowded")])
    return near


def _roots(forms: DataFrame, tables: RunTables) -> DataFrame:
    """Follow ``form`` from each word to the end of its chain.  Each turn doubles the way behind."""
    roots, turn = tables.store(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        turn += 1
        roots = tables.store(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")), f"roots-{turn}")
        tables.remove(f"roots-{turn - 1}")


def group_variants(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 5, ratio: int = 5,
                   largest_group: int = 20_000) -> DataFrame:
    """Each common word of the texts with the form that it is probably a misspelling of.

    Words are runs of letters up to U+00FF, A-Z in lower case; null texts have none.  One run in
    DAMAGED loses a letter first, so that every corpus holds misspellings to find.  Returned are
    words of SHORTEST letters or more found ``least`` times: ``word``, ``form`` (the commonest
    word one edit away, if ``ratio`` times as common, else null), ``root`` (the end of the chain
    of forms), ``n``, ``n_near`` (all words one edit away) and ``form_n``.
    """
    tables = RunTables(docs.sparkSession, "spelling-variants")
    words = tables.store(vocabulary(docs, key, text, least), "words")
    near = variant_pairs(words, tables, SHORTEST, largest_group).select(F.col("word").alias("near_word"), "near", "best", "best_n")
    is_form = F.col("best_n") >= ratio * F.col("n")
    found = tables.store(words.join(near, words["word"] == near["near_word"], "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    tables.remove("words", "near")
    roots = _roots(found.where("form is not null"), tables).withColumnRenamed("word", "variant")
    return found.join(roots, found["word"] == roots["variant"], "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of all documents."""
    return group_variants(read_table(spark, data_dir, "documents"))
