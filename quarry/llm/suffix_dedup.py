"""Removal of long repeated byte strings through longest-previous-factor arrays.

A suffix array of a whole corpus fits no machine, so the suffixes are first dealt out such that
equal strings always meet.  Every string of ``length`` bytes has an anchor: the 48 bytes in it
with the smallest hash.  Equal strings have equal anchors at equal places.  Neighbouring strings
mostly share their anchor and travel together as one piece of text.

1. Pieces are counted by anchor and by content.  An anchor that occurs once ends here.
2. Pieces with equal content need no comparison: all their strings are repeats.
3. The different pieces of an anchor are put into suffix order (prefix doubling, up to
   ``length`` bytes).  Equal suffixes are ordered by position, so the previous smaller position
   is the left neighbour and gives an earlier match; the right neighbour gives a later one.
4. The matches return to every piece with that content, and each text is cut once.

An anchor with very many different pieces doesn't go to one task.  Its strings are compared by
hash across all tasks instead, which gives the same matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import Block, map_blocks, mix
from quarry.session import stored
from quarry.sources.tables import read_table

LENGTH = 400
ANCHOR_BYTES = 48
#: Text put into suffix order at once.  It stays in the processor's cache, and few anchors share it.
CHUNK_BYTES = 1 << 15
CROWDED = 4000
NO_ID = -(1 << 63)
RANGES = "array<struct<from: bigint, to: bigint>>"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(-1, width)
    after = np.minimum.accumulate(padded, axis=1).ravel()
    before = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(before[:n], after[width - 1 : width - 1 + n])


def _pieces(length: int):
    width = length - ANCHOR_BYTES + 1

    def run(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
        n = len(block.data)
        if n < length:
            return np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 4
        at = np.arange(n - ANCHOR_BYTES + 1)
        hashes = block.hashes(at, at + ANCHOR_BYTES)
        low = np.uint64((1 << n.bit_length()) - 1)
        anchors = (sliding_minimum((hashes & ~low) | at.astype(np.uint64), width) & low).astype(np.int64)
        inside = np.ones(len(anchors) + 1, bool)
        for end in block.limits[1:]:
            inside[max(0, end - length + 1) : end] = False
        inside[-1] = False
        turn = np.append(anchors[1:] != anchors[:-1], True)
        first = np.flatnonzero(inside[:-1] & np.append(True, turn[:-1] | ~inside[:-2]))
        last = np.flatnonzero(inside[:-1] & (turn | ~inside[1:]))
        rows = np.searchsorted(block.limits, first, "right") - 1
        places = anchors[first]
        contents = mix(block.hashes(first, last + length) + (places - first).astype(np.uint64))
        return rows, [first - block.limits[rows], last - first + 1,
                      hashes[places].view(np.int64), contents.view(np.int64)]
    return run


def match_neighbours(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start: does its string of ``length`` bytes also start earlier, and later?

    Ranks of all suffixes by their first 8, 16, 32... bytes come from the ranks of half the
    length.  A suffix that is alone with its rank needs no further sorting.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    keys = np.zeros(n, np.uint64)
    depth = min(8, length)
    for i in range(depth):
        keys = (keys << np.uint64(8)) | padded[i : i + n]
    ranks, active, old = np.zeros(n, np.int64), np.arange(n), np.zeros(n, np.int64)
    while True:
        order = np.argsort(keys)
        keys, active, old = keys[order], active[order], old[order]
        index = np.arange(len(keys))
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        group = np.append(True, old[1:] != old[:-1])[: len(keys)]
        ranks[active] = (old + np.maximum.accumulate(np.where(new, index, 0))
                         - np.maximum.accumulate(np.where(group, index, 0)))
        shared = ~(new & np.append(new[1:], True)[: len(keys)])
        active = np.sort(active[shared])
        if depth == length or not len(active):
            break
        step = min(depth, length - depth)
        active = active[active + step < n]
        old = ranks[active]
        keys = (old.astype(np.uint64) << np.uint64(32)) | ranks[active + step].astype(np.uint64)
        depth += step
    repeated = np.zeros(n, bool)
    repeated[active] = True
    found = np.flatnonzero(repeated[starts])
    order = found[np.lexsort((starts[found], ranks[starts[found]]))]
    equal = ranks[starts[order[1:]]] == ranks[starts[order[:-1]]]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:][equal]] = True
    later[order[:-1][equal]] = True
    return earlier, later


def _ranges(hit: np.ndarray, length: int) -> list[dict[str, int]]:
    """Bytes covered by the strings that start at the hits, in runs."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    return [{"from": int(a), "to": int(b) - 1 + length} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _compare(length: int, keep_first: bool):
    """Suffix order within each anchor's pieces; the rows arrive sorted by anchor and position."""
    names = ["anchor", "content", "ranges"]
    kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([r[2] for r in rows])
        limits = np.cumsum([0] + [len(r[3]) for r in rows])
        starts = np.concatenate([np.arange(a, a + n) for a, n in zip(limits, sizes, strict=False)])
        earlier, later = match_neighbours(np.frombuffer(b"".join(r[3] for r in rows), np.uint8), starts, length)
        hits = np.split(earlier if keep_first else earlier | later, np.cumsum(sizes)[:-1])
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                                           pa.array([_ranges(h, length) for h in hits], kind)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= CHUNK_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                if held and row[:2] == held[-1][:2]:
                    continue  # the same piece of a row that the table repeats
                held.append(row)
                size += len(row[3])
        if held:
            yield solve(held)
    return run


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, n, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = np.arange(n)
                block = Block(np.frombuffer(body, np.uint8), np.array([0, len(body)]))
                found = block.hashes(at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, anchor)), pa.array(np.full(n, content)), pa.array(at), pa.array(found)],
                    names=["anchor", "content", "at", "string"])
    return run


def _compare_crowded(bodies: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same matches for anchors with very many pieces, dealt out by each string's own hash."""
    strings = (bodies.select("anchor", "content", "n_strings", "body")
               .mapInArrow(_windows(length), "anchor long, content long, at long, string long")
               .join(bodies.select("anchor", "content", "id", "version", "start"), ["anchor", "content"]))
    place = F.struct("id", "version", (F.col("start") + F.col("at")).alias("place"))
    repeats = stored(strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
                     .where("n > 1"), "repeats")
    hits = strings.join(repeats, "string")
    if keep_first:
        hits = hits.where(place != F.col("first"))
    one = F.struct(F.col("at").alias("from"), (F.col("at") + length).alias("to"))
    return hits.groupBy("anchor", "content").agg(F.collect_list(one).alias("ranges"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = text.encode()
            yield pa.RecordBatch.from_pylist([
                {"anchor": w["anchor"], "content": w["content"], "n_strings": w["n_strings"], "id": doc,
                 "version": version, "start": w["start"], "body": data[w["start"] : w["start"] + w["n_bytes"]]} for w in wanted])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch["text"], batch["ranges"], strict=True):
            data, runs = (text.as_buffer().to_pybytes() if text.is_valid else b""), []
            for r in sorted(ranges.as_py() or [], key=lambda r: r["from"]):
                if runs and r["from"] <= runs[-1]["to"]:
                    runs[-1]["to"] = max(runs[-1]["to"], r["to"])
                else:
                    runs.append(r)
            edges = [0, *(x for r in runs for x in (r["from"], r["to"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(kept, pa.binary()),
                                          pa.array(spans, kind)], names=["id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                   keep_first: bool = True) -> DataFrame:
    """Cut every string of ``length`` bytes that occurs more than once out of the texts.

    With ``keep_first`` the first copy, by id and place, stays; without it all copies go.  Strings
    are judged on the texts as given.  One row for each row of ``docs``: its id, ``n_bytes``, ``kept``
    (the bytes left, joined) and ``removed`` (the byte ranges).  A null text counts as empty.  Rows
    without an id come first in the order.  Rows equal in id and text are copies of each other, and
    ``keep_first`` keeps them alike.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    long_enough = docs.where(F.octet_length("text") >= length)
    pieces = stored(map_blocks(long_enough, "text", ["id", "version"],
                               "start long, n_strings long, anchor long, content long", _pieces(length)), "pieces")
    kinds = pieces.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "version", "start", "n_strings")).alias("first"))
    shared = kinds.groupBy("anchor").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("n_kinds")).where("n > 1")
    kinds = stored(kinds.join(shared, "anchor"), "kinds")

    wanted = kinds.where("n_kinds > 1").select(
        "first.id", "first.version", F.struct("first.start", (F.col("first.n_strings") + length - 1).alias("n_bytes"),
                             "first.n_strings", "anchor", "content").alias("piece"))
    wanted = wanted.groupBy("id", "version").agg(F.collect_list("piece").alias("pieces"))
    bodies = (long_enough.join(wanted, ["id", "version"]).select("id", "version", "text", "pieces")
              .mapInArrow(_extract, "anchor long, content long, n_strings long, id long, version long, "
                                    "start long, body binary"))
    bodies = stored(bodies, "bodies")
    crowded = stored(kinds.where(F.col("n_kinds") > CROWDED).select("anchor").distinct(), "crowded")
    ordered = (bodies.join(crowded, "anchor", "left_anti").repartition("anchor")
               .sortWithinPartitions("anchor", "id", "version", "start").select("anchor", "content", "n_strings", "body"))
    matches = ordered.mapInArrow(_compare(length, keep_first), f"anchor long, content long, ranges {RANGES}")
    if crowded.limit(1).count():
        matches = matches.union(_compare_crowded(bodies.join(crowded, "anchor", "left_semi"), length, keep_first))

    cover = stored(kinds.join(matches, ["anchor", "content"], "left").where("copies > 1 or size(ranges) > 0")
                   .select("anchor", "content", "copies", "first", "ranges"), "cover")
    whole = F.col("copies") > 1
    if keep_first:
        whole = whole & (F.struct("id", "version", "start", "n_strings") != F.col("first"))
    everything = F.array(F.struct(F.lit(0).cast("long").alias("from"),
                                  (F.col("n_strings") + length - 1).alias("to")))
    moved = F.transform(F.when(whole, everything).otherwise(F.col("ranges")), lambda r: F.struct(
        (r["from"] + F.col("start")).alias("from"), (r["to"] + F.col("start")).alias("to")))
    ranges = (pieces.join(cover, ["anchor", "content"]).select("id", "version", moved.alias("ranges"))
              .groupBy("id", "version").agg(F.flatten(F.collect_list("ranges")).alias("ranges")))
    return (docs.join(ranges, ["id", "version"], "left")
            .select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    F.col("text").cast("binary").alias("text"), "ranges")
            .mapInArrow(_cut, f"id long, n_bytes long, kept binary, removed {RANGES}")
            .withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", doc_id))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any copy of its long repeated strings."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
