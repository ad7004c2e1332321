"""Near-duplicate documents by ProbMinHash signatures over weighted word shingles.

Every distinct run of five words is an element whose weight grows with its length, so a run of
long words counts for more than one of function words.  Elements send points of a Poisson
process to random slots of the signature, at a rate equal to their weight, and each slot keeps
its earliest point.  An element stops once its next point comes later than the last slot's, so
long texts cost little more than one point an element.  Two texts agree in a slot with the
probability of their weighted (probability) Jaccard similarity.

Texts that agree in all slots of a band are candidates.  A candidate counts only if the exact
Jaccard similarity of the shingle sets reaches the threshold.  Texts with equal words are
collapsed first, and a band's members are compared with one of them, never with each other:
the work is in proportion to the members, and a group of copies of any size is spread out.

Bands may then still hold classes that never met: texts that resemble one leader, or none, but not
each other's.  Those texts are compared exactly, through their rarest common shingle, which must come
early in both texts for a similar pair, and by a bound from short bit patterns of their sets.  Neither
test ever drops a pair that reaches the threshold, so no link between texts of a band is lost.  Texts
of one class are never compared with each other, however many there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bytetext import BASE, Block, map_blocks, mix
from quarry.llm.components import components
from quarry.session import stored
from quarry.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 28
BAND_SLOTS = 5
TYPICAL_BYTES = 30.0
#: Longs in the bit pattern of a shingle set.
PATTERN_LONGS = 8


def _elements(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and weight of each shingle; a text of one to four words is one shingle."""
    starts, ends, limits = block.words
    words = block.hashes(starts, ends)
    first, hashes = block.shingles(SHINGLE_WORDS, words)
    rows = block.word_rows[first]
    weights = (ends[first + SHINGLE_WORDS - 1] - starts[first]) / TYPICAL_BYTES
    short = np.flatnonzero((np.diff(limits) > 0) & (np.diff(limits) < SHINGLE_WORDS))
    if len(short):
        whole = np.array([mix(np.bitwise_xor.reduce(words[a:b] * np.arange(3, 3 + 2 * (b - a), 2, dtype=np.uint64),
                                                    keepdims=True))[0]
                          for a, b in zip(limits[short], limits[short + 1], strict=True)], np.uint64)
        rows, hashes = np.append(rows, short), np.append(hashes, whole)
        weights = np.append(weights, np.ones(len(short)))
    return rows, hashes, np.clip(weights, 0.5, 2.0)


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, slots: int) -> np.ndarray:
    """ProbMinHash signatures, one line for each row; a row without elements has zeros only."""
    earliest = np.full(n_rows * slots, np.inf)
    chosen = np.zeros(n_rows * slots, np.uint64)
    times = np.zeros(len(hashes))
    turn = 0
    while len(hashes):
        turn += 1
        draw = mix(hashes + np.uint64(turn * BASE % (1 << 64)))
        times = times - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weights
        slot = rows * slots + (mix(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, slot, times)
        won = times == earliest[slot]
        chosen[slot[won]] = hashes[won]
        present = np.unique(rows) if turn > 3 else slice(None)
        latest = np.empty(n_rows)
        latest[present] = earliest.reshape(n_rows, slots)[present].max(axis=1)
        going = times < latest[rows]
        rows, hashes, weights, times = rows[going], hashes[going], weights[going], times[going]
    return chosen.reshape(n_rows, slots)


def _sign(block: Block) -> tuple[None, list]:
    starts, ends, limits = block.words
    found = signatures(*_elements(block), block.n, BANDS * BAND_SLOTS)
    bands = np.zeros((block.n, BANDS), np.uint64)
    for i in range(BAND_SLOTS):
        bands = mix(bands * np.uint64(BASE) + found[:, i::BAND_SLOTS]) + np.arange(BANDS, dtype=np.uint64)
    # equal word sequences, whatever the white space: two independent 64-bit sums
    place = np.arange(len(starts)) - np.repeat(limits[:-1], np.diff(limits))
    words = block.hashes(starts, ends)
    digests = []
    for salt in (1, 2):
        values = mix(words + mix(place.astype(np.uint64) * np.uint64(4) + np.uint64(salt)))
        total = np.append(np.uint64(0), np.cumsum(values))
        digests.append((total[limits[1:]] - total[limits[:-1]]).view(np.int64))
    bands = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())
    return None, [np.diff(limits), *digests, bands]


def _shingle_sets(block: Block) -> tuple[None, list]:
    """Each text's distinct shingles as sorted 32-bit hashes."""
    rows, hashes, _ = _elements(block)
    keys = np.unique((rows.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    limits = np.searchsorted(keys, np.arange(block.n + 1).astype(np.uint64) << np.uint64(32))
    keys = keys.astype(np.uint32)
    return None, [[keys[a:b].tobytes() for a, b in zip(limits[:-1], limits[1:], strict=True)]]


def _verify(threshold: float):
    def run(batches):
        for batch in batches:
            good = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint32) for s in (x, y))
                low, high = sorted((len(x), len(y)))
                both = len(np.intersect1d(x, y, assume_unique=True)) if low >= threshold * high else 0
                good.append(both > 0 and both >= threshold * (low + high - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _patterns(batches):
    """Each set's size and bit pattern; a bit tells whether an odd number of shingles falls on it."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in batch["shingles"]]
        odd = [np.bincount(x % (64 * PATTERN_LONGS), minlength=64 * PATTERN_LONGS) & 1 for x in sets]
        bits = [np.packbits(x.astype(np.uint8)).view(np.int64) for x in odd]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(x) for x in sets], pa.int64()),
                                          pa.array(bits, pa.list_(pa.int64()))], names=["id", "size", "bits"])


def _spread(batches):
    """A row for each shingle of each set."""
    for batch in batches:
        sets = [np.frombuffer(x.as_buffer(), np.int32) for x in batch["shingles"]]
        rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        values = np.concatenate([*sets, np.empty(0, np.int32)])
        yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(rows)), pa.array(values)], names=["id", "shingle"])


def similar_pairs(sets: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of different labels, among them all that reach the threshold.

    With the shingles of all sets in one order, rarest first, a pair's common shingles all lie at or
    after the first of them, so that one leaves room for enough others in both sets.  Shingles that
    differ in two bit patterns are at least as many as the bits that do.
    """
    spread = stored(sets.select("id", "shingles").mapInArrow(_spread, "id long, shingle int"), "spread")
    shared = spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    early = (spread.join(shared, "shingle").groupBy("id")
             .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
             .join(sets.select("id", "shingles").mapInArrow(_patterns, "id long, size long, bits array<long>"), "id")
             .join(labels, "id")
             .select("id", "label", "size", "bits", F.size("shared").alias("n_shared"),
                     F.posexplode("shared").alias("at", "shingle"))
             .select("id", "label", "size", "bits", "shingle.shingle", (F.col("n_shared") - F.col("at")).alias("room"))
             .where(F.col("room") >= threshold * F.col("size") - 1e-6))
    early = stored(early, "early")
    # in each shingle's list, only texts outside its largest class look for partners
    classes = early.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "label"))["label"].alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    early = stored(early.join(classes.select("shingle", "largest"), "shingle").withColumn(
        "outside", F.col("label") != F.col("largest")), "early")
    x, y = early.where("outside").alias("x"), early.alias("y")
    both = F.col("x.size") + F.col("y.size")
    differing = sum((F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(PATTERN_LONGS)), F.lit(0))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                   & (~F.col("y.outside") | (F.col("x.id") < F.col("y.id")))
                   & (F.least("x.room", "y.room") >= threshold / (1 + threshold) * both - 1e-6)
                   & (differing <= (1 - threshold) / (1 + threshold) * both + 1e-6))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document: ``doc_id``, its class (the smallest id in it) and the class size.

    Texts without words, null ones included, are classes of their own.  Rows that repeat an id
    count as one document; rows without an id are left out.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = stored(map_blocks(ids, "text", ["id"], "n_words long, d1 long, d2 long, bands array<long>", _sign),
                    "signatures")
    same = signed.where("n_words > 0").groupBy("d1", "d2", "n_words").agg(F.min("id").alias("first_id"))
    same = stored(same, "texts")
    members = stored(signed.where("n_words > 0").select("id", "d1", "d2", "n_words")
                     .join(same, ["d1", "d2", "n_words"]).select("id", "first_id"), "members")
    firsts = members.where("id = first_id").select("id").distinct()
    banded = stored(signed.where("n_words > 0").select("id", F.explode("bands").alias("band"))
                    .join(firsts, "id", "left_semi"), "bands")
    crowded = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    banded = stored(banded.join(stored(crowded.select("band"), "crowded"), "band"), "bands")
    sets = stored(map_blocks(ids.join(banded.select("id").distinct(), "id", "left_semi"), "text", ["id"],
                             "shingles binary", _shingle_sets).dropDuplicates(["id"]), "shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                      .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
                      .select("a", "b", "x", "y").mapInArrow(_verify(threshold), "a long, b long"), "found")

    # the smallest id of a band meets all others in it
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"))
    links = verified(stored(banded.join(leaders, "band").where("id != leader")
                            .select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), "pairs"))
    labels = components(links)
    placed = stored(banded.join(labels.withColumnRenamed("node", "id"), "id", "left")
                    .select("band", "id", F.coalesce("label", "id").alias("label")), "placed")
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = stored(placed.join(mixed.select("band"), "band", "left_semi").select("id", "label").distinct(), "left")
    found = verified(stored(similar_pairs(sets.join(left, "id", "left_semi"), left, threshold), "pairs"))
    if not found.isEmpty():
        labels = components(links.union(found))

    classes = (members.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("id", F.coalesce("label", "first_id").alias("class_id")))
    alone = signed.where("n_words = 0").select("id", F.col("id").alias("class_id"))
    classes = stored(classes.union(alone).groupBy("id").agg(F.min("class_id").alias("class_id")), "classes")
    sizes = stored(classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size")), "sizes")
    return classes.join(sizes, "class_id").select(F.col("id").alias(doc_id), "class_id", "class_size")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that have an earlier near-duplicate; all columns stay."""
    later = duplicate_classes(docs).where("doc_id != class_id").select(F.col("doc_id").alias("later_id"))
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti")
