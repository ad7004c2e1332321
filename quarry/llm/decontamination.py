"""Benchmark passages in documents, found by spaced seeds.

A seed is a fixed mask over ten neighbouring words: it reads some of them and ignores the rest, so
a passage still hits when ignored words were replaced.  Seeds of documents and benchmark items are
joined by hash.  At each hit the two texts are laid side by side, and words of the item count where
most of their neighbours are the same as well.  What different hits find is added up, so a passage
with words put in between is found too.  Items shorter than a mask are looked for whole.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored
from quarry.sources.tables import read_table

# 1: the word is read, 0: it may differ
MASKS = ("1101001011", "1011100101")
MIN_SHARE = 0.5
MIN_WORDS = 8
#: So many words of an item are an overlap, however long the item is.
ENOUGH_WORDS = 20
#: Shorter items say too little to be looked for.
SHORTEST_ITEM = 5
#: A word counts if at least half of the words up to this far from it are the same.
NEIGHBOURS = 5
#: Item seeds and hits are broadcast up to this number (about 50 MB); more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text: its runs of letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column, mask: str) -> Column:
    """The hash of the words that the mask reads, at every place where it fits."""
    read = [i for i, c in enumerate(mask) if c == "1"]
    places = F.when(F.size(words) >= len(mask), F.sequence(F.lit(0), F.size(words) - len(mask)))
    return F.transform(places, lambda at: F.xxhash64(F.lit(mask), *(F.get(words, at + i) for i in read)))


def _placed_seeds(df: DataFrame, keep: list[str], masks: list[str]) -> DataFrame:
    """Columns ``keep`` with each place and seed of the column ``words``."""
    seeds = df.select(*keep, F.explode(F.array(*(_seeds(F.col("words"), m) for m in masks))).alias("seeds"))
    return seeds.select(*keep, F.posexplode("seeds").alias("at", "seed"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       min_share: float = MIN_SHARE) -> DataFrame:
    """Each document and benchmark item that share a passage.

    Columns ``id``, ``version`` (the text's hash, which tells rows with the same id apart),
    ``item_id``, ``same_words`` and ``item_words``.  An overlap needs ENOUGH_WORDS of the item, or
    ``min_share`` of it and MIN_WORDS at least.  An item shorter than a mask needs all its words in
    a row; with fewer than SHORTEST_ITEM, like null ones, it never matches.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    items = stored(benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct(), "items")
    length = F.size("words")
    sizes = items.where(length.between(SHORTEST_ITEM, len(MASKS[0]) - 1)).select(length).distinct().collect()
    short = {size: "1" * size for size, in sizes}
    named = items.withColumn("item", F.xxhash64("words"))
    seeds = [_placed_seeds(named.where(length >= len(MASKS[0])), ["item"], list(MASKS)),
             *(_placed_seeds(named.where(length == size), ["item"], [mask]) for size, mask in short.items())]
    item_seeds = stored(reduce(DataFrame.union, seeds).withColumnRenamed("at", "item_at").distinct(), "item-seeds")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    hashed = docs.select("id", "version", word_hashes(F.col("text")).alias("words"))
    hits = stored(_placed_seeds(hashed, ["id", "version"], [*MASKS, *short.values()]).join(item_seeds, "seed")
                  .select("id", "version", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "hits")

    few = hits.count() <= BROADCAST_SEEDS
    hits = hits.join(items.withColumn("item", F.xxhash64("words")).withColumnRenamed("words", "item_hashes"), "item")
    hits = hits.withColumnRenamed("id", "hit_id").withColumnRenamed("version", "hit_version").groupBy(
        "hit_id", "hit_version", "item_id", "item_hashes").agg(F.collect_set("shift").alias("shifts"))
    found = docs.join(F.broadcast(hits) if few else hits,
                      F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")))
    found = found.withColumn("words", word_hashes(F.col("text")))
    item = F.col("item_hashes")

    def same(shift: Column) -> Column:
        """Places of the item whose words the text has at this distance, in like company."""
        first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size("words") - shift) - 1
        places = F.filter(F.sequence(first, last), lambda i: F.get(item, i) == F.get("words", i + shift))
        around = lambda i: F.least(i + NEIGHBOURS, F.size(item) - 1) - F.greatest(i - NEIGHBOURS, F.lit(0)) + 1
        in_company = lambda i, all_places: 2 * F.size(F.filter(all_places, lambda j: F.abs(j - i) <= NEIGHBOURS)) >= around(i)
        # a list of one list, so that the places are found once and not again for each of them
        return F.flatten(F.transform(F.array(places), lambda p: F.filter(p, lambda i: in_company(i, p))))

    found = found.select("id", "version", "item_id", F.size(item).alias("item_words"),
                         F.size(F.array_distinct(F.flatten(F.transform("shifts", same)))).alias("same_words"))
    words = F.col("item_words")
    needed = F.when(words < len(MASKS[0]), words).otherwise(
        F.least(F.lit(ENOUGH_WORDS), F.greatest(F.lit(MIN_WORDS), min_share * words)))
    return found.where(F.col("same_words") >= needed).distinct()


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return benchmark_overlaps(docs, items).select(F.col("id").alias("doc_id"), "item_id", "same_words", "item_words")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without a benchmark passage; all columns stay."""
    found = stored(benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark"))
                   .select(F.col("id").alias("bad_id"), F.col("version").alias("bad_version")).distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["bad_id"])
                     & (F.xxhash64(docs["text"]) == found["bad_version"]), "left_anti")
