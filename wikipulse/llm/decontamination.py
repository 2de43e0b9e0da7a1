"""Benchmark decontamination by spaced seeds.

A seed is a mask over consecutive words: words at its gaps may differ, the
others are hashed together.  Benchmark items and documents that share a hash
are aligned there, and the aligned words are compared one by one.  An overlap
counts when, within ``WINDOW`` consecutive words, at least ``MIN_EQUAL`` agree.
Changed words therefore do not hide a benchmark passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm.text import with_once
from wikipulse.operators.sites import broadcast_if_small
from wikipulse.sources.tables import read_table

#: 1: the word must agree, 0: it may differ.  Wherever two of 13 words differ, one of these fits.
MASKS = ("111111", "1101111", "1111101")
#: Wherever one of 7 to 12 words differs, one of these fits.
SHORT_ITEM_MASKS = (*MASKS, "1011111", "1110111", "1111011")
WINDOW = 13
MIN_EQUAL = 11
#: Items with up to this many seed hashes in all are broadcast, larger benchmarks are shuffled.
MAX_BROADCAST_SEEDS = 500_000


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that punctuation does not matter."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def masks_for(n_words: int) -> tuple[str, ...]:
    """The masks that find an item of ``n_words``; up to six words must all agree."""
    if n_words >= WINDOW:
        return MASKS
    return SHORT_ITEM_MASKS if n_words > 6 else ("1" * n_words,)


def seeds(df: DataFrame, id_column: str, position: str, masks: dict[str, Column]) -> DataFrame:
    """``(id_column, n_words, position, seed)`` for every mask at every word where it fits.

    ``masks`` gives for each mask a condition on the array ``h`` of word hashes.
    """
    df = with_once(df.select(id_column, "text"), "h", F.transform(plain_words(F.col("text")), lambda x: F.xxhash64(x)))
    df = df.select(id_column, "h", F.posexplode("h").alias(position, "word"))
    at, h = F.col(position), F.col("h")
    hashes = [F.when((at + len(mask) <= F.size(h)) & wanted,
                     F.xxhash64(F.lit(mask), *[F.get(h, at + k) for k, on in enumerate(mask) if on == "1"]))
              for mask, wanted in masks.items()]
    return (df.select(id_column, F.size("h").alias("n_words"), position, F.explode(F.array(*hashes)).alias("seed"))
            .where("seed IS NOT NULL"))


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, equal_words, item_words)``: documents that hold benchmark passages.

    One row per document and item, with the most words that agree in one
    alignment.  Items with fewer than ``WINDOW`` words must agree in the same
    share over their whole length.  Null texts and null ids match nothing; repeated rows of a
    document or item give one row.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    # All items of WINDOW words or more have the same masks, so few lengths come back.
    length = lambda w: F.least(F.size(w), F.lit(WINDOW))
    lengths = [n for n, in items.select(length(plain_words(F.col("text")))).distinct().collect() if n] or [WINDOW]
    of_items = {mask: length(F.col("h")).isin([n for n in lengths if mask in masks_for(n)])
                for mask in sorted({mask for n in lengths for mask in masks_for(n)})}
    item_seeds = broadcast_if_small(seeds(items, "item_id", "item_pos", of_items).distinct(), MAX_BROADCAST_SEEDS)
    hits = (seeds(documents, "doc_id", "doc_pos", dict.fromkeys(of_items, F.lit(True))).drop("n_words")
            .join(item_seeds, "seed")
            .select("doc_id", "item_id", "n_words", (F.col("doc_pos") - F.col("item_pos")).alias("shift"))
            .distinct())
    item_words = items.select("item_id", plain_words(F.col("text")).alias("item")).distinct()
    item_words = broadcast_if_small(item_words.withColumn("n_words", F.size("item")), MAX_BROADCAST_SEEDS // 10)
    # Thousands of items may share an opening that a document repeats, so alignments are
    # never gathered: each is a row of its own that holds only the words beside the item.
    hit = with_once(documents.join(hits, "doc_id", "left_semi"), "w", plain_words(F.col("text"))).select("doc_id", "w")
    places = F.sequence(F.col("shift"), F.col("shift") + F.col("n_words") - 1)
    beside = hits.join(hit, "doc_id").select(
        "doc_id", "item_id", "n_words", F.transform(places, lambda i: F.get(F.col("w"), i)).alias("beside"))
    equal = F.zip_with("item", "beside", lambda x, y: x.eqNullSafe(y).cast("int"))
    aligned = with_once(beside.join(item_words, ["item_id", "n_words"]), "equal", equal).select("doc_id", "item_id", "equal")
    e = F.col("equal")
    width = F.least(F.lit(WINDOW), F.size(e))
    total = F.aggregate(e, F.lit(0), lambda a, x: a + x)
    in_window = F.transform(F.sequence(F.lit(1), F.size(e) - width + 1), lambda i: F.aggregate(
        F.slice(e, i, width), F.lit(0), lambda a, x: a + x))
    enough = lambda n: n * WINDOW >= F.lit(MIN_EQUAL) * width
    # Most chance alignments have too few equal words in all, which is quicker to see.
    return (aligned.where(enough(total) & enough(F.array_max(in_window))).groupBy("doc_id", "item_id")
            .agg(F.max(total).alias("equal_words"), F.max(F.size(e)).alias("item_words")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents that hold a passage of the stored benchmark."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
