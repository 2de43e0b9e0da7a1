"""Rule-based quality filter: text statistics plus a hashed n-gram likelihood ratio.

Two multinomials over hashed one-word and two-word n-grams are counted: one over
trusted documents, one over the whole corpus.  A document's score is the mean over
its n-grams of ``log(p_trusted / p_corpus)``.  Text made of what trusted documents
are made of scores near or above zero; junk scores far below.  A document is
kept when its score reaches a fixed threshold and the basic rules hold.

The text is read twice: once to count, once for the statistics and the score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.llm.text import WORD, with_once, words
from wikipulse.session import scratch_dir
from wikipulse.sources.tables import read_table

#: Buckets grow with the square root of the corpus: this many for one document, 100 times as many for 10,000.
BUCKETS_FOR_ONE = 4096
#: The ratios of 2**BLOCK_BITS buckets are stored in one row, so that the table stays small when it is broadcast.
BLOCK_BITS = 10
BLOCK = 1 << BLOCK_BITS
#: Occurrences that each bucket is given in both multinomials, so that rare n-grams say little.
PRIOR = 4
#: Mean log ratio below which a document is rejected.
MIN_SCORE = -0.15
#: Up to so many trusted ids and so many blocks of ratios are broadcast; more are shuffled.
MAX_BROADCAST_IDS = 8_000_000
MAX_BROADCAST_BLOCKS = 128_000
SYMBOLS = "#*$%&|<>"


def word_hashes(w: Column) -> Column:
    """A 64-bit hash for each word; n-grams are then hashed from these."""
    return F.transform(w, lambda x: F.xxhash64(x))


def bucket_count(documents: DataFrame) -> int:
    """The number of buckets for the n-grams of ``documents``, a multiple of ``BLOCK``."""
    return max(1, round(BUCKETS_FOR_ONE * documents.count() ** 0.5 / BLOCK)) * BLOCK


def ngrams(h: Column) -> Column:
    """Hashes of the one-word and the two-word n-grams of a text, from its word hashes."""
    return F.concat(h, F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))


def text_statistics(documents: DataFrame, more: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id`` and counts over each whole text; null texts have no words.

    - ``n_words``, ``word_chars`` (characters in words), ``n_symbols``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside three-word windows that occur at least twice.

    ``more`` adds columns computed from ``text`` in the same pass.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df = with_once(documents.select("doc_id", text.alias("text")), "w", words(F.col("text")))
    df = with_once(df, "h", word_hashes(F.col("w")))
    h, more = F.col("h"), more or {}
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    hashes = F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)))
    df = with_once(df, "v", F.slice(hashes, F.lit(1), F.greatest(F.size(h) - 2, F.lit(0))))
    # Where any recur, windows as (hash, position), sorted so that equal windows are neighbours.
    windows = F.when(F.size("v") > F.size(F.array_distinct("v")), F.sort_array(
        F.transform("v", lambda x, i: F.struct(x.alias("h"), i.alias("i")))))
    df = df.select(
        "doc_id", F.size("w").cast("bigint").alias("n_words"),
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0))
        .cast("bigint").alias("n_dup_lines"),
        *[c.alias(name) for name, c in more.items()],
        F.explode(F.array(windows)).alias("s"))
    s = F.col("s")
    repeated = F.filter(s, lambda x, j: F.get(s, j - 1)["h"].eqNullSafe(x["h"])
                        | F.get(s, j + 1)["h"].eqNullSafe(x["h"]))
    df = with_once(df, "p", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("s")
    p = F.col("p")
    # A window covers three words, or fewer where the next repeated window begins sooner.
    covered = F.aggregate(F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
                          F.lit(0).cast("bigint"), lambda a, x: a + x)
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     F.coalesce(covered, F.lit(0)).alias("n_repeat_words"), *more)


def log_ratios(documents: DataFrame, trusted_ids: DataFrame, buckets: int) -> DataFrame:
    """``(block, ratios)``: ``log(p_trusted / p_corpus)`` in thousandths for each bucket of a block.

    The corpus side counts every document, the other those in ``trusted_ids`` (``doc_id``).
    """
    spark = documents.sparkSession
    ids = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(1))
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    df = documents.select("doc_id", "text").join(ids, "doc_id", "left").select("trusted", "text")
    df = with_once(df, "h", word_hashes(words(F.col("text"))))
    path = scratch_dir(spark, "ngram-counts")
    (df.select("trusted", F.explode(ngrams(F.col("h"))).alias("gram")).groupBy(F.pmod("gram", F.lit(buckets)).alias("bucket"))
     .agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("t")).write.parquet(path))
    counts = spark.read.parquet(path)
    n, t = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    ratio = F.log((F.col("t") + PRIOR) / (F.col("n") * F.lit(t / max(1, n)) + PRIOR))
    every = spark.range(buckets).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    one = F.struct("bucket", F.coalesce(F.round(1000 * ratio), F.lit(0)).cast("smallint").alias("ratio"))
    return (every.groupBy(F.shiftright("bucket", BLOCK_BITS).alias("block")).agg(F.sort_array(F.collect_list(one)).alias("r"))
            .select("block", F.transform("r", lambda x: x["ratio"]).alias("ratios")))


def score_quality(documents: DataFrame, trusted_ids: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Statistics, ``score`` and verdict of every document; one row per input row.

    ``base_failed`` marks fewer than 50 words, or more than half of the words in
    repeated three-word windows.  ``kept`` is false for those and for scores
    below ``min_score``.  A document without words has score 0 and fails.  With
    no trusted documents all ratios follow the corpus alone.
    """
    buckets = bucket_count(documents)
    ratios = log_ratios(documents, trusted_ids, buckets)
    ratios = F.broadcast(ratios) if buckets // BLOCK <= MAX_BROADCAST_BLOCKS else ratios
    stats = text_statistics(documents, {"grams": ngrams(F.col("h")), "row": F.monotonically_increasing_id()})
    own = [c for c in stats.columns if c != "grams"]
    grams = stats.select(*own, F.explode_outer("grams").alias("gram")).select(*own, F.pmod("gram", F.lit(buckets)).alias("bucket"))
    grams = grams.join(ratios, F.shiftright("bucket", BLOCK_BITS) == F.col("block"), "left")
    ratio = F.get("ratios", F.col("bucket").bitwiseAND(BLOCK - 1).cast("int"))
    scored = grams.groupBy("row").agg(
        *[F.first(c).alias(c) for c in own if c != "row"], (F.sum(ratio) / (1000 * F.count("bucket"))).alias("mean"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    score = F.coalesce("mean", F.lit(0.0))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (score >= min_score)).alias("kept"),
                         score.alias("score"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every stored document.

    All documents labelled as good are trusted, so that their share stays the
    same in a larger corpus.
    """
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL")
    return score_quality(read_table(spark, tables_dir, "documents"), trusted)
