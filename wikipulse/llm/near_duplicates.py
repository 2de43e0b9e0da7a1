"""Near-duplicate documents by MinHash bands, odd sketches and exact sets.

1. Every text becomes a set of hashed word shingles.  Texts with equal sets
   are one node from here on, however many copies there are.
2. MinHash values in bands put similar sets into common buckets.
3. An odd sketch folds a set's MinHash values into a bitmap of parities.  The
   bits in which two sketches differ estimate the similarity, which prunes
   unlikely pairs without the sets.
4. Remaining pairs are confirmed on their full sets.

Buckets are never turned into all their pairs.  First each node is compared
with the most similar of its buckets' central nodes.  What is then connected is
not compared again: only for nodes outside their bucket's largest component
further partners are looked up, by their rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikipulse.llm.buffers import hash_words, mix, text_blocks
from wikipulse.llm.components import connected_components, store
from wikipulse.sources.tables import read_table

#: 24 bands of 4 values: two sets with similarity 0.8 miss all buckets once in 300,000 pairs.
BANDS, ROWS = 24, 4
SKETCH_BITS = 512
#: Pairs with a lower estimate are dropped; five standard errors below 0.8.
MIN_ESTIMATE = 0.6

_draw = np.random.default_rng(7).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64)
MULTIPLIERS, ADDENDS = _draw[0] * np.uint64(2) + np.uint64(1), _draw[1]
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``size`` words.

    ASCII letters are lower-cased.  A text with fewer words is one shingle, a
    text without words has none.
    """
    for _, data, offsets in text_blocks(column):
        words, _, _, first = hash_words(LOWER[data], offsets)
        factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
        n = max(0, len(words) - size + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(size):
            shingles += words[k:k + n] * factors[k]
        shingles = mix(shingles)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            else:
                short = words[a:b] * factors[:b - a]
                yield mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0]


def set_name(shingles: np.ndarray) -> bytes:
    """A 128-bit name that equal sets share."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(values * MULTIPLIERS[k] + ADDENDS[k], starts)
    return out


def odd_sketches(hashes: np.ndarray) -> np.ndarray:
    """Each row's values flip one bit each of a bitmap, which keeps their parities."""
    place = (mix(hashes + np.arange(hashes.shape[1], dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    place += np.arange(len(hashes))[:, None] * SKETCH_BITS
    flips = np.bincount(place.ravel(), minlength=len(hashes) * SKETCH_BITS).reshape(-1, SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8), 1)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n_shingles, node, buckets, sketch)``; the last three are null for empty sets."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = list(shingle_sets(part.column("text"), size))
                filled = [k for k, s in enumerate(sets) if len(s)]
                nodes, buckets, sketches = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if filled:
                    hashes = min_hashes([sets[k] for k in filled])
                    bands = hashes.reshape(-1, BANDS, ROWS) * MULTIPLIERS[:ROWS]
                    bands = mix(bands.sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    for k, b, s in zip(filled, bands, odd_sketches(hashes)):
                        nodes[k], buckets[k], sketches[k] = set_name(sets[k]), b, s.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.binary()),
                     pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "node", "buckets", "sketch"])

    return documents.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles bigint, node binary, buckets array<bigint>, sketch binary")


def estimate(pairs: DataFrame) -> DataFrame:
    """Add ``similarity``, estimated from the odd sketches ``sketch_a`` and ``sketch_b``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH_BITS // 8)
                    for c in ("sketch_a", "sketch_b"))
            differ = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
            likeness = 1 + SKETCH_BITS / (4 * BANDS * ROWS) * np.log(np.maximum(1 - 2 * differ / SKETCH_BITS, 1e-9))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(likeness)], ["a", "b", "similarity"])

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a binary, b binary, similarity double")


def full_sets(wanted: DataFrame, carriers: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """``(node, shingles)``: the whole shingle set of each ``wanted`` node, 8 bytes a shingle.

    ``carriers`` (``node``, ``doc_id``) names a document that has each node's text.
    """
    ids = carriers.join(wanted, "node").select("doc_id").distinct()

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.binary()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return documents.select("doc_id", "text").join(ids, "doc_id").select("text").mapInArrow(to_sets, "node binary, shingles binary")


def confirm(pairs: DataFrame, carriers: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets share at least ``percent`` of their union."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), carriers, documents, size)
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a binary, b binary")


def pairs_across(open_nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes with different ``root`` that can share ``percent`` of their union.

    All sets are in one order, rarest shingles first.  Two sets only meet at a
    common shingle from which on each has enough shingles left for the wanted
    overlap, which holds for the first that they share.  Texts that differ too
    much are told apart by their rare shingles and never meet.  ``open_nodes``
    has ``node``, ``root`` and ``outside``; one of each pair is outside.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("shingles")]
            n = np.array([len(v) for v in values], np.int64)
            row = np.repeat(np.arange(len(n)), n)
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row)), pa.array(n[row]),
                                              pa.array(np.concatenate(values) if values else row)], ["node", "n", "shingle"])

    rows = store(sets.dropDuplicates(["node"]).mapInArrow(explode, "node binary, n bigint, shingle bigint"), "shingles")
    frequency = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("frequency"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("frequency", "shingle"))
    rarest = (rows.join(frequency, "shingle").withColumn("rank", rank)
              .where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).where("frequency > 1"))
    rarest = store(rarest.join(open_nodes, "node")
                   .select("shingle", "node", "n", (F.col("n") - F.col("rank") + 1).alias("left"), "root", "outside"), "rarest")
    side = lambda name: [F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("n", "left", "root")]]
    a, b = rarest.where("outside").select("shingle", *side("a")), rarest.select("shingle", *side("b"), "outside")
    fits = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    return a.join(b, "shingle").where(fits & F.expr("root_a <> root_b AND (NOT outside OR a < b)")).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Documents are linked when their sets of ``size``-word shingles share at
    least ``percent`` of their union.  ``component_id`` is the smallest
    ``doc_id`` that links lead to; only that document is ``kept``.  Null and
    empty texts link with nothing.  Rows that repeat a ``doc_id`` are judged by
    their own text; a null ``doc_id`` never names a component that has others.
    """
    signed = store(signatures(documents, size), "signatures")
    nodes = store(signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")), "nodes")
    sketch = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    likely = lambda pairs: estimate(pairs.join(sketch("a"), "a").join(sketch("b"), "b")).where(F.col("similarity") >= MIN_ESTIMATE)

    # The node that shares most buckets with others is the likely original of its copies.
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(members.join(shared, "bucket"), "buckets")
    popular = members.groupBy("node").agg(F.struct(F.sum("n"), F.col("node")).alias("popular"))
    first = members.join(popular, "node").groupBy("bucket").agg(F.max("popular")["node"].alias("first"))
    pairs = (members.join(first, "bucket").where("node <> first")
             .select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())
    best = likely(pairs).groupBy("a").agg(F.max_by("b", "similarity").alias("b"))
    carriers = nodes.select("node", "doc_id")
    links = store(confirm(store(best, "pairs"), carriers, documents, size, percent), "links")
    roots = connected_components(links)

    placed = (members.join(roots, "node", "left")
              .select("bucket", "node", F.coalesce("root", "node").alias("root")))
    main = (placed.groupBy("bucket", "root").count().groupBy("bucket")
            .agg(F.max_by("root", "count").alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    open_nodes = store(placed.join(main, "bucket").groupBy("node", "root")
                       .agg(F.bool_or(F.col("root") != F.col("main")).alias("outside")), "open-nodes")
    pairs = pairs_across(open_nodes, full_sets(open_nodes.select("node"), carriers, documents, size), percent)
    more = confirm(store(likely(pairs), "pairs"), carriers, documents, size, percent)
    roots = connected_components(links.unionByName(more))

    named = signed.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    component = F.coalesce("smallest", "doc_id")
    return named.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those that near-duplicate a document with a smaller id.

    Rows with a null ``doc_id`` stay, and so do all rows of an id that has one
    to keep.
    """
    dropped = (near_duplicates(documents, size, percent).groupBy("doc_id")
               .agg(F.bool_or("kept").alias("kept")).where("NOT kept").select("doc_id"))
    return documents.join(store(dropped, "dropped"), "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, tables_dir: str, size: int = 4) -> DataFrame:
    """Groups of near-duplicates among all stored documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size)
