"""Exact ranked search: the best documents for each of a set of query texts.

Terms are runs of ASCII letters, digits and all other non-ASCII characters, with
``A-Z`` lower-cased.  A rare term weighs more, further occurrences in a document
add less and less, and long documents need more of them.  All arithmetic is on
integers, so scores and ties are the same on every machine.

Each task searches its share of the documents.  Every term has a list of the
documents that hold it, clustered into blocks of similar ones.  A block's
summary holds the greatest weight of each term in it, which bounds the score of
all its documents.  A block is passed over only when that bound stays below the
tenth best score found so far, so the result is that of scoring every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wikipulse.llm.buffers import hash_words, text_blocks
from wikipulse.session import scratch_dir
from wikipulse.sources.tables import read_table

RESULTS = 10
#: Documents in a block, on average.
BLOCK_DOCUMENTS = 32
#: Documents and terms within them that a task searches at once.
SHARD_DOCUMENTS = 30_000
SHARD_TERMS = 1_500_000
#: Queries searched in one pass over the documents, and their text.
PASS_QUERIES = 2_000
PASS_CHARS = 1 << 26
DIRECTIONS = 8
NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id, which sorts first

# Text bytes with all separators as spaces and A-Z in lower case.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32


def text_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(row, terms, first)`` for blocks of texts: hashed terms, and where each text's begin."""
    for row, data, offsets in text_blocks(texts):
        terms, _, _, first = hash_words(FOLDED[data], offsets)
        yield row, terms, first


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def term_counts(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: all terms of a document, and how often it has the wanted ones.

    ``wanted`` holds sorted hashes; ``terms`` numbers them by their place in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, terms, first in text_terms(batch.column("text")):
                place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = wanted[place] == terms
                keys, counts = np.unique(text[known] * len(wanted) + place[known], return_counts=True)
                borders = pa.array(np.searchsorted(keys, np.arange(len(first)) * len(wanted)), pa.int32())
                lists = [pa.ListArray.from_arrays(borders, pa.array(x.astype(np.int32))) for x in (keys % len(wanted), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(first) - 1), pa.array(np.diff(first)), *lists],
                    ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Best:
    """The best ``size`` documents found so far for each query."""

    def __init__(self, queries: int, size: int) -> None:
        self.size = size
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(queries)]
        self.least = np.ones(queries, np.int64)  # what a document must reach to be among them

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        scores = np.concatenate([self.found[query][0], scores[good]])
        ids = np.concatenate([self.found[query][1], ids[good]])
        order = np.lexsort((ids, -scores))[:self.size]
        self.found[query] = scores[order], ids[order]
        if len(order) == self.size:
            self.least[query] = scores[order[-1]]


class Shard:
    """Some documents as lists of terms with their weights, and for each term the documents that hold it."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        self.ids, self.sizes, self.terms, self.weights, self.n_terms = ids, sizes, terms, weights, n_terms
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(ids)), sizes)[order]
        self.borders = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.greatest = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(np.diff(self.borders))
        if len(held):
            self.greatest[held] = np.maximum.reduceat(weights[order], self.borders[held])
        # Similar documents point the same way in a space of a few random directions.
        directions = np.random.default_rng(n_terms).standard_normal((n_terms, DIRECTIONS), np.float32)
        self.points = np.zeros((len(ids), DIRECTIONS), np.float32)
        for k in range(DIRECTIONS if len(ids) else 0):
            self.points[:, k] = np.add.reduceat(directions[terms, k] * weights.astype(np.float32), self.starts)
        self.points /= np.linalg.norm(self.points, axis=1, keepdims=True) + 1e-9
        self.column = np.full(n_terms, -1)

    def scores(self, documents: np.ndarray, query_weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents that each have a term at least."""
        at = ranges(self.starts[documents], self.sizes[documents])
        sizes = self.sizes[documents]
        return np.add.reduceat(self.weights[at] * query_weights[self.terms[at]], np.cumsum(sizes) - sizes)

    def blocks(self, term: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(documents, borders, summaries)``: a term's documents in blocks of similar ones.

        Block ``b`` spans ``borders[b]`` to ``borders[b + 1]``.  Row ``b`` of the
        summaries holds its greatest weight of each of the ``wanted`` terms.
        """
        documents = self.holders[self.borders[term]:self.borders[term + 1]]
        block = np.zeros(len(documents), np.int64)
        count = -(-len(documents) // BLOCK_DOCUMENTS)
        if count > 1:
            points = self.points[documents]
            block = (points @ points[np.arange(count) * len(documents) // count].T).argmax(axis=1)
            order = np.argsort(block, kind="stable")
            documents, block = documents[order], block[order]
        borders = np.searchsorted(block, np.arange(count + 1))
        sizes = self.sizes[documents]
        at = ranges(self.starts[documents], sizes)
        self.column[wanted] = np.arange(len(wanted))
        column = self.column[self.terms[at]]
        self.column[wanted] = -1
        asked = np.flatnonzero(column >= 0)
        summaries = np.zeros((count, len(wanted)), np.int64)
        np.maximum.at(summaries.reshape(-1), np.repeat(block * len(wanted), sizes)[asked] + column[asked],
                      self.weights[at[asked]])
        return documents, borders, summaries

    def search(self, queries: list[tuple[np.ndarray, np.ndarray]], best: Best) -> None:
        """Add the documents of this shard to the best of each query (its terms and their weights)."""
        bounds = [weights * self.greatest[terms] for terms, weights in queries]
        left = np.array([b.sum() for b in bounds], np.int64)
        holders: dict[int, list[tuple[int, int]]] = {}
        heaviest = np.zeros(self.n_terms, np.int64)
        for q, (terms, _) in enumerate(queries):
            heaviest[terms] = np.maximum(heaviest[terms], bounds[q])
            for t, bound in zip(terms.tolist(), bounds[q].tolist()):
                holders.setdefault(t, []).append((q, bound))
        seen = np.zeros((len(queries), len(self.ids)), bool)
        query_weights = np.zeros(self.n_terms, np.int64)
        for term in np.argsort(-heaviest, kind="stable")[:np.count_nonzero(heaviest)].tolist():
            # A document met neither here nor before has none of the terms so far.
            active = [q for q, _ in holders[term] if left[q] >= best.least[q]]
            if active:
                wanted = np.unique(np.concatenate([queries[q][0] for q in active]))
                documents, borders, summaries = self.blocks(term, wanted)
            for q in active:
                terms, weights = queries[q]
                most = summaries[:, np.searchsorted(wanted, terms)] @ weights
                order, step = np.argsort(-most, kind="stable"), 1
                query_weights[terms] = weights
                while len(order) and most[order[0]] >= best.least[q]:
                    now, order, step = order[:step], order[step:], 4 * step
                    now = now[most[now] >= best.least[q]]
                    found = documents[ranges(borders[now], borders[now + 1] - borders[now])]
                    found = found[~seen[q, found]]
                    if len(found):
                        seen[q, found] = True
                        best.add(q, self.scores(found, query_weights), self.ids[found])
                query_weights[terms] = 0
            for q, bound in holders[term]:
                left[q] -= bound


def _search_pass(documents: DataFrame, items: list, kind: pa.DataType, kind_name: str, results: int) -> DataFrame:
    """``(item, item_id, doc_id, score)``: the best documents of every task for each item."""
    spark = documents.sparkSession
    texts = pa.array([text for _, text in items], pa.string())
    item_terms = [terms[a:b] for _, terms, first in text_terms(texts) for a, b in zip(first, first[1:])]
    wanted = np.unique(np.concatenate([np.zeros(1, np.uint64), *item_terms]))
    path = scratch_dir(spark, "term-counts")
    term_counts(documents, wanted).write.parquet(path)
    counts = spark.read.parquet(path)
    n_documents, n_all = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(wanted))
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * n_documents + 2) / (2 * frequency + 1))).astype(np.int64)
    queries = []
    for terms in item_terms:
        numbers, repeats = np.unique(np.searchsorted(wanted, terms), return_counts=True)
        queries.append((numbers, weights[numbers] * repeats))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries), results)

        def search_shard(shard: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(shard).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            terms, tf = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 25 + 75 * table["n"].to_numpy() * n_documents // max(1, n_all)
            impact = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes))
            held = sizes > 0
            ids = table["doc_id"].combine_chunks().fill_null(int(NO_ID)).to_numpy()
            Shard(ids[held], sizes[held], terms, impact, len(wanted)).search(queries, best)

        shard, n_rows, n_terms = [], 0, 0
        for batch in batches:
            shard.append(batch)
            n_rows, n_terms = n_rows + len(batch), n_terms + len(batch.column("terms").flatten())
            if n_rows >= SHARD_DOCUMENTS or n_terms >= SHARD_TERMS:
                search_shard(shard)
                shard, n_rows, n_terms = [], 0, 0
        if n_rows:
            search_shard(shard)
        item = np.repeat(np.arange(len(queries)), [len(ids) for _, ids in best.found])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *[found[k] for found in best.found]]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([items[k][0] for k in item.tolist()], kind), pa.array(ids, mask=ids == NO_ID),
             pa.array(scores)], ["item", "item_id", "doc_id", "score"])

    return counts.mapInArrow(search, f"item bigint, item_id {kind_name}, doc_id bigint, score bigint")


def search_documents(documents: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``results`` best documents for each query text.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Only scores above 0 count, and of equal ones the smaller ``doc_id`` comes
    first.  Equal query rows are one query; different texts under one id are
    ranked apart.  Null and empty texts have no terms, so they neither find
    anything nor are found.  Repeated documents are ranked one by one.

    Terms are compared by 64-bit hashes.  More than ``PASS_QUERIES`` queries are
    searched in several passes over the documents.
    """
    queries = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    n_rows, n_chars = queries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    passes = max(1, -(-n_rows // PASS_QUERIES), -(-n_chars // PASS_CHARS))
    field, found = queries.schema["item_id"], None
    for k in range(passes):
        items = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        part = _search_pass(documents, items, to_arrow_type(field.dataType), field.dataType.simpleString(), results)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        part = part.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
        part = part.select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionAll(part)
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best stored documents for each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
