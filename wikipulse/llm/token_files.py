"""Token ids of a corpus in compact binary files, in the order of ``doc_id``.

Ids are numbered anew by falling frequency, so that the common ones have small
numbers.  Each number takes as many whole bytes as it needs, one to four.  The
byte counts stand apart in control bytes, four ids to a byte.  A table over the
256 control bytes then tells where every data byte belongs, which decodes a
whole block at once.

A folder holds:

- ``ids_by_frequency``: all ids that occur, as 32-bit integers, the most frequent first;
- ``part-*``: blocks of a header, the documents (id and number of tokens), control bytes and data bytes;
- ``manifest.parquet``: the parts in order, with their numbers of documents and tokens.

Only parts in the manifest count, so what a lost task left behind does no harm.
All integers are little-endian.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikipulse.plans.fetch import filesystem_of
from wikipulse.session import scratch_dir
from wikipulse.sources.tables import read_table

END_OF_DOCUMENT = 2
MAX_CACHED_WORDS = 1_000_000
PUNCTUATION = ".,;:!?"
# Letters of which each has one lower-case form and one way to be written.
PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{PUNCTUATION}]?)")
#: Tokens after which a block ends; a longer document has a block of its own.
BLOCK_TOKENS = 1 << 18
HEADER = np.dtype([("documents", "<u8"), ("tokens", "<u8"), ("bytes", "<u8")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("tokens", "<u8")])
# For each control byte: which bytes of four 32-bit integers are stored.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
STORED = (np.arange(4) <= _SIZES[:, :, None]).reshape(256, 16)


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(control, data)`` bytes of unsigned 32-bit integers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[:len(numbers)] = numbers
    sizes = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (sizes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control, padded.view(np.uint8).reshape(-1, 16)[STORED[control]]


def decode_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` integers that ``encode_numbers`` stored."""
    whole = np.zeros((len(control), 16), np.uint8)
    whole[STORED[control]] = data
    return whole.reshape(-1).view("<u4")[:count]


class WordTokenizer:
    """Ids of whole texts as bytes, for tokenizers that drop white space.

    White space then always separates tokens, so words can be encoded one by one
    and remembered.  Where the tokenizer also ignores case and parts letters from
    punctuation, common words skip its text rules and go straight to its model.
    ``kind`` is the integer type of the ids, as small as the vocabulary allows.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.byte_characters = ByteLevel(add_prefix_space=False, use_regex=False)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[str, bytes] = {"": b""}
        self.known.update(zip(PUNCTUATION, self._encode(list(PUNCTUATION))))
        samples = ["Word,", "DÉJÀ.", "straße", "the"]
        self.direct = self._encode(samples) == [self._common(PLAIN_WORD.fullmatch(word)) for word in samples]

    def _encode(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes()
                for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _common(self, match: re.Match) -> bytes:
        """The ids of letters, perhaps with a punctuation mark behind them."""
        letters = match[1].lower()
        if letters not in self.known:
            text = letters if letters.isascii() else self.byte_characters.pre_tokenize_str(letters)[0][0]
            ids = np.array([token.id for token in self.tokenizer.model.tokenize(text)], self.kind).tobytes()
            if len(self.known) >= MAX_CACHED_WORDS:
                return ids + self.known[match[2]]
            self.known[letters] = ids
        return self.known[letters] + self.known[match[2]]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        fresh, others = {}, []
        for word in {word for words in split for word in words if word not in self.known}:
            match = PLAIN_WORD.fullmatch(word) if self.direct else None
            if match:
                fresh[word] = self._common(match)
            else:
                others.append(word)
        fresh.update(zip(others, self._encode(others)))
        if len(self.known) + len(fresh) <= MAX_CACHED_WORDS:
            self.known.update(fresh)
            fresh = {}
        known = self.known
        return [b"".join([fresh[word] if word in fresh else known[word] for word in words] if fresh else
                         [known[word] for word in words]) for words in split]


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def tokenize(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)``: the ids of each whole text and the end-of-document id, as bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_file)
        end = np.array([END_OF_DOCUMENT], encode.kind).tobytes()
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                ids = [text + end for text in encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def count_ids(tokens: DataFrame, kind: str) -> DataFrame:
    """``(id, n)``: how often each id occurs; every task sends one row per id at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                counts[:len(total)] += total
                total = counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _write_block(file: BinaryIO, documents: list[tuple[int | None, int]], ids: np.ndarray, rank: np.ndarray) -> None:
    table = np.array([(doc_id or 0, doc_id is not None, n) for doc_id, n in documents], DOCUMENT)
    control, data = encode_numbers(rank[ids])
    header = np.array([(len(table), table["tokens"].sum(), len(data))], HEADER)
    for part in (header, table, control, data):
        file.write(part.tobytes())


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str) -> None:
    """Tokenize whole texts and write them to ``folder`` in ascending ``doc_id`` order.

    Every document ends with the end-of-document id; a null or empty text has
    only that.  Documents without an id come first.  Rows that share a
    ``doc_id`` are separate documents in a fixed order.  ``folder`` must be new and in
    reach of all executors, and so must ``tokenizer_file``.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "token-ids")
    tokenize(documents, tokenizer_file).write.parquet(path)
    tokens = spark.read.schema("doc_id bigint, ids binary").parquet(path)
    kind = word_tokenizer(tokenizer_file).kind
    # One row for each id of the vocabulary, however large the corpus is.
    by_frequency = np.array([r.id for r in count_ids(tokens, kind).orderBy(F.desc("n"), "id").collect()], "<u4")
    fs, root = filesystem_of(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(f"{root}/ids_by_frequency") as file:
        file.write(by_frequency.tobytes())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(int(by_frequency.max(initial=0)) + 1, "<u4")
        rank[by_frequency] = np.arange(len(by_frequency))
        fs, root = filesystem_of(folder)
        part = TaskContext.get().partitionId()
        name, n_documents, n_tokens = f"part-{part:06d}-{uuid.uuid4().hex}", 0, 0
        with fs.open_output_stream(f"{root}/{name}") as file:
            rows, ids, waiting = [], [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                    rows.append((doc_id, len(text) // int(kind[2]))), ids.append(text)
                    waiting += rows[-1][1]
                    if waiting >= BLOCK_TOKENS:
                        _write_block(file, rows, np.frombuffer(b"".join(ids), kind), rank)
                        n_documents, n_tokens = n_documents + len(rows), n_tokens + waiting
                        rows, ids, waiting = [], [], 0
            if rows:
                _write_block(file, rows, np.frombuffer(b"".join(ids), kind), rank)
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": name, "documents": n_documents + len(rows), "tokens": n_tokens + waiting}])

    (tokens.repartitionByRange("doc_id", F.crc32("ids")).sortWithinPartitions("doc_id", F.crc32("ids"))
     .mapInArrow(write, "part bigint, name string, documents bigint, tokens bigint")
     .write.parquet(f"{folder}/manifest.parquet"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of all documents in ``folder``.

    ``start`` counts the tokens of all documents before this one.  ``ids`` holds
    the ids as 32-bit bytes, the end-of-document id included.
    """
    parts = spark.read.parquet(f"{folder}/manifest.parquet").where("documents > 0")
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("name", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem_of(folder)
        with fs.open_input_stream(f"{root}/ids_by_frequency") as file:
            by_frequency = np.frombuffer(file.read(), "<u4")
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                with fs.open_input_stream(f"{root}/{row['name']}") as file:
                    while header := file.read(HEADER.itemsize):
                        n_documents, n_tokens, n_bytes = (int(x) for x in np.frombuffer(header, HEADER)[0])
                        table = np.frombuffer(file.read(n_documents * DOCUMENT.itemsize), DOCUMENT)
                        control = np.frombuffer(file.read(-(-n_tokens // 4)), np.uint8)
                        data = np.frombuffer(file.read(n_bytes), np.uint8)
                        ids = by_frequency[decode_numbers(control, data, n_tokens)].tobytes()
                        borders = np.concatenate([[0], np.cumsum(table["tokens"].astype(np.int64))])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(table["doc_id"], mask=table["has_id"] == 0), pa.array(start + borders[:-1]),
                            pa.array(np.diff(borders)),
                            pa.array([ids[4 * a:4 * b] for a, b in zip(borders, borders[1:])], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += n_tokens

    return parts.repartitionByRange(max(1, parts.count()), "start").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all stored documents, read them back, and list place, size and checksum of each."""
    folder = scratch_dir(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
