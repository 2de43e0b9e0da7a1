"""Packing of tokenised documents into training sequences by best-two-fit.

Documents longer than a sequence are cut into pieces, of which only the first
may be shorter than a sequence.  A sequence is filled greedily with the longest
pieces that fit.  If a gap is left, its smallest piece makes room for the two
waiting pieces that fill the widened gap best, when that is tighter.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.sources.tables import read_table

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
#: Pieces packed together by one task, about; large enough that few gaps stay.
GROUP_PIECES = 60_000
#: UTF-8 bytes that a token stands for, about.
BYTES_PER_TOKEN = 4
MAX_CACHED_WORDS = 400_000
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between visible characters always begins a new word of the
# tokenizer, so texts can be cut there without changing their ids.
WORD_BORDER = re.compile(r"(?<=\S)(?= \S)")
WIDE_SPACE = re.compile(r"\s\s|^ | $")


class WordEncoder:
    """Byte-level BPE ids as little-endian 32-bit bytes, with a bounded cache of words.

    The tokenizer's JSON file beside ``ranks_file`` names its added tokens, which
    have one id wherever they stand in a text.
    """

    def __init__(self, ranks_file: str) -> None:
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
            self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.load(file)["added_tokens"]}
        longest_first = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.border = re.compile(f"({'|'.join(longest_first)})") if self.added else None

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= MAX_CACHED_WORDS:
            self.known.clear()
        ids = self.known[word] = np.array(self.encoding.encode_ordinary(word), "<u4").tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        if self.border and self.border.search(text):
            return b"".join([self.added.get(part) or self._plain(part) for part in self.border.split(text)])
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if WIDE_SPACE.search(text):
            pieces = WORD_BORDER.split(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + word for word in rest]]
        known = self.known
        return b"".join([known.get(p) or self._learn(p) for p in pieces])


@lru_cache(maxsize=1)
def word_encoder(ranks_file: str) -> WordEncoder:
    return WordEncoder(ranks_file)


def cut_documents(documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's tokens in pieces.

    The end-of-document id follows every document, so a null or empty text is
    one piece of length 1.  Repeated rows are separate documents.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(ranks_file)
        for batch in batches:
            row, piece, start, size, crc = [], [], [], [], []
            for k, text in enumerate(batch.column("text")):
                ids = memoryview(encode(text.as_py() or "") + end)
                n = len(ids) // 4
                begins = [0, *range(n % length or length, n, length)]
                for p, (a, b) in enumerate(zip(begins, [*begins[1:], n])):
                    row.append(k), piece.append(p), start.append(a), size.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a:4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(x, pa.int64()) for x in (start, size, crc)]], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_two_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(sequence, offset)`` for each length; all lengths are from 1 to ``capacity``."""
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for k, n in enumerate(lengths):
        waiting[n].append(k)
    there = sum(1 << n for n in range(1, capacity + 1) if waiting[n])  # bit n: a piece of length n waits

    def longest(room: int) -> int:
        """The greatest waiting length that fits, or 0."""
        return max(0, (there & ((2 << room) - 1)).bit_length() - 1)

    def take(n: int) -> int:
        nonlocal there
        k = waiting[n].pop()
        if not waiting[n]:
            there &= ~(1 << n)
        return k

    sequence, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while there:
        own, gap = [], capacity
        while gap and (n := longest(gap)):
            own.append((n, take(n)))
            gap -= n
        if gap and there and len(own) > 1:
            small, k = own[-1]  # greedy filling adds pieces in falling length
            room, best, pair = gap + small, small, None
            a = longest(room - 1)
            while a and 2 * a > best and best < room:
                b = longest(min(a, room - a))
                if b == a and len(waiting[a]) < 2:
                    b = longest(a - 1)
                if b and a + b > best:
                    best, pair = a + b, (a, b)
                a = longest(a - 1)
            if pair:
                own[-1:] = [(n, take(n)) for n in pair]
                waiting[small].append(k)
                there |= 1 << small
        at = 0
        for n, k in own:
            sequence[k], offset[k] = number, at
            at += n
        number += 1
    return sequence, offset


def pack_documents(documents: DataFrame, ranks_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Pieces are dealt to groups by a hash and packed within their group.  The
    number of groups follows the number of documents and their lengths, so a
    group's size follows neither.
    """
    expected = 1 + F.coalesce(F.octet_length("text"), F.lit(0)) / (BYTES_PER_TOKEN * length)
    groups = max(1, round((documents.agg(F.sum(expected)).first()[0] or 0) / GROUP_PIECES))
    pieces = cut_documents(documents, ranks_file, length)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].tolist(), length)
        return rows.drop(columns="part").assign(sequence_id=sequence * groups + int(key[0]), offset=offset)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(
        pack, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")


def default_ranks_file() -> str:
    """The token ranks in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """All stored documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), ranks_file or default_ranks_file())
