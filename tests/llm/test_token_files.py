"""Token files: exact round trips against the tokenizer library.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest

from wikipulse.llm import token_files
from wikipulse.session import scratch_dir

SCHEMA = "doc_id bigint, text string, ids string, start string"
TEXTS = [None, "", " \n\t", "Hello, World!", "HELLO world's end", "a <|endoftext|>b # 123", "é é ÀÉ\x1f\x00x",
         "ẛ̣ İ ΣΑΣ, ok", "word " * 90_000, "漢字かな 🙂", "same", "same"]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_numbers_of_every_size_come_back():
    draw = np.random.default_rng(5)
    for count in (0, 1, 3, 4, 5, 1000):
        numbers = draw.integers(0, 1 << 32, count, np.uint64) >> draw.integers(0, 32, count, np.uint64)
        control, data = token_files.encode_numbers(numbers)
        assert np.array_equal(token_files.decode_numbers(control, data, count), numbers)
    assert len(token_files.encode_numbers(np.arange(256))[1]) == 256


@pytest.mark.parametrize("block", [1, 50, token_files.BLOCK_TOKENS])
def test_files_hold_the_ids_of_the_library_in_order(spark, monkeypatch, block):
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    draw = random.Random(block)
    texts = TEXTS + ["".join(draw.choice("ab É'st\n,.9 ") for _ in range(draw.randint(0, 80))) for _ in range(200)]
    rows = [(i * 7 % 1009 - 300, t, "i", "s") for i, t in enumerate(texts)]
    rows += [(None, "no id", "i", "s"), (5000, "twice", "i", "s"), (5000, "twice", "i", "s")]
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, tokenizer_file())
    got = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_an_empty_table_gives_empty_files(spark):
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder, tokenizer_file())
    assert token_files.read_token_files(spark, folder).collect() == []


def test_stored_documents(spark, odd):
    rows = token_files.stored_tokens(spark, odd, tokenizer_file()).collect()
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert len(rows) == len(texts)
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
    assert all(r.ids_crc32 == zlib.crc32(b"\x02\0\0\0") for r in rows if r.n_tokens == 1)
