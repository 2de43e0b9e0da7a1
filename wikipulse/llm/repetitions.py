"""Periodic runs in texts: stretches of words that repeat at once, four times or more.

Words are compared by 64-bit hashes.  For each length ``2, 4, 8, ...`` the words
are cut into overlapping blocks of that length.  The sums of squared differences
between a block and every place up to its own length further on come from an
exact convolution.  The nearest place with sum zero is the period of the stretch
around the block, which is then extended to its full length.

A run of at least four periods always holds a block of at least one period whose
next copy lies inside the run.  Inside a run such a block recurs only at
multiples of the period, so the nearest copy is enough and no run is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.llm.buffers import hash_words, text_blocks
from wikipulse.llm.transforms import MODULUS, reduce, root_powers, transform

MIN_LENGTH = 6
MIN_PERIODS = 4
BLOCK_BYTES = 1 << 19
#: Values transformed at once, so that they stay in a core's cache.
CACHED_VALUES = 1 << 15
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def zero_differences(windows: np.ndarray) -> np.ndarray:
    """Where the first half of each row recurs in it: one flag for each distance from 1 to half the row."""
    size, points = windows.shape[1] // 2, windows.shape[1]
    blocks = windows.copy()
    blocks[:, size:] = 0
    row_sum = points * math.isqrt(MODULUS // size)
    mirrored = np.roll(transform(blocks, row_sum=row_sum)[:, ::-1], 1, axis=1)
    products = transform(reduce(mirrored * transform(windows, row_sum=row_sum)), -1)[:, 1:size + 1]
    squares = np.cumsum(windows * windows, axis=1)
    wanted = squares[:, size - 1:size] + squares[:, size:] - squares[:, :size]
    return reduce(wanted * points - 2 * products) == 0


def nearest_copies(words: np.ndarray, gaps: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(begin, distance)`` of blocks of ``size`` words that recur up to ``size`` words on.

    Blocks begin at every multiple of ``size / 2``.  ``gaps`` holds the distance from
    each word to its next copy.  Only a block whose words all have one within
    ``size`` can recur there, so the others need no convolution.
    """
    far = np.concatenate([[0], np.cumsum(gaps > size)])
    begin = np.arange(0, max(0, len(words) - size), size // 2)
    begin = begin[far[begin + size] == far[begin]]
    # Codes so small that a sum of squared differences stays below the modulus.
    codes = np.zeros(len(words) + size, np.int64)
    codes[:len(words)] = (words >> np.uint64(20)) % np.uint64(math.isqrt((MODULUS - 1) // size) + 1)
    windows = np.lib.stride_tricks.sliding_window_view(codes, 2 * size) if len(begin) else codes
    group = max(1, CACHED_VALUES // (2 * size))
    parts = [zero_differences(windows[begin[k:k + group]]) for k in range(0, len(begin), group)]
    alike = np.concatenate([np.zeros((0, size), bool), *parts])
    # Different words can share a code, so each nearest copy is confirmed, else the next one is taken.
    found = np.zeros(len(begin), np.int64)
    left = np.flatnonzero(alike.any(axis=1))
    while len(left):
        distance = alike[left].argmax(axis=1) + 1
        fits = begin[left] + distance + size <= len(words)
        left, distance = left[fits], distance[fits]
        inside = begin[left][:, None] + np.arange(size)
        same = (words[inside] == words[inside + distance[:, None]]).all(axis=1)
        found[left[same]] = distance[same]
        left, distance = left[~same], distance[~same]
        alike[left, distance - 1] = False
        left = left[alike[left].any(axis=1)]
    hit = np.flatnonzero(found)
    return begin[hit], found[hit]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``(text, start, length, period)`` rows of all runs, in order.

    ``first[k]`` is the place in ``words`` where text ``k`` begins, with one more
    entry for the end.  ``start`` counts from the text's own first word.
    """
    counts, found, size = np.diff(first), [], 2
    order = np.argsort(words, kind="stable")
    gaps = np.full(len(words), len(words))
    equal = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    gaps[order[equal]] = order[equal + 1] - order[equal]
    while len(texts := np.flatnonzero(counts >= max(MIN_LENGTH, MIN_PERIODS * (size // 2 + (size > 2))))):
        half = size // 2
        borders = np.concatenate([[0], np.cumsum(counts[texts])])
        place = np.repeat(first[texts] - borders[:-1], counts[texts]) + np.arange(borders[-1])
        own = words[place]
        begin, period = nearest_copies(own, gaps[place], size)
        text = np.searchsorted(borders, begin, "right") - 1
        good = (begin + size + period <= borders[text + 1]) & ((period > half) | (size == 2))
        begin, period, text = begin[good], period[good], text[good]
        order = np.lexsort((begin, period))
        begin, period, text = begin[order], period[order], text[order]
        # Neighbouring blocks with one period lie in one run, which ends less than half a block further on.
        fresh = np.ones(len(begin), bool)
        fresh[1:] = (np.diff(begin) != half) | (np.diff(period) != 0) | (np.diff(text) != 0)
        heads = np.flatnonzero(fresh)
        tails = np.append(heads[1:], len(begin))[:len(heads)] - 1
        period, text = period[heads], text[heads]
        start, end = begin[heads], begin[tails] + size + period
        step = np.arange(half)
        before = start[:, None] - 1 - step
        same = (before >= borders[text][:, None]) & (own[before] == own[before + period[:, None]])
        start = start - np.logical_and.accumulate(same, axis=1).sum(axis=1)
        after = end[:, None] + step
        same = after < borders[text + 1][:, None]
        after = np.minimum(after, len(own) - 1)
        same &= own[after] == own[after - period[:, None]]
        end = end + np.logical_and.accumulate(same, axis=1).sum(axis=1)
        long = end - start >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
        found.append(np.stack([texts[text], start - borders[text], end - start, period], axis=1)[long])
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _join_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of ``counts[k]`` words each, joined by single spaces."""
    sizes = ends - starts + 1  # with the space behind each word
    stops = np.cumsum(sizes)
    source = np.repeat(starts - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    joined = np.append(data, np.uint8(32))[np.minimum(source, len(data))]
    joined[stops - 1] = 32
    last = np.cumsum(counts)[counts > 0] - 1
    joined = np.delete(joined, stops[last] - 1)
    lengths = np.zeros(len(counts), np.int64)
    lengths[counts > 0] = np.diff(stops[last], prepend=0) - 1
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(offsets), pa.py_buffer(joined.tobytes())).cast(pa.string())


def collapse_repetitions(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, text)``: the runs of each document, and its text with one period of each.

    A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
    equal) over at least 6 words and 4 periods that no neighbouring word extends.
    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` by start
    and period.  ``text`` holds, joined by single spaces, the words that no run
    contains after its first period.

    A null or empty text has no words, no runs and an empty ``text``.  Repeated
    rows are separate documents, and further columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                words, starts, ends, first = hash_words(data, offsets)
                runs = find_runs(words, first)
                begin = first[runs[:, 0]] + runs[:, 1]
                cover = np.bincount(begin + runs[:, 3], minlength=len(words) + 1)
                cover -= np.bincount(begin + runs[:, 2], minlength=len(words) + 1)
                kept = np.cumsum(cover)[:len(words)] == 0
                count = np.concatenate([[0], np.cumsum(kept)])[first]
                borders = np.searchsorted(runs[:, 0], np.arange(len(first)))
                columns = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, len(first) - 1), pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(borders, pa.int32()), columns),
                    _join_words(data, starts[kept], ends[kept], np.diff(count))], ["doc_id", "n_words", "runs", "text"])

    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {kind}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def repetition_report(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, and of those the one with the smaller
    period.  Its columns are null where a document has no run.
    ``exponent_milli`` is its length in thousandths of a period.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return (collapse_repetitions(documents)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", F.col("best.start").alias("start"), (-F.col("best.size")).alias("length"),
                    F.col("best.period").alias("period"), F.expr("-1000 * best.size div best.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
