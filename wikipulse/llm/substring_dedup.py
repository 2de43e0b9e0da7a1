"""Removal of repeated substrings with merged Burrows-Wheeler transforms.

Where equal byte windows meet (see ``repeats``), the text is split into two
shards.  Each gets its own Burrows-Wheeler transform, and the transforms are
merged by refining their interleave: one round sorts the suffixes of both by
one more byte, using only the transforms.  Suffixes that are still together
after as many rounds as a window has bytes share that window, so the rounds
also yield the common prefixes.  The suffixes are never sorted as a whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wikipulse.llm.buffers import mix
from wikipulse.llm.repeats import Units, covered_units, repeated_windows
from wikipulse.sources.tables import read_table

GRAM = 16
NOWHERE = np.iinfo(np.int64).max
END = 255  # no UTF-8 text has this byte
GONE = np.uint16(0xFFFF)  # sorts last: the string begins here


def byte_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Single bytes, with hashes of 16-byte grams built by doubling."""
    h, span = np.append(data.astype(np.uint64) + np.uint64(1), np.zeros(GRAM, np.uint64)), 1
    for factor in mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1):
        h[:-span] = mix_once(h[:-span] * factor + h[span:])
        span *= 2
    at = np.arange(len(data))
    return Units(offsets, at, at + 1, h[:len(data)])


def mix_once(x: np.ndarray) -> np.ndarray:
    x *= np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of strings that each end with ``END``; ``left`` bytes follow within the string.

    Equal suffixes are in the order of their strings.  Sorts by eight bytes,
    then doubles the length, for suffixes that are still tied.
    """
    n, span = len(text), 8
    padded, key = np.append(text, np.zeros(span, np.uint8)), np.zeros(n, np.uint64)
    for k in range(span):
        key = key << np.uint64(8) | np.where(left >= k, padded[k:k + n], 0).astype(np.uint64)
    order = np.argsort(key)
    slots, members, key = np.arange(n), order, key[order]
    rank = np.empty(n, np.int64)
    longest = int(left.max(initial=0)) + 1
    while True:
        # A rank is the first slot of those that share it, so settled suffixes keep theirs.
        fresh = np.diff(key, prepend=~key[:1]) != 0
        rank[members] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots, members = slots[tied], members[tied]
        if span >= longest or not len(slots):
            order[slots] = np.sort(rank[members] << 32 | members) & 0xFFFFFFFF
            return order
        after = np.zeros(len(members), np.int64)
        inside = left[members] >= span
        after[inside] = rank[members[inside] + span] + 1
        key = rank[members] << 32 | after
        by_key = np.argsort(key)
        members, key = members[by_key], key[by_key]
        order[slots] = members
        span *= 2


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """``(suffix, group)``: the suffixes that share their first ``depth`` bytes with another.

    They come in merged order.  ``suffix`` counts through the suffixes of the
    first transform, then of the next; those in one ``group`` share the bytes.
    A suffix that is alone stays alone when bytes are put before it, so each
    round only carries on with intervals that still repeat.
    """
    before, extended, at = np.concatenate(transforms), [], 0
    for transform in transforms:
        # The suffix that begins one byte earlier, by its place in its own shard.
        longer = np.empty(len(transform), np.int32)
        longer[np.argsort(transform, kind="stable")] = np.arange(at, at + len(transform), dtype=np.int32)
        extended.append(longer)
        at += len(transform)
    extended, before = np.concatenate(extended), before.astype(np.uint16)
    # Two rounds at once: the pair of bytes before a suffix sorts it by both.
    pairs = np.where((before == END) | (before[extended] == END), GONE, before[extended] << 8 | before)
    single = np.where(before == END, GONE, before)
    suffix, group = np.arange(at, dtype=np.int32), np.zeros(at, np.int32)
    for bytes_before, longer in [(single, extended)] * (depth % 2) + [(pairs, extended[extended])] * (depth // 2):
        key = bytes_before[suffix]
        order = np.argsort(key, kind="stable")[:np.count_nonzero(key != GONE)]
        key, old = key[order], group[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        suffix, group = longer[suffix[order[shared]]], np.cumsum(fresh, dtype=np.int32)[shared]
    return suffix, group


def window_origins(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte the smallest document in which the window that starts there occurs."""
    lengths = np.diff(offsets)
    text = np.insert(data, offsets[1:], END)
    left = np.repeat(offsets[1:] + np.arange(len(lengths)), lengths + 1) - np.arange(len(text))
    owner = np.repeat(doc_ids, lengths + 1)
    half = int(offsets[len(lengths) // 2]) + len(lengths) // 2
    transforms, places = [], []
    for a, b in ((0, half), (half, len(text))):
        if b > a:
            order = suffix_order(text[a:b], left[a:b])
            transforms.append(text[a:b][order - 1])  # the byte before each suffix; END before a string's first
            places.append(order + a)
    origin = np.where(left >= window, owner, NOWHERE)
    suffix, group = merge_transforms(transforms, window)
    if len(suffix):
        place = np.concatenate(places)[suffix]
        begins = np.flatnonzero(np.diff(group, prepend=-1))
        smallest = np.minimum.reduceat(owner[place], begins)
        origin[place] = np.repeat(smallest, np.diff(np.append(begins, len(place))))
    return offsets, origin[text != END]


def remove_repeated_substrings(documents: DataFrame, window: int = 50, with_text: bool = True) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256[, kept])`` for every row.

    A byte is removed when it lies in a ``window``-byte string that also starts
    in a document with a smaller ``doc_id``, judged on the input.  ``n_spans``
    counts the runs of removed bytes and ``kept`` holds the remaining bytes,
    which may split a character.  Null texts are empty.
    """
    def finish(text: bytes, starts: np.ndarray, counts: np.ndarray) -> dict:
        kept, removed, spans = text, 0, 0
        if len(starts):
            gone = covered_units(starts, counts, window, len(text))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            removed, spans = int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        row = {"n_bytes": len(text), "n_removed": removed, "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest()}
        return row | {"kept": kept} if with_text else row

    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * with_text
    return repeated_windows(documents, byte_units, window, GRAM,
                            lambda data, offsets, ids: window_origins(data, offsets, ids, window), finish, schema)


def deduplicated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every stored document once repeated 50-byte strings are gone."""
    return remove_repeated_substrings(read_table(spark, tables_dir, "documents"), with_text=False)
