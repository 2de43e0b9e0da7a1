"""Removal of repeated phrases with Aho-Corasick automata.

Where equal word windows meet (see ``repeats``), the recurring ones are compiled
into an automaton over word numbers.  All text of the task then streams through
it once, which locates every occurrence of every phrase.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wikipulse.llm.buffers import hash_words, mix
from wikipulse.llm.repeats import Units, covered_units, repeated_windows
from wikipulse.sources.tables import read_table

GRAM = 5
NOWHERE = np.iinfo(np.int64).max


def word_grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on; the last ones run past the end."""
    padded, out = np.append(words, np.zeros(size, np.uint64)), np.zeros(len(words), np.uint64)
    for k, factor in enumerate(mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)):
        out += padded[k:k + len(words)] * factor
    return mix(out)


def word_units(data: np.ndarray, offsets: np.ndarray) -> Units:
    words, starts, ends, first = hash_words(data, offsets)
    return Units(first, starts, ends, word_grams(words, GRAM))


def phrase_origins(data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every word the smallest document in which the phrase that starts there occurs."""
    words, _, _, first = hash_words(data, offsets)
    lengths = np.diff(first)
    owner = np.repeat(doc_ids, lengths)
    left = np.repeat(first[1:], lengths) - np.arange(len(words))
    at = np.flatnonzero(left >= window)
    origin = np.full(len(words), NOWHERE)
    if not len(at):
        return first, origin
    origin[at] = owner[at]
    # Candidates: phrases that stand in two places.  One pattern each, with its smallest document.
    phrases = word_grams(words, window)[at]
    order = np.lexsort((owner[at], phrases))
    begins = np.flatnonzero(np.diff(phrases[order], prepend=phrases[order[0]] + np.uint64(1)))
    several = np.diff(np.append(begins, len(order))) > 1
    patterns = at[order[begins[several]]]
    numbers = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for start in patterns.tolist():
        automaton.add_word(tuple(numbers[start:start + window]), int(owner[start]))
    if not len(patterns):
        return first, origin
    automaton.make_automaton()
    # A zero between stretches keeps phrases from crossing them.
    stream = np.insert(np.array(numbers), first[1:-1], 0)
    located = np.fromiter((x for hit in automaton.iter(tuple(stream.tolist())) for x in hit), np.int64).reshape(-1, 2)
    start = located[:, 0] - window + 1
    start -= np.searchsorted(first[1:-1] + np.arange(len(first) - 2), start, "right")
    origin[start] = located[:, 1]
    return first, origin


def remove_repeated_phrases(documents: DataFrame, window: int = 13, with_text: bool = True) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_sha256[, kept])`` for every row.

    A word is removed when it lies in ``window`` consecutive words that also
    start in a document with a smaller ``doc_id``, judged on the input.
    ``kept`` is what remains, joined by single spaces.  Null texts have no words.
    """
    def finish(text: bytes, starts: np.ndarray, counts: np.ndarray) -> dict:
        words = text.split()
        if len(starts):
            gone = covered_units(starts, counts, window, len(words))
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g])
            removed = int(gone.sum())
        else:
            kept, removed = b" ".join(words), 0
        row = {"n_words": len(words), "n_removed": removed, "kept_sha256": hashlib.sha256(kept).hexdigest()}
        return row | {"kept": kept.decode()} if with_text else row

    schema = "n_words bigint, n_removed bigint, kept_sha256 string" + ", kept string" * with_text
    return repeated_windows(documents, word_units, window, GRAM,
                            lambda data, offsets, ids: phrase_origins(data, offsets, ids, window), finish, schema)


def deduplicated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every stored document once repeated 13-word phrases are gone."""
    return remove_repeated_phrases(read_table(spark, tables_dir, "documents"), with_text=False)
