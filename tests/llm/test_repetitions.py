"""Periodic runs against a search that tries every period.  All texts are made up for the tests."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from wikipulse.llm.repetitions import collapse_repetitions, repetition_report
from wikipulse.llm.transforms import MODULUS, transform

SCHEMA = "doc_id bigint, text string, runs string, n_words string"


def all_runs(words):
    """Every run as (start, length, period), found by trying all periods at all places."""
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            j = i
            while j + period < n and words[j] == words[j + period]:
                j += 1
            length = j + period - i
            if j > i and length >= max(6, 4 * period) and not any(
                    words[i:i + length - q] == words[i + q:i + length] for q in range(1, period)):
                found.append((i, length, period))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_text(seed):
    draw, words = random.Random(seed), []
    while len(words) < draw.randint(0, 350):
        unit = [draw.choice("abcd") for _ in range(draw.randint(1, 40))]
        words += (unit * draw.randint(1, 7))[draw.randint(0, 3):]
    return draw.choice([" ", "  ", " \n"]).join(words)


def test_transform_and_its_inverse():
    for n in (4, 64, 256, 8192):
        x = np.random.default_rng(n).integers(0, MODULUS, (2, n))
        assert np.array_equal(transform(transform(x), -1), x * n % MODULUS)


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = [None, "", " \n", "one", "a " * 5, "a " * 6, "Ab ab " * 4, "x y " * 3 + "x", "é ü\n" * 3000, "w " * 40_000,
             *map(repetitive_text, range(250))]
    texts += texts[-3:]
    rows = spark.createDataFrame([(i, t, "r", "n") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in collapse_repetitions(rows).collect()}
    report = {r.doc_id: r for r in repetition_report(rows).collect()}
    assert len(got) == len(report) == len(texts)
    n_runs = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, len(words), len(set(words)))] if len(words) > 5000 else all_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in got[i].runs] == runs, i
        assert (got[i].text, got[i].n_words) == (kept, len(words)), i
        n_runs += len(runs)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        lines = "".join("%d,%d,%d\n" % r for r in runs)
        assert tuple(report[i]) == (
            i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert n_runs > 300


def test_an_empty_table_has_no_rows(spark):
    assert repetition_report(spark.createDataFrame([], SCHEMA)).where(F.lit(True)).collect() == []
