"""Randomised checks: generated lines and capture bodies against the plain rules."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.brute_force import decode_frames, parse_line
from wikipulse.functions import dumps as fd
from wikipulse.operators import feed

# Made-up alphabets mixing the characters the rules care about.
LINE_ALPHABET = ['a', 'B', '"', '"', ' ', ' ', '1', '9', '0', '-', '+', '_', 'é', '語', '\t']
SSE_LINES = ['event: message', 'event: error', 'event:', 'event', 'id: 7', 'id:', 'data: {"a":1}', 'data:',
             'data', 'data:  x', ': comment', ':', 'retry: 5', '', 'data: [1]', 'eventx: y']


def random_lines(n, seed):
    rng = random.Random(seed)
    return [''.join(rng.choice(LINE_ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(n)]


def test_random_lines_follow_rules(spark):
    lines = random_lines(4000, 7)
    df = spark.createDataFrame([(f"p{i}", line) for i, line in enumerate(lines)], "path string, line string")
    got = {r.path: (r.p.project, r.p.page_title, r.p.view_counts, r.p.response_size, r.x) for r in
           df.select("path", fd.parse_dump_line(F.col("line")).alias("p"),
                     fd.has_extra_tokens(F.col("line")).alias("x")).collect()}
    for i, line in enumerate(lines):
        assert got[f"p{i}"] == parse_line(line), repr(line)


def test_random_capture_bodies_follow_rules(spark):
    rng = random.Random(3)
    bodies = []
    for _ in range(400):
        frames = ['\n'.join(rng.choice(SSE_LINES) for _ in range(rng.randint(0, 4))) for _ in range(rng.randint(0, 5))]
        body = '\n\n'.join(frames) + rng.choice(['', '\n', '\n\n', '\n\n\n'])
        bodies.append(body)
    captures = spark.createDataFrame([(f"c{i}", None, b) for i, b in enumerate(bodies)],
                                     "capture_file string, received_at timestamp, body string")
    got = {}
    for r in feed.decode_frames(captures).collect():
        got.setdefault(r.capture_file, []).append((r.frame_no, r.event, r.event_id, r.data))
    for i, body in enumerate(bodies):
        assert sorted(got.get(f"c{i}", [])) == decode_frames(body), repr(body)
