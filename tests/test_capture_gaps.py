"""Capture gaps against a brute-force walk over each folder's captures."""

import datetime as dt
import random

from wikipulse.operators.feed import capture_gaps


def test_gaps_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for folder in ("/cap/p00", "/cap/p01"):
        t = dt.datetime(2024, 3, 1, 22, 0)
        for i in range(60):
            t += dt.timedelta(minutes=rng.choice([1, 5, 30, 240]))
            rows.append((f"{folder}/capture-{i:06d}.sse", t))
    rows.append(("/cap/p00/capture-tie.sse", rows[3][1]))
    df = spark.createDataFrame(rows, "capture_file string, received_at timestamp")
    got = {r.capture_file: (r.prev_received_at, r.gap_seconds) for r in capture_gaps(df).collect()}
    for folder in ("/cap/p00", "/cap/p01"):
        mine = sorted((ts, name) for name, ts in rows if name.startswith(folder + "/"))
        prev = None
        for ts, name in mine:
            expected = (prev, None if prev is None else (ts - prev).total_seconds())
            assert got[name] == expected, name
            prev = ts
