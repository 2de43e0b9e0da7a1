"""The nightly catch-up on files that the test writes; a repeat changes nothing."""

import gzip
import os
from collections import Counter
from datetime import date, datetime

from wikipulse.plans.catch_up import catch_up, day_spans, wanted_files
from wikipulse.sinks.facts import STATIC, write_fact_rows

ROOT = "/landing/pageviews/shard-0001"


def name(day, hour):
    return f"pageviews-202403{day:02d}-{hour:02d}0000.gz"


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt") as out:
        out.write(text)


def test_spans_join_neighbouring_days():
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 5)]
    assert day_spans(days) == [(days[0], days[2]), (days[3], days[3])]


def test_missing_and_empty_files_are_fetched_and_their_days_loaded(spark, workdir):
    zone, origin, table = f"{workdir}/zone", f"{workdir}/origin", f"{workdir}/facts.parquet"
    listed, lines = [], []
    for day in (2, 3, 4):
        for hour in range(24):
            path = f"{ROOT}/2024/03/{day:02d}/{name(day, hour)}"
            if (day, hour) in {(2, 5), (4, 7)}:  # never landed; only the first is on offer
                continue
            empty = (day, hour) == (2, 6)
            put(zone + path, "" if empty else f"en Page_{hour} {hour} 0\n")
            listed.append((path, path.rsplit("/", 1)[1], 0 if empty else 40, datetime(2024, 3, day + 1)))
            lines += [] if empty else [(path, "x")]
    for hour in (5, 6):
        put(f"{origin}/shard-0001/2024/2024-03/{name(2, hour)}", 'en New 1000 0\n"" Other x1 0\n')
    # The stored rows of the 3rd and 4th differ from the files, but nothing arrives for those days.
    stored = [("old", "A", 1, date(2024, 3, day)) for day in (1, 2, 3, 4)] + [("old", None, None, date(2024, 3, 3))]
    write_fact_rows(spark.createDataFrame(stored, "project string, page_title string, view_counts bigint, view_date date"),
                    table, STATIC)
    landed = spark.createDataFrame(listed, "path string, file_name string, size_bytes bigint, landed_at timestamp")
    wanted = wanted_files(landed, spark.createDataFrame(lines, "path string, line string"), date(2024, 3, 2), date(2024, 3, 4),
                          f"file://{origin}")
    tables = []
    for _ in range(2):
        report = catch_up(spark, wanted, zone, f"{zone}/landing/*/*", table, date(2024, 3, 2), date(2024, 3, 4))
        assert sorted(tuple(r) for r in report.collect()) == [
            (date(2024, 3, 2), 2, 0, 26, sum(range(24)) - 11 + 2000, 2, 0),
            (date(2024, 3, 3), 0, 0, 2, 1, 0, 1), (date(2024, 3, 4), 0, 1, 1, 1, 0, 0)]
        tables.append(Counter(tuple(r) for r in spark.read.parquet(table).collect()))
    assert tables[0] == tables[1] and ("old", "A", 1, date(2024, 3, 1)) in tables[0]
    with gzip.open(f"{zone}{ROOT}/2024/03/02/{name(2, 6)}", "rt") as replaced:
        assert replaced.readline() == "en New 1000 0\n"
