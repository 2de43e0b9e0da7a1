"""Dump loads into the partitioned fact table: overwrite modes and no-ops."""

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from wikipulse.plans.pageview_load import load_dump_days
from wikipulse.sinks.facts import STATIC
from wikipulse.sources.facts import read_fact_table

# Made-up hourly dump contents.
DAY1 = {0: ["en A 1 0", "de B 2 0", ""], 10: ["en A 3 0", 'en "Quoted" 4 0']}
DAY2 = {10: ["fr C 5 0"], 11: ["fr C 6 0", "fr C 6 0"]}


def land(root, day, files, area="pageviews", shard="shard-0001"):
    folder = f"{root}/landing/{area}/{shard}/{day:%Y/%m/%d}"
    os.makedirs(folder, exist_ok=True)
    for hour, lines in files.items():
        with gzip.open(f"{folder}/pageviews-{day:%Y%m%d}-{hour:02d}0000.gz", "wt", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))


def rows_of(spark, table):
    return sorted(tuple(r) for r in read_fact_table(spark, table).collect())


def test_day_load_keeps_other_days(spark, workdir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(workdir, d1, DAY1)
    land(workdir, d2, DAY2, area="restore_20240229")
    roots, table = f"{workdir}/landing/*/*", f"{workdir}/facts"
    report = load_dump_days(spark, roots, table, d1, d1)
    assert report.written and report.rows == 4 and report.rows_per_date == {d1: 4}
    load_dump_days(spark, roots, table, d2, d2)
    assert rows_of(spark, table) == sorted([
        ("de", "B", 2, d1), ("en", "A", 1, d1), ("en", "A", 3, d1), ("en", "Quoted", 4, d1),
        ("fr", "C", 5, d2), ("fr", "C", 6, d2), ("fr", "C", 6, d2)])
    # Reloading a day replaces it: no duplicates.
    load_dump_days(spark, roots, table, d2, d2)
    assert len(rows_of(spark, table)) == 7


def test_static_mode_replaces_whole_table(spark, workdir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(workdir, d1, DAY1)
    land(workdir, d2, DAY2)
    roots, table = f"{workdir}/landing/*/*", f"{workdir}/facts"
    load_dump_days(spark, roots, table, d1, d1)
    load_dump_days(spark, roots, table, d2, d2, mode=STATIC)
    assert {r[3] for r in rows_of(spark, table)} == {d2}


def test_missing_or_empty_day_is_a_no_op(spark, workdir):
    d1 = dt.date(2024, 3, 1)
    land(workdir, d1, DAY1)
    land(workdir, dt.date(2024, 3, 3), {0: []})
    roots, table = f"{workdir}/landing/*/*", f"{workdir}/facts"
    load_dump_days(spark, roots, table, d1, d1)
    before = rows_of(spark, table)
    for mode in ("dynamic", STATIC):
        assert not load_dump_days(spark, roots, table, dt.date(2024, 3, 9), dt.date(2024, 3, 9), mode=mode).written
        assert not load_dump_days(spark, roots, table, dt.date(2024, 3, 3), dt.date(2024, 3, 3), mode=mode).written
    assert rows_of(spark, table) == before


def test_dev_hour_and_backfill(spark, workdir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(workdir, d1, DAY1)
    land(workdir, d2, DAY2)
    roots = f"{workdir}/landing/*/*"
    load_dump_days(spark, roots, f"{workdir}/dev", d1, d1, hour=10)
    assert rows_of(spark, f"{workdir}/dev") == sorted([("en", "A", 3, d1), ("en", "Quoted", 4, d1)])
    report = load_dump_days(spark, roots, f"{workdir}/all", d1, dt.date(2024, 3, 4))
    assert report.rows_per_date == {d1: 4, d2: 3, dt.date(2024, 3, 3): 0, dt.date(2024, 3, 4): 0}


def test_eight_digit_root_does_not_date_rows(spark, workdir):
    root = f"{workdir}/archive_19991231"
    d1 = dt.date(2024, 3, 1)
    land(root, d1, {5: ["en X 1 0"]})
    load_dump_days(spark, f"{root}/landing/*/*", f"{workdir}/facts", d1, d1)
    assert rows_of(spark, f"{workdir}/facts") == [("en", "X", 1, d1)]


def test_date_slice_prunes_partitions(spark, workdir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    land(workdir, d1, DAY1)
    land(workdir, d2, DAY2)
    table = f"{workdir}/facts"
    load_dump_days(spark, f"{workdir}/landing/*/*", table, d1, d2)
    sliced = read_fact_table(spark, table, d2)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(view_date" in plan and "2024-03-02" in plan
    assert sliced.count() == 3
    assert read_fact_table(spark, table, dt.date(2024, 5, 1)).count() == 0
    assert read_fact_table(spark, f"{workdir}/nothing-here").count() == 0
    assert [c for c in read_fact_table(spark, table).columns] == ["project", "page_title", "view_counts", "view_date"]
    assert read_fact_table(spark, table).where(F.col("view_date").isNull()).count() == 0


def test_single_day_helper_with_dev_flag(spark, workdir):
    from wikipulse.plans.pageview_load import load_dump_day
    d1 = dt.date(2024, 3, 1)
    land(workdir, d1, DAY1)
    report = load_dump_day(spark, f"{workdir}/landing/*/*", f"{workdir}/facts", d1, dev=True)
    assert report.rows == 2 and report.rows_per_date == {d1: 2}
    assert rows_of(spark, f"{workdir}/facts") == sorted([("en", "A", 3, d1), ("en", "Quoted", 4, d1)])
