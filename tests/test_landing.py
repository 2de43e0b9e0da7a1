"""Landing bookkeeping and the parallel, atomic fetch."""

import datetime as dt
import os

from wikipulse.operators.landing import expected_files, pending_dump_files
from wikipulse.plans.fetch import fetch_files


def test_pending_files_skip_landed_any_size(spark):
    landed = spark.createDataFrame([
        ("/landing/pageviews/shard-0001/2024/03/01/pageviews-20240301-000000.gz", 0),
        ("/landing/restore_20240229/shard-0001/2024/03/01/pageviews-20240301-010000.gz", 10),
        ("/landing/pageviews/shard-0002/2024/03/01/pageviews-20240301-000000.gz", 5),
        ("/landing/pageviews/shard-0002/2024/03/01/pageviews-20240301-000000.gz", 7),
    ], "path string, size_bytes long")
    pending = pending_dump_files(landed, dt.date(2024, 3, 1), dt.date(2024, 3, 1), "https://origin/pv")
    rows = {(r.shard, r.hour) for r in pending.collect()}
    assert len(rows) == 2 * 24 - 3
    assert ("shard-0001", 0) not in rows and ("shard-0001", 1) not in rows and ("shard-0002", 0) not in rows
    one = pending.where("shard = 'shard-0001' AND hour = 2").first()
    assert one.url == "https://origin/pv/2024/2024-03/pageviews-20240301-020000.gz"
    assert one.path == "/landing/pageviews/shard-0001/2024/03/01/pageviews-20240301-020000.gz"


def test_fetch_lands_atomically_and_reports_failures(spark, workdir):
    origin = f"{workdir}/origin"
    os.makedirs(origin)
    for h in (0, 1):
        with open(f"{origin}/f{h}.gz", "wb") as f:
            f.write(b"x" * (1000 + h))
    target = f"{workdir}/landing"
    os.makedirs(target)
    with open(f"{target}/f1.gz", "wb") as f:
        f.write(b"old")
    manifest = spark.createDataFrame([(f"file://{origin}/f{h}.gz", f"{target}/f{h}.gz") for h in (0, 1, 2)],
                                     "url string, path string")
    got = {os.path.basename(r.path): (r.status, r.bytes) for r in fetch_files(manifest, parallelism=2).collect()}
    assert got == {"f0.gz": ("landed", 1000), "f1.gz": ("landed", 3), "f2.gz": ("failed", None)}
    assert sorted(os.listdir(target)) == ["f0.gz", "f1.gz"]


def test_manifest_rows(spark):
    roots = spark.createDataFrame([("/r",)], "root string")
    rows = expected_files(roots, dt.date(2024, 2, 28), dt.date(2024, 3, 1), "b").collect()
    assert len(rows) == 72
    assert {r.path for r in rows if r.hour == 23 and r.view_date == dt.date(2024, 2, 29)} == \
        {"/r/2024/02/29/pageviews-20240229-230000.gz"}


def test_fetch_days_fetches_only_the_gaps(spark, workdir):
    from collections import Counter

    from wikipulse.plans.fetch import fetch_days
    day = dt.date(2024, 3, 2)
    origin = f"{workdir}/origin/2024/2024-03"
    os.makedirs(origin)
    for h in (0, 1):
        with open(f"{origin}/pageviews-20240302-{h:02d}0000.gz", "wb") as f:
            f.write(b"z" * (50 + h))
    root = f"{workdir}/landing/pageviews/shard-0001"
    os.makedirs(f"{root}/2024/03/02")
    with open(f"{root}/2024/03/02/pageviews-20240302-010000.gz", "wb") as f:
        f.write(b"already here")
    results = fetch_days(spark, root, day, base_url=f"file://{workdir}/origin").collect()
    assert Counter(r.status for r in results) == {"landed": 1, "failed": 22}
    assert os.path.getsize(f"{root}/2024/03/02/pageviews-20240302-000000.gz") == 50
    assert open(f"{root}/2024/03/02/pageviews-20240302-010000.gz", "rb").read() == b"already here"
    assert not [n for n in os.listdir(f"{root}/2024/03/02") if ".part-" in n]
    # A rerun finds nothing new to fetch but the failures.
    again = fetch_days(spark, root, day, base_url=f"file://{workdir}/origin").collect()
    assert Counter(r.status for r in again) == {"failed": 22}
