"""File readers: capture files as a stream and the landing listing."""

import os
from wikipulse.sources.landing import list_landed_files

# Made-up capture bodies.
CAPTURE_1 = 'event: message\ndata: {"type":"edit","title":"A"}\n\nevent: error\ndata: down\n\n'
CAPTURE_2 = ': keepalive\n\ndata: {"type":"log"}\n\nevent: message\ndata: [1]\n\n'


def test_landing_listing_reads_no_contents(spark, workdir):
    folder = f"{workdir}/landing/pageviews/shard-0001/2024/03/01"
    os.makedirs(folder)
    for name, size in (("pageviews-20240301-000000.gz", 10), ("pageviews-20240301-010000.gz", 0)):
        with open(f"{folder}/{name}", "wb") as f:
            f.write(b"x" * size)
    with open(f"{folder}/notes.txt", "w") as f:
        f.write("not a dump")
    listing = list_landed_files(spark, f"{workdir}/landing")
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[-1][:80]
    rows = {(r.file_name, r.size_bytes) for r in listing.collect()}
    # Zero-byte files are skipped by Spark's file scans.
    assert rows == {("pageviews-20240301-000000.gz", 10)}
    assert list_landed_files(spark, f"{workdir}/nothing").count() == 0
