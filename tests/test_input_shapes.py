"""Inputs and restarts of other shapes: tables stored as folders, misfiled dumps,
cut transfers, logs with other names, and streams that lost their checkpoint."""

import datetime as dt
import gzip
import io
import json
import os

import pytest

from tests.helpers import norm_rows
from wikipulse.plans import fetch, streams
from wikipulse.plans.pageview_load import load_dump_days
from wikipulse.streaming import aggregates as agg


@pytest.fixture(scope="module")
def as_folders(spark, tmp_path_factory):
    """The event and capture tables of the smallest set, each as a folder of several part files."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = str(tmp_path_factory.mktemp("folders"))
    for name in ("change_events", "feed_captures"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("query", [
    streams.edit_capture, streams.edit_capture_drain, streams.processed_edit_count, streams.edit_capture_to_table,
    streams.edit_trend_report, streams.feed_relay, streams.feed_edit_capture])
def test_streams_read_a_table_stored_as_file_or_folder(spark, as_folders, query):
    one, many = (norm_rows(query(spark, tables).collect()) for tables in as_folders)
    assert one and one == many


def test_a_large_input_takes_several_batches(spark, as_folders, workdir):
    records = streams.topic_stream(spark, as_folders[1], files_per_batch=1)
    stats = streams.run_edit_capture(spark, records, workdir)
    assert len(os.listdir(f"{workdir}/checkpoint/commits")) >= 3 and stats.edits_stored > 0


def test_misfiled_dump_leaves_other_dates_alone(spark, workdir):
    def land(folder, day, lines):
        os.makedirs(f"{workdir}/landing/{folder}", exist_ok=True)
        with gzip.open(f"{workdir}/landing/{folder}/pageviews-{day}-100000.gz", "wt") as out:
            out.write(lines)
    land("2024/03/01", "20240301", "en A 1 0\nen B 2 0\nen C 3 0\n")
    land("2024/03/02", "20240302", "en A 5 0\n")
    table, first, second = f"{workdir}/facts", dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    load_dump_days(spark, f"{workdir}/landing", table, first)
    os.makedirs(f"{workdir}/landing/2024/03/02", exist_ok=True)
    with gzip.open(f"{workdir}/landing/2024/03/02/pageviews-20240301-110000.gz", "wt") as out:
        out.write("en Z 9 0\n")
    report = load_dump_days(spark, f"{workdir}/landing", table, second)
    assert (report.rows, report.misfiled, report.rows_per_date) == (1, 1, {second: 1})
    assert {r.view_date: r["count"] for r in spark.read.parquet(table).groupBy("view_date").count().collect()} == {first: 3, second: 1}


def test_cut_transfer_and_bad_target_fail_without_a_file(monkeypatch, workdir):
    class Response(io.BytesIO):
        headers = {"Content-Length": "10"}
    for k, (body, status) in enumerate(((b"12345", "failed"), (b"1234567890", "landed"), (gzip.compress(b"a line\n" * 9)[:10], "failed"))):
        monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda *a, **k: Response(body))
        target = f"{workdir}/{k}/x.gz"
        assert fetch.fetch_one("http://origin/x.gz", target, 1)[0] == status
        assert os.path.exists(target) == (status == "landed")
        assert len(os.listdir(f"{workdir}/{k}")) == (status == "landed")
    assert fetch.fetch_one("http://origin/x.gz", "nosuchscheme://host/x.gz", 1)[0] == "failed"


def test_report_reads_any_ndjson_file_name(spark, workdir):
    with open(f"{workdir}/edit_events.jsonl", "w") as out:
        out.write("".join(json.dumps({"type": "edit", "title": t}) + "\n" for t in "aab"))
    assert [(r.title, r.edits) for r in streams.trend_report(spark, workdir).collect()] == [("a", 2), ("b", 1)]


def test_repeated_keys_are_valid_whatever_the_session_says(spark):
    from wikipulse.operators.events import with_parsed_json
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    row = with_parsed_json(spark.createDataFrame([('{"type":"new","type":"edit"}',)], "value string"), "value").first()
    assert row.is_valid


def test_relay_under_a_new_checkpoint_keeps_earlier_events(spark, as_folders, workdir):
    from wikipulse.sinks.landed_topic import LandedTopicWriter
    from wikipulse.streaming.relay import FeedRelay, relay_feed
    counts = []
    for run in ("first", "second"):
        relay_feed(streams.capture_stream(spark, as_folders[1]), FeedRelay(LandedTopicWriter(f"{workdir}/topic", "t")), f"{workdir}/{run}")
        counts.append(spark.read.option("recursiveFileLookup", "true").parquet(f"{workdir}/topic").count())
    assert counts[1] == 2 * counts[0] > 0


def test_running_counts_start_anew_under_a_new_checkpoint(spark, as_folders, workdir):
    one, two = (norm_rows(agg.run_edits_per_wiki(spark, streams.topic_stream(spark, as_folders[1], n), f"{workdir}/out",
                                                 f"{workdir}/{n}").collect()) for n in (1, 200))
    assert one and one == two
