"""Command line: ``python -m wikipulse <job> ...`` (or through spark-submit).

Jobs: fetch, load, check, capture, relay, report.  Dates are ISO
``YYYY-MM-DD``; without one, ``fetch`` takes yesterday and ``load`` two days
ago (UTC).
"""

from __future__ import annotations

import argparse
import logging
import sys

from wikipulse.session import build_session

log = logging.getLogger("wikipulse")


def _day(text, lag):
    from wikipulse.plans.pageview_load import parse_day
    return parse_day(text, lag)


def cmd_fetch(spark, a) -> int:
    from wikipulse.plans.fetch import fetch_days
    results = fetch_days(spark, a.landing_root, _day(a.date, 1), _day(a.to, 1) if a.to else None,
                         a.base_url, a.parallelism)
    for r in results.groupBy("status").count().collect():
        log.info("%s: %s files", r["status"], r["count"])
    for r in results.where("status = 'failed'").select("url", "error").collect():
        log.error("failed %s: %s", r["url"], r["error"])
    return 0


def cmd_load(spark, a) -> int:
    from wikipulse.plans.pageview_load import DEV_HOUR, load_dump_days
    first = _day(a.date, 2)
    report = load_dump_days(spark, a.landing_roots, a.table, first, _day(a.to, 2) if a.to else first,
                            DEV_HOUR if a.dev else None, "static" if a.static else "dynamic", a.project)
    log.info("written=%s rows=%s per date=%s", report.written, report.rows, report.rows_per_date)
    return 0


def cmd_check(spark, a) -> int:
    from wikipulse.plans.fact_checks import run_quality_check
    report = run_quality_check(spark, a.table, _day(a.date, 0) if a.date else None, a.top)
    report.schema.show(truncate=False)
    report.sample.show(truncate=False)
    report.top_projects.show(a.top, truncate=False)
    report.nulls.show()
    return 0


def cmd_capture(spark, a) -> int:
    from wikipulse.sinks.batch_writers import CsvWriter, NdjsonWriter, ParquetBatchWriter
    from wikipulse.sources.topic import read_kafka_stream, read_landed_topic_stream
    from wikipulse.streaming.capture import EditCapture, capture_edits
    writer = CsvWriter(a.out, a.csv_header.split(",")) if a.csv_header else NdjsonWriter(a.out)
    capture = EditCapture(writer, ParquetBatchWriter(a.quarantine), wiki=a.wiki)
    if a.landed_topic:
        records = read_landed_topic_stream(spark, a.landed_topic, recursive=True, max_files_per_trigger=a.files_per_batch)
    elif a.bootstrap_servers and a.topic:
        records = read_kafka_stream(spark, a.bootstrap_servers, a.topic, max_offsets_per_trigger=a.records_per_batch)
    else:
        raise SystemExit("capture needs --landed-topic or both --bootstrap-servers and --topic")
    stats = capture_edits(records, capture, a.checkpoint, "continuous" if a.continuous else "availableNow")
    if not a.continuous:
        log.info("stored %s edits, quarantined %s", stats.edits_stored, stats.rejected)
    else:
        spark.streams.awaitAnyTermination()
    return 0


def cmd_relay(spark, a) -> int:
    from wikipulse.sinks.batch_writers import ParquetBatchWriter
    from wikipulse.sinks.kafka import KafkaTopicWriter
    from wikipulse.sources.captures import read_capture_files_stream
    from wikipulse.streaming.relay import FeedRelay, relay_feed
    relay = FeedRelay(KafkaTopicWriter(a.bootstrap_servers, a.topic), ParquetBatchWriter(a.errors),
                      ParquetBatchWriter(a.rejects))
    relay_feed(read_capture_files_stream(spark, a.captures, a.files_per_batch), relay, a.checkpoint,
               "continuous" if a.continuous else "availableNow")
    if a.continuous:
        spark.streams.awaitAnyTermination()
    return 0


def cmd_report(spark, a) -> int:
    from wikipulse.plans.streams import trend_report
    for r in trend_report(spark, a.log, a.top).orderBy("rank").collect():
        print(r["report_line"])
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wikipulse")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="job", required=True)

    f = sub.add_parser("fetch", help="download the hourly dumps of a day (or range) not landed yet")
    f.add_argument("--date")
    f.add_argument("--to")
    f.add_argument("--landing-root", required=True)
    f.add_argument("--base-url")
    f.add_argument("--parallelism", type=int, default=8)
    f.set_defaults(run=cmd_fetch)

    ld = sub.add_parser("load", help="load landed dumps into the date-partitioned fact table")
    ld.add_argument("--date")
    ld.add_argument("--to")
    ld.add_argument("--dev", action="store_true", help="only the 10:00 file of each day")
    ld.add_argument("--static", action="store_true", help="replace the whole table")
    ld.add_argument("--project")
    ld.add_argument("--landing-roots", required=True, help="glob of landing roots, e.g. /landing/*/*")
    ld.add_argument("--table", required=True)
    ld.set_defaults(run=cmd_load)

    c = sub.add_parser("check", help="schema, sample, top projects and null audit of the fact table")
    c.add_argument("--table", required=True)
    c.add_argument("--date")
    c.add_argument("--top", type=int, default=10)
    c.set_defaults(run=cmd_check)

    cap = sub.add_parser("capture", help="store edit events from the topic as NDJSON (or CSV)")
    cap.add_argument("--bootstrap-servers")
    cap.add_argument("--topic")
    cap.add_argument("--landed-topic", help="folder of topic records landed as Parquet, instead of Kafka")
    cap.add_argument("--out", required=True)
    cap.add_argument("--quarantine", required=True)
    cap.add_argument("--checkpoint", required=True)
    cap.add_argument("--wiki")
    cap.add_argument("--csv-header", help="comma-separated top-level fields; writes CSV instead of NDJSON")
    cap.add_argument("--records-per-batch", type=int, default=5_000_000, help="most topic records in one micro-batch")
    cap.add_argument("--files-per-batch", type=int, default=200, help="most landed files in one micro-batch")
    cap.add_argument("--continuous", action="store_true")
    cap.set_defaults(run=cmd_capture)

    r = sub.add_parser("relay", help="relay landed feed captures to the topic")
    r.add_argument("--captures", required=True)
    r.add_argument("--bootstrap-servers", required=True)
    r.add_argument("--topic", required=True)
    r.add_argument("--errors", required=True)
    r.add_argument("--rejects", required=True)
    r.add_argument("--checkpoint", required=True)
    r.add_argument("--files-per-batch", type=int, default=2000, help="most capture files in one micro-batch")
    r.add_argument("--continuous", action="store_true")
    r.set_defaults(run=cmd_relay)

    rep = sub.add_parser("report", help="print the most edited pages of an edit log")
    rep.add_argument("--log", required=True)
    rep.add_argument("--top", type=int, default=10)
    rep.set_defaults(run=cmd_report)
    return p


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args = parser().parse_args(argv)
    spark = build_session(f"wikipulse-{args.job}", args.master)
    try:
        return args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())

