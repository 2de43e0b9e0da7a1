"""Load hourly pageview dumps into the date-partitioned fact table.

One job covers one day, a development hour of one day, or a range of days
(a backfill).  Landed gzip files are selected by path, parsed with the
lenient dump rules, dated from each file's base name and written partitioned
by ``view_date``.  By default only the dates that receive rows are replaced;
a whole-table overwrite is offered as ``static``.
Files that lie in a requested day's folder but are dated otherwise are counted
and left out, so a load never touches other dates.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators.dumps import to_fact_rows
from wikipulse.operators.facts import project_filter
from wikipulse.sinks.facts import DYNAMIC, write_fact_rows
from wikipulse.sources.dumps import read_dump_lines
from wikipulse.sources.facts import read_fact_table

log = logging.getLogger(__name__)

DEV_HOUR = 10
#: Rows shown before a load writes them.
SAMPLE_ROWS = 10


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


def default_load_day() -> date:
    """Two days before today (UTC): the newest day whose dumps are complete."""
    return utc_today() - timedelta(days=2)


def parse_day(text: str | None, lag_days: int = 2) -> date:
    """An ISO date, or today minus ``lag_days`` (UTC) when none is given."""
    if text is None:
        return utc_today() - timedelta(days=lag_days)
    return date.fromisoformat(text)


def days_between(first: date, last: date) -> list[date]:
    if last < first:
        raise ValueError(f"last day {last} is before first day {first}")
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


@dataclass
class LoadReport:
    """What a load did: the days asked for, rows written in total and per date."""
    days: list[date]
    mode: str
    written: bool = False
    rows: int = 0
    rows_per_date: dict[date, int] = field(default_factory=dict)
    misfiled: int = 0


def load_dump_days(spark: SparkSession, landing_roots: str, table_path: str, first_day: date | None = None,
                   last_day: date | None = None, hour: int | None = None, mode: str = DYNAMIC,
                   project: str | None = None) -> LoadReport:
    """Load the dumps of ``first_day``..``last_day`` into the fact table.

    ``landing_roots`` is a path glob of the landing roots (for example
    ``/landing/*/*``).  ``hour`` restricts each day to that hour's file
    (development runs); ``project`` optionally keeps one project.  Missing
    days and empty files are a reported no-op: nothing is written and, in
    ``static`` mode, the table is left as it was.
    """
    first_day = first_day or default_load_day()
    last_day = last_day or first_day
    days = days_between(first_day, last_day)
    report = LoadReport(days, mode)
    rows = to_fact_rows(read_dump_lines(spark, landing_roots, days, hour))
    rows = project_filter(rows, project)
    asked = F.coalesce(F.col("view_date").between(F.lit(first_day), F.lit(last_day)), F.lit(False))
    sample = rows.where(asked).take(SAMPLE_ROWS)
    if not sample:
        log.warning("no dump rows for %s..%s%s; nothing written", first_day, last_day,
                    "" if hour is None else f" hour {hour}")
        return report
    for row in sample:
        log.info("about to load %s", row)
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    # One bit for each day that got rows; the counts are then read from those partitions alone.
    day_number = F.when(asked, F.datediff("view_date", F.lit(first_day)) + 1)
    seen = F.bitmap_construct_agg(F.bitmap_bit_position(day_number))
    observed = rows.observe(obs, F.count_if(asked).alias("rows"), F.count_if(~asked).alias("other"), seen.alias("seen"))
    write_fact_rows(observed.where(asked), table_path, mode, by_date=len(days) > 1)
    metrics = obs.get
    report.written = True
    report.rows, report.misfiled = int(metrics["rows"]), int(metrics["other"])
    loaded = [d for i, d in enumerate(days) if metrics["seen"][i // 8] >> i % 8 & 1]
    counts = read_fact_table(spark, table_path).where(F.col("view_date").isin(loaded)).groupBy("view_date").count().collect()
    report.rows_per_date = dict.fromkeys(days, 0) | {r["view_date"]: r["count"] for r in counts}
    for d, n in report.rows_per_date.items():
        log.info("loaded %s rows for %s", f"{n:,}", d)
    if report.misfiled:
        log.warning("%s rows carry a date outside the requested days and were left out", report.misfiled)
    return report


def load_dump_day(spark: SparkSession, landing_roots: str, table_path: str, day: date | None = None,
                  dev: bool = False, mode: str = DYNAMIC) -> LoadReport:
    """One day's load; ``dev`` loads only the 10:00 file of that day."""
    day = day or default_load_day()
    return load_dump_days(spark, landing_roots, table_path, day, day, DEV_HOUR if dev else None, mode)
