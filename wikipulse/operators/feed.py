"""Operators over captures of the server-sent change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions import events as fe
from wikipulse.functions.events import utc_date
from wikipulse.functions import sse
from wikipulse.functions.events import string_value
from wikipulse.operators.events import with_parsed_json


def decode_frames(captures: DataFrame) -> DataFrame:
    """``(capture_file, frame_no, event, event_id, data)``: one row per non-empty frame."""
    exploded = captures.select("capture_file", "received_at",
                               F.posexplode(sse.frames(F.col("body"))).alias("pos", "frame"))
    fields = sse.frame_fields(F.col("frame"))
    return exploded.select(
        "capture_file", "received_at",
        (F.col("pos") + 1).cast("int").alias("frame_no"),
        sse.last_value(fields, "event").alias("event"),
        sse.last_value(fields, "id").alias("event_id"),
        sse.joined_data(fields).alias("data"))


def error_frames(frames: DataFrame) -> DataFrame:
    return frames.where(F.col("event") == "error").select("capture_file", "frame_no", "data")


def classify_frames(frames: DataFrame, wiki: str | None = None) -> DataFrame:
    """Add ``kind``: ``relay`` (a message with one JSON object), ``reject``
    (a message whose data is not a JSON object), ``error`` or ``ignore``.

    With ``wiki``, events whose top-level ``wiki`` is not exactly that string are ``other``.
    """
    is_message = F.col("event").isNull() | (F.col("event") == "message")
    has_data = F.coalesce(F.length("data") > 0, F.lit(False))
    parsed = with_parsed_json(frames, "data", "_doc", "_valid")
    wanted = F.lit(True) if wiki is None else string_value(F.col("_doc"), "$.wiki").eqNullSafe(F.lit(wiki))
    kind = (F.when(is_message & has_data & F.col("_valid") & wanted, "relay")
            .when(is_message & has_data & F.col("_valid"), "other")
            .when(is_message & has_data, "reject")
            .when(F.col("event") == "error", "error")
            .otherwise("ignore"))
    return parsed.withColumn("kind", kind).drop("_doc", "_valid")


def relayed_events(frames: DataFrame) -> DataFrame:
    """``(capture_file, frame_no, value)`` for every frame that is relayed to the topic."""
    return (classify_frames(frames).where(F.col("kind") == "relay")
            .select("capture_file", "frame_no", F.col("data").alias("value")))


def capture_health(captures: DataFrame) -> DataFrame:
    """Per capture file: frames, relayed events, rejected data, error frames,
    comment-only frames, and whether the capture was cut off mid-frame."""
    kinds = classify_frames(decode_frames(captures))
    comment_only = F.col("event").isNull() & F.col("event_id").isNull() & F.col("data").isNull()
    per_file = kinds.groupBy("capture_file").agg(
        F.count(F.lit(1)).cast("int").alias("frames"),
        F.count_if(F.col("kind") == "relay").alias("relayed"),
        F.count_if(F.col("kind") == "reject").alias("rejected"),
        F.count_if(F.col("kind") == "error").alias("errors"),
        F.count_if(comment_only).alias("comment_only"))
    files = captures.select("capture_file", "received_at", (~F.col("body").endswith("\n\n")).alias("cut_off"))
    return (files.join(per_file, "capture_file", "left")
            .select("capture_file", "received_at",
                    F.coalesce("frames", F.lit(0)).alias("frames"), F.coalesce("relayed", F.lit(0)).alias("relayed"),
                    F.coalesce("rejected", F.lit(0)).alias("rejected"), F.coalesce("errors", F.lit(0)).alias("errors"),
                    F.coalesce("comment_only", F.lit(0)).alias("comment_only"), "cut_off"))


def capture_gaps(captures: DataFrame) -> DataFrame:
    """Time since the previous capture in the same capture folder.

    Windows run per (folder, UTC day), so no window group grows with the
    history of a folder.  The first capture of a day takes its predecessor
    from a per-folder window over daily last-capture times, which holds one
    row per day.  Ties in arrival time are ordered by file name.
    """
    c = captures.select(
        "capture_file", "received_at",
        F.regexp_extract("capture_file", r"\A(.*)/[^/]*\z", 1).alias("folder"),
        utc_date(F.col("received_at")).alias("day"))
    in_day = Window.partitionBy("folder", "day").orderBy("received_at", "capture_file")
    ranked = c.withColumn("prev_in_day", F.lag("received_at").over(in_day))
    last_of_day = c.groupBy("folder", "day").agg(F.max("received_at").alias("last_at"))
    by_day = Window.partitionBy("folder").orderBy("day")
    bridge = last_of_day.select("folder", "day", F.lag("last_at").over(by_day).alias("prev_day_last"))
    joined = ranked.join(bridge, ["folder", "day"], "left")
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    gap = (F.unix_micros(F.col("received_at")) - F.unix_micros(prev)) / F.lit(1_000_000)
    return joined.select("capture_file", "folder", "received_at", prev.alias("prev_received_at"),
                         gap.alias("gap_seconds"))


# DuckDB statements over a ``feed_captures`` view.
FRAMES_SQL_CTE = r"""
framed AS (
  SELECT capture_file, list_filter(string_split(body, chr(10) || chr(10)), lambda f: f <> '') AS fs
  FROM feed_captures
), exploded AS (
  SELECT capture_file, unnest(fs) AS frame, CAST(generate_subscripts(fs, 1) AS INTEGER) AS frame_no FROM framed
), parsed AS (
  SELECT capture_file, frame_no,
         list_transform(list_filter(string_split(frame, chr(10)), lambda l: NOT starts_with(l, ':')),
           lambda l: CASE WHEN strpos(l, ':') > 0
                     THEN {'name': substr(l, 1, strpos(l, ':') - 1),
                           'value': CASE WHEN starts_with(substr(l, strpos(l, ':') + 1), ' ')
                                         THEN substr(l, strpos(l, ':') + 2) ELSE substr(l, strpos(l, ':') + 1) END}
                     ELSE {'name': l, 'value': ''} END) AS fields
  FROM exploded
), named AS (
  SELECT capture_file, frame_no,
         list_filter(fields, lambda f: f.name = 'event') AS events,
         list_filter(fields, lambda f: f.name = 'id') AS ids,
         list_filter(fields, lambda f: f.name = 'data') AS datas
  FROM parsed
), frames AS (
  SELECT capture_file, frame_no,
         CASE WHEN len(events) > 0 THEN events[-1].value END AS event,
         CASE WHEN len(ids) > 0 THEN ids[-1].value END AS event_id,
         CASE WHEN len(datas) > 0 THEN array_to_string(list_transform(datas, lambda f: f.value), chr(10)) END AS data
  FROM named
), relayed AS MATERIALIZED (
  SELECT capture_file, frame_no, data AS value FROM frames
  WHERE (event IS NULL OR event = 'message') AND length(data) > 0
    AND CASE WHEN json_valid(data) THEN json_type(data) = 'OBJECT' ELSE false END
)"""

SSE_FRAME_DECODE_SQL = f"""
WITH {FRAMES_SQL_CTE}
SELECT capture_file, frame_no, event, event_id, data FROM frames
"""

FEED_ERROR_FRAMES_SQL = f"""
WITH {FRAMES_SQL_CTE}
SELECT capture_file, frame_no, data FROM frames WHERE event = 'error'
"""

FEED_RELAY_SQL = f"""
WITH {FRAMES_SQL_CTE}
SELECT capture_file, frame_no, value FROM relayed
"""

FEED_EDIT_CAPTURE_SQL = f"""
WITH {FRAMES_SQL_CTE}
SELECT replace(value, chr(10), ' ') AS line FROM relayed
WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
"""

# The report of one wiki: its edits in the feed, ranked by title.
ONE_WIKI_TREND_REPORT_SQL = f"""
WITH {FRAMES_SQL_CTE}, counted AS (
  SELECT json_extract_string(value, '$.title') AS title, count(*) AS edits FROM relayed
  WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
    AND json_type(value, '$.wiki') = 'VARCHAR' AND json_extract_string(value, '$.wiki') = 'enwiki'
    AND json_type(value, '$.title') = 'VARCHAR'
  GROUP BY ALL
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY edits DESC, title) AS INTEGER) AS rank, title, edits FROM counted
  ORDER BY edits DESC, title LIMIT 10
)
SELECT rank, title, edits,
       lpad(CAST(rank AS VARCHAR), 2, ' ') || '. ' || rpad(title, CAST(greatest(length(title), 60) AS INTEGER), ' ')
         || ' | Edits: ' || CAST(edits AS VARCHAR) AS report_line
FROM ranked
"""

FEED_CAPTURE_HEALTH_SQL = f"""
WITH {FRAMES_SQL_CTE}, kinds AS (
  SELECT f.capture_file,
         count(*) AS frames,
         count(*) FILTER (WHERE r.capture_file IS NOT NULL) AS relayed,
         count(*) FILTER (WHERE r.capture_file IS NULL AND (f.event IS NULL OR f.event = 'message')
                          AND length(f.data) > 0) AS rejected,
         count(*) FILTER (WHERE f.event = 'error') AS errors,
         count(*) FILTER (WHERE f.event IS NULL AND f.event_id IS NULL AND f.data IS NULL) AS comment_only
  FROM frames f LEFT JOIN relayed r ON r.capture_file = f.capture_file AND r.frame_no = f.frame_no
  GROUP BY f.capture_file
)
SELECT c.capture_file, c.received_at, CAST(coalesce(k.frames, 0) AS INTEGER) AS frames,
       coalesce(k.relayed, 0) AS relayed, coalesce(k.rejected, 0) AS rejected, coalesce(k.errors, 0) AS errors,
       coalesce(k.comment_only, 0) AS comment_only, NOT ends_with(c.body, chr(10) || chr(10)) AS cut_off
FROM feed_captures c LEFT JOIN kinds k USING (capture_file)
"""

FEED_CAPTURE_GAPS_SQL = r"""
WITH c AS (
  SELECT capture_file, received_at, regexp_extract(capture_file, '^(.*)/[^/]*$', 1) AS folder FROM feed_captures
)
SELECT capture_file, folder, received_at,
       lag(received_at) OVER (PARTITION BY folder ORDER BY received_at, capture_file) AS prev_received_at,
       (epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY folder ORDER BY received_at, capture_file)))
         / 1000000.0 AS gap_seconds
FROM c
"""
