"""Decoding and classification of change-event records.

Input records have the topic shape ``(kafka_partition, kafka_offset,
kafka_ts, topic, value)``.  ``decode`` parses each value once and adds the
columns every other operator reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import events as fe
from wikipulse.session import accept_repeated_keys


def with_parsed_json(df: DataFrame, text_col: str, doc_col: str = "doc", valid_col: str = "is_valid") -> DataFrame:
    """Add the parsed document of a JSON text column and whether it is one object.

    The parse runs inside a one-element ``explode``.  Filters on the document
    are then evaluated on the parsed column; without that barrier Spark pushes
    them below the projection, where each one carries its own copy of the
    parse (filters get no common-subexpression elimination).  Every value is
    parsed exactly once.
    """
    accept_repeated_keys(df.sparkSession)
    parsed = df.select("*", F.explode(F.array(fe.parse_wrapped(F.col(text_col)))).alias("_parsed"))
    return (parsed.withColumn(doc_col, fe.document_of(F.col("_parsed"))).drop("_parsed")
            .withColumn(valid_col, fe.is_json_object(F.col(text_col), F.col(doc_col))))


def decode(records: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed VARIANT), ``is_valid`` (one JSON object) and ``is_edit``."""
    return (with_parsed_json(records, "value")
            .withColumn("is_edit", F.col("is_valid") & fe.is_edit(F.col("doc"))))


def rejected(records: DataFrame) -> DataFrame:
    """Records whose value is not one JSON object, with their position."""
    return decode(records).where(~F.col("is_valid")).select("kafka_partition", "kafka_offset", "value")


def edits(records: DataFrame) -> DataFrame:
    """Valid events whose top-level ``type`` is exactly ``edit``; keeps ``doc``."""
    return decode(records).where(F.col("is_edit"))


def edit_log_lines(records: DataFrame) -> DataFrame:
    """The edit log: one ``line`` per edit record, the value unchanged but for newlines."""
    return edits(records).select(fe.log_line(F.col("value")).alias("line"))


def wiki_edit_filter(records: DataFrame, wiki: str | None = "enwiki") -> DataFrame:
    """Edit log lines of one wiki (exact match); ``None`` keeps every edit."""
    e = edits(records)
    if wiki is not None:
        e = e.where(fe.as_string(F.col("doc"), "$.wiki") == F.lit(wiki))
    return e.select(fe.log_line(F.col("value")).alias("line"))


def edits_with_title(records: DataFrame) -> DataFrame:
    """Edits whose ``title`` key holds a non-null value, title taken as text."""
    doc = F.col("doc")
    return (edits(records).where(fe.present(doc, "$.title"))
            .select("kafka_partition", "kafka_offset", fe.as_string(doc, "$.title").alias("title"),
                    fe.log_line(F.col("value")).alias("line")))


def event_fields(records: DataFrame) -> DataFrame:
    """Valid events decoded into typed columns; ``event_id`` defaults to ``N/A``."""
    doc = F.col("doc")
    meta_dt = fe.as_string(doc, "$.meta.dt")
    return decode(records).where(F.col("is_valid")).select(
        "kafka_partition", "kafka_offset",
        fe.as_string(doc, "$.type").alias("type"),
        fe.as_string(doc, "$.title").alias("title"),
        fe.as_string(doc, "$.wiki").alias("wiki"),
        fe.as_string(doc, "$.user").alias("user"),
        F.try_variant_get(doc, "$.bot", "boolean").alias("bot"),
        F.try_variant_get(doc, "$.namespace", "int").alias("namespace"),
        meta_dt.alias("meta_dt"),
        fe.iso_instant(meta_dt).alias("event_time"),
        F.coalesce(fe.as_string(doc, "$.meta.id"), F.lit("N/A")).alias("event_id"),
    )


def validity_counts(records: DataFrame) -> DataFrame:
    """One row: records, valid events, rejects, edits and edits with a title."""
    d = decode(records)
    titled = F.col("is_edit") & fe.present(F.col("doc"), "$.title")
    return d.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_valid")).alias("valid_events"),
        F.count_if(~F.col("is_valid")).alias("rejected"),
        F.count_if(F.col("is_edit")).alias("edits"),
        F.count_if(titled).alias("edits_with_title"),
    )


def late_events(records: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Valid events that reached the topic more than ``max_lag_seconds`` after they happened."""
    doc = F.col("doc")
    event_time = fe.iso_instant(fe.as_string(doc, "$.meta.dt"))
    lag_us = F.unix_micros(F.col("kafka_ts")) - F.unix_micros(F.col("event_time"))
    return (decode(records).where(F.col("is_valid"))
            .select("kafka_partition", "kafka_offset", fe.as_string(doc, "$.wiki").alias("wiki"),
                    fe.as_string(doc, "$.type").alias("type"), event_time.alias("event_time"), "kafka_ts")
            .where(F.col("event_time").isNotNull() & (lag_us > F.lit(max_lag_seconds * 1_000_000)))
            .withColumn("lag_seconds", F.floor(lag_us / F.lit(1_000_000)).cast("bigint")))


# DuckDB statements over a ``change_events`` view.  A valid event is a value
# that parses as JSON and is an object; an edit has the JSON string "edit"
# as its top-level type.
EVENTS_SQL_CTE = """
decoded AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_valid
  FROM change_events
), classified AS MATERIALIZED (
  SELECT *, CASE WHEN is_valid THEN coalesce(json_type(value, '$.type') = 'VARCHAR'
                                             AND json_extract_string(value, '$.type') = 'edit', false)
                 ELSE false END AS is_edit
  FROM decoded
)"""

EVENT_QUARANTINE_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT kafka_partition, kafka_offset, value FROM classified WHERE NOT is_valid
"""

EVENT_VALIDITY_COUNTS_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid_events,
       count(*) FILTER (WHERE NOT is_valid) AS rejected, count(*) FILTER (WHERE is_edit) AS edits,
       count(*) FILTER (WHERE CASE WHEN is_edit THEN coalesce(json_type(value, '$.title') <> 'NULL', false)
                                   ELSE false END) AS edits_with_title
FROM classified
"""

EDIT_LOG_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT replace(value, chr(10), ' ') AS line FROM classified WHERE is_edit
"""

WIKI_EDIT_FILTER_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT replace(value, chr(10), ' ') AS line FROM classified
WHERE is_edit AND json_extract_string(value, '$.wiki') = 'enwiki'
"""

EDITS_WITH_TITLE_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT kafka_partition, kafka_offset, json_extract_string(value, '$.title') AS title,
       replace(value, chr(10), ' ') AS line
FROM classified WHERE is_edit AND coalesce(json_type(value, '$.title') <> 'NULL', false)
"""

LATE_EVENT_REPORT_SQL = f"""
WITH {EVENTS_SQL_CTE}, timed AS (
  SELECT kafka_partition, kafka_offset, json_extract_string(value, '$.wiki') AS wiki,
         json_extract_string(value, '$.type') AS type,
         TRY_CAST(json_extract_string(value, '$.meta.dt') AS TIMESTAMPTZ) AS event_time, kafka_ts
  FROM classified WHERE is_valid
)
SELECT kafka_partition, kafka_offset, wiki, type, event_time, kafka_ts,
       CAST(floor((epoch_us(kafka_ts) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM timed WHERE event_time IS NOT NULL AND epoch_us(kafka_ts) - epoch_us(event_time) > CAST(3600 AS BIGINT) * 1000000
"""

EVENT_FIELDS_SQL = f"""
WITH {EVENTS_SQL_CTE}
SELECT kafka_partition, kafka_offset,
       json_extract_string(value, '$.type') AS type, json_extract_string(value, '$.title') AS title,
       json_extract_string(value, '$.wiki') AS wiki, json_extract_string(value, '$.user') AS "user",
       TRY_CAST(json_extract(value, '$.bot') AS BOOLEAN) AS bot,
       TRY_CAST(json_extract(value, '$.namespace') AS INTEGER) AS namespace,
       json_extract_string(value, '$.meta.dt') AS meta_dt,
       TRY_CAST(json_extract_string(value, '$.meta.dt') AS TIMESTAMPTZ) AS event_time,
       coalesce(json_extract_string(value, '$.meta.id'), 'N/A') AS event_id
FROM classified WHERE is_valid
"""
