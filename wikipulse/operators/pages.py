"""What happens around single pages: bursts of edits, the first days of new pages, and daily views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions import events as fe
from wikipulse.operators.dumps import to_fact_rows
from wikipulse.operators.events import EVENTS_SQL_CTE, decode, edits
from wikipulse.operators.reconcile import DATED_LINES_SQL_CTE

ARRIVAL = ("kafka_ts", "kafka_partition", "kafka_offset")
UPTAKE_HOURS = 7 * 24


def _page_fields() -> list:
    doc = F.col("doc")
    return [fe.as_string(doc, "$.wiki").alias("wiki"), fe.as_string(doc, "$.title").alias("title"),
            fe.as_string(doc, "$.user").alias("user"), F.try_variant_get(doc, "$.bot", "boolean").alias("bot"),
            fe.iso_instant(fe.as_string(doc, "$.meta.dt")).alias("event_time")]


def delivered_once(records: DataFrame) -> DataFrame:
    """``(wiki, title, user, bot, event_time)`` of each edit, redelivered ones only once.

    The first arrival of an event id counts.  Edits without an id are all kept.
    """
    rows = edits(records).select(*ARRIVAL, fe.as_string(F.col("doc"), "$.meta.id").alias("event_id"), *_page_fields())
    own_place = F.when(F.col("event_id").isNull(), F.struct("kafka_partition", "kafka_offset"))
    fields = ("wiki", "title", "user", "bot", "event_time")
    first = rows.groupBy("event_id", own_place.alias("place")).agg(F.min(F.struct(*ARRIVAL, *fields)).alias("e"))
    return first.select(*[F.col(f"e.{name}").alias(name) for name in fields])


def edit_bursts(records: DataFrame, gap_minutes: int = 60, min_editors: int = 2) -> DataFrame:
    """Stretches in which several people edit one page, each edit at most ``gap_minutes`` after the one before.

    Edits by bots, and those without wiki, title, user or readable time, are left
    out.  Edits of one page within the same slot of ``gap_minutes`` always belong
    together, so they are combined first.  What a page then brings to the ordering
    step follows the length of time, not the number of its edits.
    """
    gap = F.lit(gap_minutes * 60_000_000)
    time = F.unix_micros("event_time")
    rows = delivered_once(records).where("wiki IS NOT NULL AND title IS NOT NULL AND user IS NOT NULL "
                                         "AND event_time IS NOT NULL AND NOT coalesce(bot, false)")
    per_user = rows.groupBy("wiki", "title", F.floor(time / gap).alias("slot"), "user").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count(F.lit(1)).alias("edits"))
    slots = per_user.groupBy("wiki", "title", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("wiki", "title").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begun = slots.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    numbered = begun.select("wiki", "title", "slot", F.sum("begins").over(order).alias("burst"))
    return (per_user.join(numbered, ["wiki", "title", "slot"]).groupBy("wiki", "title", "burst")
            .agg(F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
                 F.sum("edits").alias("edits"), F.count_distinct("user").alias("editors"))
            .where(F.col("editors") >= min_editors).drop("burst"))


def new_page_uptake(records: DataFrame, lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Edits, other editors and views that each newly created page got in its first seven days.

    A page's earliest creation counts.  Edits and views join on the page, which
    has one creation, and views are summed per page and day before.  So neither
    a much edited nor a much viewed page is paired with more than one row.
    """
    doc = F.col("doc")
    created = decode(records).where(F.col("is_valid") & (fe.string_value(doc, "$.type") == "new")
                                    & fe.string_value(doc, "$.title").isNotNull())
    created = created.select(*ARRIVAL, *_page_fields()).where("wiki IS NOT NULL AND event_time IS NOT NULL")
    created = (created.groupBy("wiki", "title").agg(F.min(F.struct("event_time", *ARRIVAL, "user")).alias("c"))
               .select("wiki", "title", F.col("c.event_time").alias("created_at"), F.col("c.user").alias("creator")))
    hours = F.expr(f"INTERVAL {UPTAKE_HOURS} HOURS")
    inside = (F.col("event_time") >= F.col("created_at")) & (F.col("event_time") < F.col("created_at") + hours)
    other = F.when(~F.col("user").eqNullSafe(F.col("creator")), F.col("user"))
    edited = (delivered_once(records).join(created, ["wiki", "title"]).where(inside).groupBy("wiki", "title")
              .agg(F.count(F.lit(1)).alias("edits"), F.count_distinct(other).alias("other_editors")))
    codes = sites.select(F.col("db_name").alias("wiki"), F.explode(F.array("dump_code", "mobile_code")).alias("project"))
    pages = created.join(codes.where("project IS NOT NULL").distinct(), "wiki").select(
        "wiki", "title", "project", F.translate("title", " ", "_").alias("page_title"), F.to_date("created_at").alias("day"))
    daily = to_fact_rows(lines).groupBy("project", "page_title", "view_date").agg(F.sum("view_counts").alias("views"))
    viewed = (daily.join(pages, ["project", "page_title"])
              .where(F.col("view_date").between(F.col("day"), F.date_add("day", UPTAKE_HOURS // 24 - 1)))
              .groupBy("wiki", "title").agg(F.sum("views").alias("views")))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("edits", "other_editors", "views")]
    return (created.join(edited, ["wiki", "title"], "left").join(viewed, ["wiki", "title"], "left")
            .select("wiki", "title", "created_at", "creator", *counts))


def page_view_history(facts: DataFrame, sites: DataFrame, pages: list[tuple[str, str]]) -> DataFrame:
    """Daily desktop and mobile views of a few ``(wiki, title)`` pages, for every date in the table.

    Project codes and titles reach the scan as plain values, so on a table written
    with ``title_lookup`` it skips the row groups without them.  Only the codes of
    the listed wikis come to the driver.  Dates without views give 0, as do pages
    that nobody viewed and unknown wikis.  A page listed twice counts once.
    """
    pages = sorted(set(pages))
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(code).alias("project"))
                                for side, code in (("desktop", "dump_code"), ("mobile", "mobile_code"))]))
    codes = (sites.where(F.col("db_name").isin([wiki for wiki, _ in pages])).select("db_name", sides.alias("s"))
             .select("db_name", "s.*").where("project IS NOT NULL").distinct().collect())
    stored = [(wiki, title, c.side, c.project, title.replace(" ", "_")) for wiki, title in pages for c in codes if c.db_name == wiki]
    keys = facts.sparkSession.createDataFrame(stored, "wiki string, title string, side string, project string, page_title string")
    rows = facts.where(F.col("project").isin([c.project for c in codes]) & F.col("page_title").isin([k[-1] for k in stored]))
    views = lambda side: F.sum(F.when(F.col("side") == side, F.col("view_counts"))).alias(f"{side}_views")
    daily = (rows.join(F.broadcast(keys), ["project", "page_title"]).groupBy("wiki", "title", "view_date")
             .agg(views("desktop"), views("mobile")))
    listed = F.array(*[F.struct(F.lit(wiki).alias("wiki"), F.lit(title).alias("title")) for wiki, title in pages])
    days = facts.select("view_date").where("view_date IS NOT NULL").distinct()
    grid = days.select(F.explode(listed.cast("array<struct<wiki:string,title:string>>")).alias("page"), "view_date")
    return (grid.select("page.*", "view_date").join(daily, ["wiki", "title", "view_date"], "left")
            .fillna(0, ["desktop_views", "mobile_views"]))


PAGE_EVENTS_SQL_CTE = f"""
{EVENTS_SQL_CTE}, page_events AS MATERIALIZED (
  SELECT kafka_ts, kafka_partition, kafka_offset, is_edit, json_extract_string(value, '$.type') AS type,
         json_extract_string(value, '$.wiki') AS wiki, json_extract_string(value, '$.user') AS editor,
         json_extract_string(value, '$.title') AS title, json_type(value, '$.title') AS title_type,
         coalesce(TRY_CAST(json_extract(value, '$.bot') AS BOOLEAN), false) AS bot,
         json_extract_string(value, '$.meta.id') AS event_id,
         TRY_CAST(json_extract_string(value, '$.meta.dt') AS TIMESTAMPTZ) AS event_time
  FROM classified WHERE is_valid
), numbered_edits AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS delivery
  FROM page_events WHERE is_edit
), edits_once AS (
  SELECT * FROM numbered_edits WHERE event_id IS NULL OR delivery = 1
)"""

EDIT_BURSTS_SQL = f"""
WITH {PAGE_EVENTS_SQL_CTE}, steps AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER page <= INTERVAL 60 MINUTES THEN 0 ELSE 1 END AS begins
  FROM edits_once WHERE wiki IS NOT NULL AND title IS NOT NULL AND editor IS NOT NULL AND event_time IS NOT NULL AND NOT bot
  WINDOW page AS (PARTITION BY wiki, title ORDER BY event_time)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY wiki, title ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS burst FROM steps
)
SELECT wiki, title, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS edits,
       count(DISTINCT editor) AS editors
FROM numbered GROUP BY wiki, title, burst HAVING count(DISTINCT editor) >= 2
"""

NEW_PAGE_UPTAKE_SQL = f"""
WITH {PAGE_EVENTS_SQL_CTE}, {DATED_LINES_SQL_CTE}, creations AS MATERIALIZED (
  SELECT wiki, title, event_time AS created_at, editor AS creator FROM page_events
  WHERE type = 'new' AND wiki IS NOT NULL AND title_type = 'VARCHAR' AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY wiki, title ORDER BY event_time, kafka_ts, kafka_partition, kafka_offset) = 1
), edited AS (
  SELECT c.wiki, c.title, count(*) AS edits,
         count(DISTINCT CASE WHEN editor IS DISTINCT FROM creator THEN editor END) AS other_editors
  FROM creations c JOIN edits_once e ON e.wiki = c.wiki AND e.title = c.title
   AND event_time >= created_at AND event_time < created_at + INTERVAL 168 HOURS
  GROUP BY ALL
), viewed AS (
  SELECT c.wiki, c.title, sum(view_counts) AS views
  FROM creations c JOIN wiki_sites s ON s.db_name = c.wiki
  JOIN dated_lines d ON d.project IN (s.dump_code, s.mobile_code) AND d.page_title = replace(c.title, ' ', '_')
   AND view_date BETWEEN CAST(created_at AS DATE) AND CAST(created_at AS DATE) + 6
  GROUP BY ALL
)
SELECT wiki, title, created_at, creator, coalesce(edits, 0)::BIGINT AS edits, coalesce(other_editors, 0)::BIGINT AS other_editors,
       coalesce(views, 0)::BIGINT AS views
FROM creations LEFT JOIN edited USING (wiki, title) LEFT JOIN viewed USING (wiki, title)
"""

PAGE_VIEW_HISTORY_SQL = """
WITH pages(wiki, title) AS (VALUES ('enwiki', 'Main Page'), ('enwiki', 'Project:Scratchpad'), ('dewiki', 'Main Page')),
days AS (SELECT DISTINCT view_date FROM pageview_facts WHERE view_date IS NOT NULL),
viewed AS (
  SELECT wiki, title, view_date,
         sum(view_counts) FILTER (WHERE project IN (SELECT dump_code FROM wiki_sites WHERE db_name = wiki)) AS desktop,
         sum(view_counts) FILTER (WHERE project IN (SELECT mobile_code FROM wiki_sites WHERE db_name = wiki)) AS mobile
  FROM pages JOIN pageview_facts ON page_title = replace(title, ' ', '_') GROUP BY ALL
)
SELECT wiki, title, view_date, coalesce(desktop, 0)::BIGINT AS desktop_views, coalesce(mobile, 0)::BIGINT AS mobile_views
FROM pages CROSS JOIN days LEFT JOIN viewed USING (wiki, title, view_date)
"""
