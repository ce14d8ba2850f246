"""The bronze / silver / gold lake: per-table queries and the jobs that write them.

Every query here is a lazy DataFrame over the landed inputs. The ``run_*``
jobs write a range of run dates with one plan per table, overwrite only those
days, empty a processed day that now has no rows, and return rows written per
day. ``refresh_lake`` chains them from the landed inputs to both gold tables.

Layout under a lake root::

    bronze/events        JSON lines, partitioned by run_date and request_region
    bronze/weather       Parquet, partitioned by run_date
    silver/events        Parquet, partitioned by run_date
    silver/weather       Parquet, partitioned by run_date
    gold/vessel_metrics  Parquet, partitioned by run_date
    gold/operational_impact  Parquet, partitioned by run_date
    quarantine/pages     feed pages that could not be landed
    audit/page_events    events landed from each feed page
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ports import PortRules
from tidewater.operators import events as ev
from tidewater.operators import feed
from tidewater.operators import impact as im
from tidewater.operators import landings as ld
from tidewater.operators import metrics as mt
from tidewater.operators import weather as wx
from tidewater.plans.sql_fragments import CURRENT_ROWS, LATEST_WEATHER, SILVER, SILVER_WEATHER, port_of
from tidewater.sources.lake import fetched, present_days, read_days, write_days
from tidewater.sources.tables import LandedInputs

log = logging.getLogger(__name__)

TABLES = {
    "bronze_events": "bronze/events",
    "bronze_weather": "bronze/weather",
    "silver_events": "silver/events",
    "silver_weather": "silver/weather",
    "vessel_metrics": "gold/vessel_metrics",
    "operational_impact": "gold/operational_impact",
    "feed_page_quarantine": "quarantine/pages",
    "page_events": "audit/page_events",
    "event_time_quarantine": "quarantine/event_times",
}

# Bronze events as their JSON lines hold them, with the partition columns.
BRONZE_EVENTS = ("request_id bigint, page_offset bigint, entry_index int, event_id string, payload string, "
                 "run_date date, request_region string")


# ---------------------------------------------------------------- queries

def bronze_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of every feed request that completed without an error page, as raw JSON."""
    return feed.bronze_events(LandedInputs(spark, tables_dir).event_pages)


def bronze_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful weather response per port and day, arrays as received."""
    return wx.bronze_weather(LandedInputs(spark, tables_dir).weather_responses)


def silver_events(spark: SparkSession, tables_dir: str,
                  ingested_at: dt.datetime | None = None) -> DataFrame:
    """Typed 15-column events of the landings in effect, vessel id required."""
    return ev.silver_events(LandedInputs(spark, tables_dir).vessel_events, ingested_at)


def silver_weather(spark: SparkSession, tables_dir: str,
                   ingested_at: dt.datetime | None = None) -> DataFrame:
    """One typed row per port and valid UTC hour of the latest successful responses."""
    return wx.silver_weather(LandedInputs(spark, tables_dir).weather_responses, ingested_at)


def vessel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily port hours, loitering hours and intentional gaps per vessel, active vessels only."""
    return mt.vessel_metrics(ev.silver_events(LandedInputs(spark, tables_dir).vessel_events))


def operational_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loitering at known ports with the waves and wind of the hour it began."""
    t = LandedInputs(spark, tables_dir)
    return im.operational_impact(ev.silver_events(t.vessel_events),
                                 wx.silver_weather(t.weather_responses),
                                 im.ready_days(t.vessel_events, t.weather_responses), t.port_rules)


def ready_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which run dates have both event and weather input."""
    t = LandedInputs(spark, tables_dir)
    return im.ready_days(t.vessel_events, t.weather_responses)


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: events in effect and successful weather documents."""
    t = LandedInputs(spark, tables_dir)
    events = ld.current_landings(t.vessel_events).groupBy("run_date").agg(F.sum("rows").alias("events_landed"))
    docs = (wx.latest_responses(t.weather_responses).groupBy("run_date")
            .agg(F.count_if(F.col("status") == 200).alias("weather_documents")))
    return (events.join(docs, "run_date", "full")
            .select("run_date", F.coalesce("events_landed", F.lit(0)).cast("long").alias("events_landed"),
                    F.coalesce("weather_documents", F.lit(0)).cast("long").alias("weather_documents")))


def landing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested region and day: the landing in effect and how many it replaced."""
    cur = ld.current_landings(LandedInputs(spark, tables_dir).vessel_events)
    return cur.select("request_region", "run_date", F.col("landing_id").alias("current_landing_id"),
                      F.col("landed_at").alias("current_landed_at"),
                      (F.col("landings") - 1).alias("superseded_landings"),
                      F.col("rows").alias("current_rows"))


def page_events_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event columns straight from raw feed pages, quoted values accepted."""
    return feed.page_events_flat(feed.bronze_events(LandedInputs(spark, tables_dir).event_pages))


def feed_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed request: pages, events delivered, distinct events and completion."""
    return feed.feed_page_audit(LandedInputs(spark, tables_dir).event_pages)


def feed_page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed pages that cannot be landed, each with its reason."""
    return feed.feed_page_quarantine(LandedInputs(spark, tables_dir).event_pages)


def feed_vessel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vessel metrics straight from fetched event pages, whatever fetches failed or were repeated."""
    pages = LandedInputs(spark, tables_dir).event_pages
    return mt.vessel_metrics(feed.page_events_flat(feed.bronze_in_effect(pages)))


def feed_operational_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loitering at known ports with the sea state when it began, straight from both feeds' responses."""
    t = LandedInputs(spark, tables_dir)
    silver = feed.page_events_flat(feed.bronze_in_effect(t.event_pages))
    ready = silver.join(t.weather_responses.select("run_date").distinct(), "run_date", "left_semi")
    return im.impact_rows(ready, wx.silver_weather(t.weather_responses), t.port_rules)


# ---------------------------------------------------------------- jobs

def parse_day(value: str | dt.date) -> dt.date:
    """A run date from text; an invalid date raises before anything is written."""
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%d").date()


def day_range(from_date: str | dt.date | None, to_date: str | dt.date | None):
    lo = parse_day(from_date) if from_date is not None else None
    hi = parse_day(to_date) if to_date is not None else None
    if lo and hi and lo > hi:
        raise ValueError(f"from_date {lo} is after to_date {hi}")
    return lo, hi


def in_range(df: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Restrict to run dates in [lo, hi]; the filter reaches the scan as a partition or row-group filter."""
    if lo is not None:
        df = df.where(F.col("run_date") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("run_date") <= F.lit(hi))
    return df


def run_bronze_events(spark: SparkSession, tables_dir: str, lake: str, from_date=None,
                      to_date=None) -> dict[dt.date, int]:
    """Land completed feed requests of the range as JSON lines.

    A day is replaced only where its requests completed with at least one
    event; failed or empty requests leave their old bronze untouched, because
    dynamic overwrite touches only (run_date, request_region) partitions that
    receive rows. Unusable pages are written to the quarantine table.
    """
    lo, hi = day_range(from_date, to_date)
    pages = in_range(LandedInputs(spark, tables_dir).event_pages, lo, hi)
    return land_pages(pages, lake)


def land_pages(pages: DataFrame, lake: str) -> dict[dt.date, int]:
    """Write the events of the fetches in effect to bronze and unusable pages to the quarantine.

    How many events each page brought goes to a table of its own, counted from the bronze just written.
    """
    days = present_days(pages)
    counts = write_days(feed.bronze_in_effect(pages), f"{lake}/{TABLES['bronze_events']}", days, fmt="json",
                        extra_partitions=("request_region",), empty_days=False)
    for day, n in counts.items():
        log.info("bronze events %s: %d events", day, n)
    if landed := [day for day, n in counts.items() if n]:
        bronze = read_days(pages.sparkSession, f"{lake}/{TABLES['bronze_events']}", BRONZE_EVENTS, landed, "json")
        write_days(feed.events_per_page(bronze), f"{lake}/{TABLES['page_events']}", landed)
    write_days(feed.unusable_pages(pages), f"{lake}/{TABLES['feed_page_quarantine']}", days)
    return counts


def run_feed_lake(spark: SparkSession, pages: DataFrame, responses: DataFrame, rules: PortRules,
                  lake: str, ingested_at: dt.datetime | None = None) -> dict[str, dict[dt.date, int]]:
    """Fetched event pages and weather responses through bronze and silver to both gold tables.

    Both inputs may read live services: each is fetched once and saved before anything uses it. Silver events are built from the bronze events just landed. A day whose fetches
    all failed or brought nothing keeps its tables; operational impact also needs a
    weather response of any status for its day.
    """
    pages, responses = fetched(pages, "event-pages"), fetched(responses, "weather-responses")
    written = {"bronze_events": land_pages(pages, lake)}
    landed = [day for day, n in written["bronze_events"].items() if n]
    weather_days = present_days(responses)
    written["bronze_weather"] = write_days(wx.bronze_weather(responses), f"{lake}/{TABLES['bronze_weather']}", weather_days)
    if weather_days:
        written["silver_weather"] = run_silver_weather(spark, lake, weather_days, ingested_at)
    if not landed:
        return written
    bronze = read_days(spark, f"{lake}/{TABLES['bronze_events']}", days=landed, fmt="json", schema=BRONZE_EVENTS)
    written["silver_events"] = write_days(feed.silver_events(bronze, ingested_at),
                                          f"{lake}/{TABLES['silver_events']}", landed)
    written["vessel_metrics"] = run_vessel_metrics(spark, lake, landed)
    ready = sorted(set(landed) & set(weather_days))
    if skipped := sorted(set(landed) ^ set(ready)):
        log.warning("operational impact skipped for days without weather: %s", skipped)
    if ready:
        silver = read_days(spark, f"{lake}/{TABLES['silver_events']}", days=ready)
        weather = read_days(spark, f"{lake}/{TABLES['silver_weather']}", days=ready)
        written["operational_impact"] = write_days(im.impact_rows(silver, weather, rules),
                                                   f"{lake}/{TABLES['operational_impact']}", ready)
    return written


def run_bronze_weather(spark: SparkSession, tables_dir: str, lake: str, from_date=None,
                       to_date=None) -> dict[dt.date, int]:
    """Land the latest successful weather response per port and day; every input day is written."""
    lo, hi = day_range(from_date, to_date)
    responses = in_range(LandedInputs(spark, tables_dir).weather_responses, lo, hi)
    return write_days(wx.bronze_weather(responses), f"{lake}/{TABLES['bronze_weather']}",
                      present_days(responses))


def run_silver_events(spark: SparkSession, tables_dir: str, lake: str, from_date=None, to_date=None,
                      ingested_at: dt.datetime | None = None) -> dict[dt.date, int]:
    lo, hi = day_range(from_date, to_date)
    events = in_range(LandedInputs(spark, tables_dir).vessel_events, lo, hi)
    return write_days(ev.silver_events(events, ingested_at), f"{lake}/{TABLES['silver_events']}",
                      present_days(events))


def run_silver_weather(spark: SparkSession, lake: str, days: list[dt.date],
                       ingested_at: dt.datetime | None = None) -> dict[dt.date, int]:
    """Unnest the bronze weather of ``days``; a day without surviving rows is written empty."""
    bronze = read_days(spark, f"{lake}/{TABLES['bronze_weather']}", days=days)
    return write_days(wx.unnest_weather(bronze, ingested_at), f"{lake}/{TABLES['silver_weather']}", days)


def run_vessel_metrics(spark: SparkSession, lake: str, days: list[dt.date]) -> dict[dt.date, int]:
    silver = read_days(spark, f"{lake}/{TABLES['silver_events']}", days=days)
    return write_days(mt.vessel_metrics(silver), f"{lake}/{TABLES['vessel_metrics']}", days)


def run_operational_impact(spark: SparkSession, tables_dir: str, lake: str,
                           days: list[dt.date]) -> dict[dt.date, int]:
    """Enrich the ready days among ``days``; skipped days keep their old output and are logged."""
    t = LandedInputs(spark, tables_dir)
    ready = in_range(im.ready_days(t.vessel_events, t.weather_responses),
                     min(days) if days else None, max(days) if days else None)
    ready_list = [r.run_date for r in ready.where("ready").select("run_date").collect()
                  if r.run_date in set(days)]
    skipped = sorted(set(days) - set(ready_list))
    if skipped:
        log.warning("operational impact skipped for days missing an input: %s", skipped)
    if not ready_list:
        return {}
    silver = read_days(spark, f"{lake}/{TABLES['silver_events']}", days=ready_list)
    weather = read_days(spark, f"{lake}/{TABLES['silver_weather']}", days=ready_list)
    ready_df = spark.createDataFrame([(d, True) for d in ready_list], "run_date date, ready boolean")
    impact = im.operational_impact(silver, weather, ready_df, t.port_rules)
    return write_days(impact, f"{lake}/{TABLES['operational_impact']}", ready_list)


def run_lake(spark: SparkSession, tables_dir: str, lake: str, from_date=None, to_date=None,
             ingested_at: dt.datetime | None = None) -> dict[str, dict[dt.date, int]]:
    """Landed inputs of a date range through silver to both gold tables.

    One plan per table for the whole range; only days in range are
    overwritten. Returns rows written per table and day.
    """
    from tidewater.session import configure
    configure(spark)
    lo, hi = day_range(from_date, to_date)
    t = LandedInputs(spark, tables_dir)
    weather_days = present_days(in_range(t.weather_responses, lo, hi))
    event_days = present_days(in_range(t.vessel_events, lo, hi))
    written: dict[str, dict[dt.date, int]] = {}
    written["bronze_weather"] = run_bronze_weather(spark, tables_dir, lake, lo, hi)
    written["silver_events"] = run_silver_events(spark, tables_dir, lake, lo, hi, ingested_at)
    written["silver_weather"] = (run_silver_weather(spark, lake, weather_days, ingested_at)
                                 if weather_days else {})
    written["vessel_metrics"] = run_vessel_metrics(spark, lake, event_days) if event_days else {}
    written["operational_impact"] = run_operational_impact(
        spark, tables_dir, lake, sorted(set(event_days) | set(weather_days)))
    return written


def written_report(spark: SparkSession, written: dict[str, dict[dt.date, int]]) -> DataFrame:
    rows = [(table, day, int(n)) for table, per_day in written.items() for day, n in per_day.items()]
    return spark.createDataFrame(rows, "table_name string, run_date date, rows_written bigint")


def refresh_lake(spark: SparkSession, tables_dir: str, lake: str | None = None, from_date=None,
                 to_date=None, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Run a date range through the lake and report rows written per table and day.

    Without ``lake`` the tables go to a new folder under the shared checkpoint
    directory.
    """
    from tidewater.session import fresh_dir
    lake = lake or fresh_dir(spark, "lake")
    return written_report(spark, run_lake(spark, tables_dir, lake, from_date, to_date, ingested_at))


# ---------------------------------------------------------------- reference SQL (DuckDB)

VESSEL_METRICS_SQL = f"""
WITH {SILVER}
SELECT run_date, vessel_id, vessel_name, vessel_type,
       round(sum(port_visit_duration_hrs), 2) AS total_port_hrs,
       round(sum(loitering_duration_hrs), 2) AS total_loitering_hrs,
       count(*) FILTER (WHERE gap_is_intentional) AS intentional_gaps_count
FROM silver GROUP BY run_date, vessel_id, vessel_name, vessel_type
HAVING round(sum(port_visit_duration_hrs), 2) > 0 OR round(sum(loitering_duration_hrs), 2) > 0
    OR count(*) FILTER (WHERE gap_is_intentional) > 0
"""

OPERATIONAL_IMPACT_SQL = f"""
WITH {SILVER}, {SILVER_WEATHER},
ready AS (SELECT DISTINCT run_date FROM vessel_events
          INTERSECT SELECT DISTINCT run_date FROM weather_responses),
ev AS (SELECT s.*, {port_of('s.port_name')} AS port FROM silver s SEMI JOIN ready USING (run_date))
SELECT ev.run_date, ev.vessel_name, ev.port, ev.start_timestamp AS loitering_start,
       ev.loitering_duration_hrs, w.wave_height_m, w.wind_speed_kmh
FROM ev LEFT JOIN silver_weather w
  ON w.run_date = ev.run_date AND w.port_name = ev.port
 AND w.weather_timestamp = date_trunc('hour', ev.start_timestamp)
WHERE ev.port <> 'Outros' AND ev.loitering_duration_hrs > 0
"""

READY_DAYS_SQL = """
WITH e AS (SELECT DISTINCT run_date FROM vessel_events),
     w AS (SELECT DISTINCT run_date FROM weather_responses)
SELECT coalesce(e.run_date, w.run_date) AS run_date, e.run_date IS NOT NULL AS has_events,
       w.run_date IS NOT NULL AS has_weather, e.run_date IS NOT NULL AND w.run_date IS NOT NULL AS ready
FROM e FULL JOIN w USING (run_date)
"""

INGEST_COUNTS_SQL = f"""
WITH {CURRENT_ROWS},
ev AS (SELECT run_date, count(*) AS n FROM cur GROUP BY run_date),
lw AS (SELECT * FROM weather_responses QUALIFY row_number() OVER (
         PARTITION BY run_date, port_name ORDER BY landed_at DESC, landing_id DESC) = 1),
wd AS (SELECT run_date, count(*) FILTER (WHERE status = 200) AS n FROM lw GROUP BY run_date)
SELECT coalesce(ev.run_date, wd.run_date) AS run_date, coalesce(ev.n, 0) AS events_landed,
       coalesce(wd.n, 0) AS weather_documents
FROM ev FULL JOIN wd ON ev.run_date = wd.run_date
"""

LANDING_STATUS_SQL = """
WITH landing AS (
  SELECT request_region, run_date, landing_id, max(landed_at) AS landed_at, count(*) AS n
  FROM vessel_events GROUP BY ALL)
SELECT request_region, run_date, landing_id AS current_landing_id, landed_at AS current_landed_at,
       count(*) OVER (PARTITION BY request_region, run_date) - 1 AS superseded_landings,
       n AS current_rows
FROM landing QUALIFY row_number() OVER (
  PARTITION BY request_region, run_date ORDER BY landed_at DESC, landing_id DESC) = 1
"""

FEED_PAGE_AUDIT_SQL = """
WITH ent AS (
  SELECT request_id, unnest(CASE WHEN json_valid(body) AND json_type(body, '$.entries') = 'ARRAY'
                                 THEN json_extract(body, '$.entries[*]') END) AS e
  FROM event_pages WHERE status = 200),
per AS (SELECT request_id, count(*) AS events,
               count(DISTINCT json_extract_string(e, '$.id')) AS distinct_events
        FROM ent GROUP BY request_id),
head AS (SELECT request_id, any_value(run_date) AS run_date, any_value(request_region) AS request_region,
                count(*) AS pages, bool_or(status <> 200) AS failed
         FROM event_pages GROUP BY request_id)
SELECT h.request_id, h.run_date, h.request_region, h.pages, h.failed,
       coalesce(p.events, 0) AS events, coalesce(p.distinct_events, 0) AS distinct_events,
       NOT h.failed AS complete
FROM head h LEFT JOIN per p USING (request_id)
"""

FEED_PAGE_QUARANTINE_SQL = """
SELECT request_id, page_offset, status,
       CASE WHEN status <> 200 THEN 'http_error'
            WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.entries') IS DISTINCT FROM 'ARRAY' THEN 'no_entries' END AS reason
FROM event_pages
WHERE status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR json_type(body, '$.entries') IS DISTINCT FROM 'ARRAY'
"""

BRONZE_WEATHER_SQL = f"""
WITH {LATEST_WEATHER}
SELECT run_date, port_name, landing_id, hourly FROM latest_resp WHERE status = 200
"""

# Silver tables without their processing-time column, which no other engine can reproduce.
SILVER_EVENTS_SQL = f"""
WITH {SILVER}
SELECT * FROM silver
"""

SILVER_WEATHER_SQL = f"""
WITH {SILVER_WEATHER}
SELECT run_date, port_name, weather_timestamp, wave_height_m, wind_speed_kmh, ocean_current_kmh
FROM silver_weather
"""
