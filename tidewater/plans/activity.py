"""Daily activity, data-quality and port analyses over the events in effect.

"Current rows" are the event rows of the landing in effect for each
(request_region, run_date); "silver rows" are those flattened with a vessel id
(see :mod:`tidewater.operators.events`). Aggregations use partial (map-side)
aggregation so a vessel or anchorage holding a large share of rows does not
concentrate on one task; distinct counts are first reduced to distinct keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidewater.functions.ports import UNKNOWN_PORT
from tidewater.functions.times import parse_instant, utc_date
from tidewater.functions.values import round2
from tidewater.operators import events as ev
from tidewater.operators import landings as ld
from tidewater.operators import metrics as mt
from tidewater.operators.intervals import nearest_rank_percentiles
from tidewater.operators.metrics import VESSEL_KEY, activity_aggregates, is_active
from tidewater.plans.lake import day_range, in_range
from tidewater.plans.sql_fragments import CURRENT_ROWS, SILVER, instant, port_of
from tidewater.sources.tables import LandedInputs

KINDS = ("port_visit", "loitering", "gap")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ld.current_rows(LandedInputs(spark, tables_dir).vessel_events)


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.silver_events(LandedInputs(spark, tables_dir).vessel_events)


def _silver_ported(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = LandedInputs(spark, tables_dir)
    silver = ev.silver_events(t.vessel_events)
    return silver.withColumn("port", t.port_rules.port_of("port_name"))


# ---------------------------------------------------------------- per-day counts

def daily_active_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vessels per run date, overall and per kind (port visit, loitering, gap)."""
    rows = _current(spark, tables_dir).where(F.col("vessel.id").isNotNull())
    per_vessel = (rows.groupBy("run_date", F.col("vessel.id").alias("vessel_id"))
                  .agg(*[F.max((F.col("type") == k).cast("int")).alias(k) for k in KINDS]))
    return (per_vessel.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("vessels"),
                 F.sum(F.coalesce("port_visit", F.lit(0))).cast("long").alias("in_port"),
                 F.sum(F.coalesce("loitering", F.lit(0))).cast("long").alias("loitering"),
                 F.sum(F.coalesce("gap", F.lit(0))).cast("long").alias("dark")))


def event_type_daily_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in effect per run date, one column per kind plus all other kinds."""
    rows = _current(spark, tables_dir)
    known = F.col("type").isin(*KINDS)
    return (rows.groupBy("run_date")
            .agg(*[F.count_if(F.col("type") == k).alias(k) for k in KINDS],
                 F.count_if(F.col("type").isNull() | ~known).alias("other_kind")))


def event_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, counts of events in effect that break basic feed rules."""
    rows = _current(spark, tables_dir)
    start = parse_instant("start")
    end = parse_instant("end")
    negative = ((F.col("port_visit.durationHrs") < 0) | (F.col("loitering.totalTimeHours") < 0)
                | (F.col("gap.durationHours") < 0))
    # Identical rows are grouped first; each check then counts a group as often as it occurs.
    n = F.col("n")
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))

    def rows_with(fault: Column) -> Column:
        return F.sum(F.when(fault, n).otherwise(0))

    return (distinct.groupBy("run_date")
            .agg(F.sum(n).alias("rows"),
                 rows_with(F.col("vessel").isNull() | F.col("vessel.id").isNull()).alias("null_vessel_id"),
                 rows_with(start.isNull()).alias("bad_start"),
                 rows_with(F.col("end").isNull()).alias("null_end"),
                 rows_with(end < start).alias("end_before_start"),
                 rows_with(negative).alias("negative_hours"),
                 rows_with(F.col("type").isNull() | ~F.col("type").isin(*KINDS)).alias("unknown_type"),
                 F.sum(n - 1).alias("repeated_rows")))


def event_time_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in effect whose times cannot be used, with the reason."""
    rows = _current(spark, tables_dir)
    start = parse_instant("start")
    end = parse_instant("end")
    reason = F.when(start.isNull(), F.lit("bad_start")).when(end < start, F.lit("end_before_start"))
    return (rows.select("landing_id", "run_date", F.col("id").alias("event_id"), "start", "end",
                        reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def run_day_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, events starting on that UTC day, before it, after it, or unparseable."""
    rows = _current(spark, tables_dir).where(F.col("vessel.id").isNotNull())
    day = utc_date(parse_instant("start"))
    return (rows.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(day == F.col("run_date")).alias("same_day"),
                 F.count_if(day < F.col("run_date")).alias("before_day"),
                 F.count_if(day > F.col("run_date")).alias("after_day"),
                 F.count_if(day.isNull()).alias("no_start")))


def region_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct vessels per economic zone and run date, from each event's zone list."""
    rows = _current(spark, tables_dir)
    zoned = (rows.select("run_date", F.col("vessel.id").alias("vessel_id"),
                         F.explode(F.array_distinct("eez_ids")).alias("eez_id"))
             .where(F.col("eez_id").isNotNull()))
    return (zoned.groupBy("eez_id", "run_date")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("vessel_id").alias("vessels")))


def vessel_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels seen under more than one exact name, with the names in code-point order."""
    rows = _current(spark, tables_dir).where(F.col("vessel.id").isNotNull() & F.col("vessel.name").isNotNull())
    names = rows.select(F.col("vessel.id").alias("vessel_id"), F.col("vessel.name").alias("name")).distinct()
    return (names.groupBy("vessel_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
            .withColumn("name_count", F.size("names").cast("long"))
            .where(F.col("name_count") >= 2))


# ---------------------------------------------------------------- all deliveries

def anchorage_port_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct anchorage name of all deliveries with its port and row count."""
    t = LandedInputs(spark, tables_dir)
    names = (t.vessel_events.where(F.col("port_visit").isNotNull())
             .groupBy(F.col("port_visit.startAnchorage.name").alias("anchorage_name"))
             .agg(F.count(F.lit(1)).alias("events")))
    return names.select("anchorage_name", t.port_rules.port_of("anchorage_name").alias("port"), "events")


def select_feed_events(spark: SparkSession, tables_dir: str, region: str = "8464",
                       window_start: str = "2025-03-01T00:00:00Z",
                       window_end: str = "2025-05-30T00:00:00Z") -> DataFrame:
    """Port visits, loitering and gaps that start in [window_start, window_end) and touch ``region``."""
    rows = LandedInputs(spark, tables_dir).vessel_events
    start = parse_instant("start")
    lo = F.lit(window_start).cast("timestamp")
    hi = F.lit(window_end).cast("timestamp")
    return (rows.where(F.col("type").isin(*KINDS) & F.array_contains("eez_ids", region))
            .select(F.col("id").alias("event_id"), F.col("type").alias("event_type"),
                    start.alias("start_timestamp"), "run_date", "landing_id", "request_region")
            .where((F.col("start_timestamp") >= lo) & (F.col("start_timestamp") < hi)))


def _plain_zeros(value: Column, kind: T.DataType) -> Column:
    """``value`` with 0.0 for every -0.0 in it."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*[_plain_zeros(value[f.name], f.dataType).alias(f.name) for f in kind])
        return F.when(value.isNotNull(), fields)
    return value + F.lit(0.0) if isinstance(kind, T.DoubleType) else value


def duplicate_event_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered more than once, with landings, days and whether contents differ."""
    rows = LandedInputs(spark, tables_dir).vessel_events.where(F.col("id").isNotNull())
    skip = {"request_region", "run_date", "landing_id", "landed_at"}
    # Digests stand for the contents, which are long. Contents differ exactly when the smallest
    # and greatest digest do. Minus zero and zero are one value, but not one text.
    content = F.struct(*[_plain_zeros(F.col(c), rows.schema[c].dataType).alias(c) for c in rows.columns if c not in skip])
    digest = F.unhex(F.md5(F.to_json(content, {"ignoreNullFields": "false"})))
    return (rows.groupBy(F.col("id").alias("event_id"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 # Distinct counts of two columns would send every row three times.
                 F.size(F.collect_set("landing_id")).cast("long").alias("landings"),
                 F.size(F.collect_set("run_date")).cast("long").alias("run_dates"),
                 (F.min(digest) != F.max(digest)).alias("versions_differ"))
            .where(F.col("deliveries") > 1))


def landing_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing: hours after its run date closed, whether it re-landed a day, and its rows."""
    lands = ld.landings(LandedInputs(spark, tables_dir).vessel_events)
    close = F.timestamp_micros((F.unix_date(F.col("run_date")).cast("long") + 1) * 86_400_000_000)
    order = Window.partitionBy(*ld.REQUEST).orderBy("landed_at", "landing_id")
    return lands.select(
        "landing_id", "request_region", "run_date", "landed_at",
        ((F.unix_micros("landed_at") - F.unix_micros(close)) / 3_600_000_000.0).alias("lateness_hours"),
        (F.row_number().over(order) > 1).alias("relanding"),
        F.col("rows"))


def missing_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region, day) requests with no landing between the first and last run date."""
    events = LandedInputs(spark, tables_dir).vessel_events
    lo, hi = events.agg(F.min("run_date"), F.max("run_date")).first()
    landed = events.select("request_region", "run_date").distinct()
    if lo is None:
        return landed.limit(0)
    # Each region expands to every date of the span; the span is two scalars.
    expected = (events.select("request_region").distinct()
                .select("request_region", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("run_date")))
    return expected.join(landed, ["request_region", "run_date"], "left_anti")


# ---------------------------------------------------------------- silver analyses

def approx_top_anchorages(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Anchorage names holding at least ``share`` of port visits in effect, with their counts.

    Counts are exact (partial aggregation per name), which is within any
    allowed approximation error.
    """
    visits = _current(spark, tables_dir).where(F.col("type") == "port_visit")
    counts = visits.groupBy(F.col("port_visit.startAnchorage.name").alias("anchorage_name")).agg(
        F.count(F.lit(1)).alias("visits_estimate"))
    total = visits.count()
    return (counts.where(F.col("anchorage_name").isNotNull())
            .where(F.col("visits_estimate") >= F.lit(total * share)))


def approx_distinct_vessels_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vessels (HyperLogLog++) and exact events per run date and port."""
    rows = _silver_ported(spark, tables_dir)
    return (rows.groupBy("run_date", "port")
            .agg(F.approx_count_distinct("vessel_id", rsd).alias("vessels_estimate"),
                 F.count(F.lit(1)).alias("events")))


QUANTILES = {"p50_hrs": 0.5, "p90_hrs": 0.9, "p99_hrs": 0.99}


def approx_loitering_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of loitering hours per known port.

    Nearest-rank percentiles for groups of every size: exact, which is within any
    allowed error, and only values near the wanted ranks are ever ordered.
    """
    rows = _silver_ported(spark, tables_dir).where(
        (F.col("port") != UNKNOWN_PORT) & (F.col("loitering_duration_hrs") > 0))
    events = rows.groupBy("port").agg(F.count(F.lit(1)).alias("events"))
    return events.join(nearest_rank_percentiles(rows, ["port"], "loitering_duration_hrs", QUANTILES), "port")


def port_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and known port: visits, visit hours, loitering events and distinct vessels."""
    rows = _silver_ported(spark, tables_dir).where(F.col("port") != UNKNOWN_PORT)
    is_visit = F.col("event_type") == "port_visit"
    return (rows.groupBy("run_date", "port")
            .agg(F.count_if(is_visit).alias("port_visits"),
                 round2(F.sum(F.when(is_visit, F.col("port_visit_duration_hrs")))).alias("port_visit_hrs"),
                 F.count_if(F.col("loitering_duration_hrs") > 0).alias("loitering_events"),
                 F.count_distinct("vessel_id").alias("vessels")))


def flag_activity_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, port and loitering hours by flag and vessel type with every subtotal."""
    rows = _silver(spark, tables_dir)
    return (rows.cube("vessel_flag", "vessel_type")
            .agg((F.grouping("vessel_flag") == 1).alias("all_flags"),
                 (F.grouping("vessel_type") == 1).alias("all_types"),
                 F.count(F.lit(1)).alias("events"),
                 round2(F.sum("port_visit_duration_hrs")).alias("port_hrs"),
                 round2(F.sum("loitering_duration_hrs")).alias("loitering_hrs")))


def port_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday-based) hours per known port, with per-port subtotals and a grand total."""
    rows = (_silver_ported(spark, tables_dir).where(F.col("port") != UNKNOWN_PORT)
            .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("run_date")))))
    return (rows.rollup("port", "week_start")
            .agg((2 - F.grouping("port") - F.grouping("week_start")).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("events"),
                 round2(F.sum("port_visit_duration_hrs")).alias("port_visit_hrs"),
                 round2(F.sum("loitering_duration_hrs")).alias("loitering_hrs")))


def top_loitering_vessels_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vessels with most loitering hours per run date (ties by vessel id)."""
    totals = (_silver(spark, tables_dir).groupBy("run_date", "vessel_id")
              .agg(round2(F.sum("loitering_duration_hrs")).alias("loitering_hrs"))
              .where(F.col("loitering_hrs") > 0))
    # row_number with a rank filter is planned as a per-partition top-k before
    # the shuffle, so a busy day does not move all its vessels to one task.
    order = Window.partitionBy("run_date").orderBy(F.col("loitering_hrs").desc(), F.col("vessel_id"))
    return (totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("run_date", "rank", "vessel_id", "loitering_hrs"))


def vessel_rolling_port_hours(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per vessel and run date: port hours that day and over the trailing ``days`` run dates."""
    daily = (_silver(spark, tables_dir).groupBy("vessel_id", "run_date")
             .agg(F.sum("port_visit_duration_hrs").alias("raw")))
    trailing = (Window.partitionBy("vessel_id").orderBy(F.unix_date("run_date"))
                .rangeBetween(-(days - 1), 0))
    return daily.select("vessel_id", "run_date", round2(F.col("raw")).alias("day_port_hrs"),
                        round2(F.sum("raw").over(trailing)).alias("rolling_7d_port_hrs"))


VESSEL_TYPES = ("cargo", "fishing", "carrier", "tanker", "passenger", "support", "other")


def vessel_type_mix_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vessels visiting each port, one column per vessel type plus other types."""
    rows = _silver_ported(spark, tables_dir).where(F.col("event_type") == "port_visit")
    known = F.col("vessel_type").isin(*VESSEL_TYPES)
    per_vessel = (rows.groupBy("port", "vessel_id")
                  .agg(*[F.max((F.col("vessel_type") == t).cast("int")).alias(t) for t in VESSEL_TYPES],
                       F.max((F.col("vessel_type").isNull() | ~known).cast("int")).alias("other_type")))
    cols = [*VESSEL_TYPES, "other_type"]
    return per_vessel.groupBy("port").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c) for c in cols])


def vessel_metrics_range(spark: SparkSession, tables_dir: str, from_date: str | dt.date | None = None,
                         to_date: str | dt.date | None = None) -> DataFrame:
    """Vessel totals over a run-date range, rounded once at the end."""
    lo, hi = day_range(from_date, to_date)
    t = LandedInputs(spark, tables_dir)
    silver = ev.silver_events(in_range(t.vessel_events, lo, hi))
    return (silver.groupBy(*VESSEL_KEY)
            .agg(F.count_distinct("run_date").alias("days_active"), *activity_aggregates())
            .where(is_active())
            .select(*VESSEL_KEY, "days_active", "total_port_hrs", "total_loitering_hrs",
                    "intentional_gaps_count"))


def loitering_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loitering at known ports over six-hour windows sliding by one hour."""
    rows = _silver_ported(spark, tables_dir).where(
        (F.col("port") != UNKNOWN_PORT) & (F.col("loitering_duration_hrs") > 0)
        & F.col("start_timestamp").isNotNull())
    w = F.window("start_timestamp", "6 hours", "1 hour")
    return (rows.groupBy("port", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("vessel_id").alias("vessels"),
                 round2(F.sum("loitering_duration_hrs")).alias("loitering_hrs"))
            .select("port", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "vessels", "loitering_hrs"))


# ---------------------------------------------------------------- reruns

def metrics_rerun_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily vessel metrics that changed when a day was landed again.

    For run dates where some request has more than one landing, metrics are
    computed from the first landing of every request and from the landing in
    effect. Both versions are stacked and grouped by the vessel key, so null
    names and types compare as equal without a null-safe join, and a vessel
    present in only one version shows as added or removed.
    """
    events = LandedInputs(spark, tables_dir).vessel_events
    rerun_days = (ld.landings(events).groupBy(*ld.REQUEST).agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") > 1).select("run_date").distinct())
    scoped = events.join(F.broadcast(rerun_days), "run_date", "left_semi")
    versions = {"first": ld.first_rows(scoped), "current": ld.current_rows(scoped)}
    stacked = None
    for side, rows in versions.items():
        metrics = mt.vessel_metrics(ev.flatten_events(rows)).withColumn("side", F.lit(side))
        stacked = metrics if stacked is None else stacked.unionByName(metrics)

    def pick(side: str, col: str):
        return F.max(F.when(F.col("side") == side, F.col(col)))

    both = (stacked.groupBy("run_date", *VESSEL_KEY)
            .agg(F.max((F.col("side") == "first").cast("int")).alias("in_first"),
                 F.max((F.col("side") == "current").cast("int")).alias("in_current"),
                 pick("first", "total_port_hrs").alias("first_port_hrs"),
                 pick("current", "total_port_hrs").alias("current_port_hrs"),
                 pick("first", "total_loitering_hrs").alias("first_loitering_hrs"),
                 pick("current", "total_loitering_hrs").alias("current_loitering_hrs"),
                 pick("first", "intentional_gaps_count").alias("first_gaps"),
                 pick("current", "intentional_gaps_count").alias("current_gaps")))
    same = (F.col("first_port_hrs").eqNullSafe(F.col("current_port_hrs"))
            & F.col("first_loitering_hrs").eqNullSafe(F.col("current_loitering_hrs"))
            & F.col("first_gaps").eqNullSafe(F.col("current_gaps")))
    change = (F.when(F.col("in_first") == 0, F.lit("added"))
              .when(F.col("in_current") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (both.where(~((F.col("in_first") == 1) & (F.col("in_current") == 1) & same))
            .select("run_date", *VESSEL_KEY, change.alias("change"), "first_port_hrs", "current_port_hrs",
                    "first_loitering_hrs", "current_loitering_hrs", "first_gaps", "current_gaps"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

METRICS_RERUN_CHANGES_SQL = """
WITH landing AS (
  SELECT request_region, run_date, landing_id, max(landed_at) AS landed_at
  FROM vessel_events GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_region, run_date
                               ORDER BY landed_at, landing_id) AS first_rank,
            row_number() OVER (PARTITION BY request_region, run_date
                               ORDER BY landed_at DESC, landing_id DESC) AS last_rank,
            count(*) OVER (PARTITION BY request_region, run_date) AS n
  FROM landing),
rerun_days AS (SELECT DISTINCT run_date FROM ranked WHERE n > 1),
version AS (
  SELECT 'first' AS side, request_region, run_date, landing_id FROM ranked WHERE first_rank = 1
  UNION ALL
  SELECT 'current', request_region, run_date, landing_id FROM ranked WHERE last_rank = 1),
metrics AS (
  SELECT v.side, e.run_date, e.vessel.id AS vessel_id, e.vessel.name AS vessel_name,
         e.vessel.type AS vessel_type,
         round(sum(e.port_visit.durationHrs), 2) AS port_hrs,
         round(sum(e.loitering.totalTimeHours), 2) AS loitering_hrs,
         count(*) FILTER (WHERE e.gap.intentionalDisabling) AS gaps
  FROM vessel_events e JOIN version v USING (request_region, run_date, landing_id)
  WHERE e.vessel.id IS NOT NULL AND e.run_date IN (SELECT run_date FROM rerun_days)
  GROUP BY ALL
  HAVING port_hrs > 0 OR loitering_hrs > 0 OR gaps > 0),
f AS (SELECT * FROM metrics WHERE side = 'first'),
c AS (SELECT * FROM metrics WHERE side = 'current')
SELECT coalesce(f.run_date, c.run_date) AS run_date, coalesce(f.vessel_id, c.vessel_id) AS vessel_id,
       CASE WHEN f.side IS NULL THEN c.vessel_name ELSE f.vessel_name END AS vessel_name,
       CASE WHEN f.side IS NULL THEN c.vessel_type ELSE f.vessel_type END AS vessel_type,
       CASE WHEN f.side IS NULL THEN 'added' WHEN c.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
       f.port_hrs AS first_port_hrs, c.port_hrs AS current_port_hrs,
       f.loitering_hrs AS first_loitering_hrs, c.loitering_hrs AS current_loitering_hrs,
       f.gaps AS first_gaps, c.gaps AS current_gaps
FROM f FULL JOIN c
  ON f.run_date = c.run_date AND f.vessel_id = c.vessel_id
 AND f.vessel_name IS NOT DISTINCT FROM c.vessel_name AND f.vessel_type IS NOT DISTINCT FROM c.vessel_type
WHERE f.side IS NULL OR c.side IS NULL
   OR f.port_hrs IS DISTINCT FROM c.port_hrs OR f.loitering_hrs IS DISTINCT FROM c.loitering_hrs
   OR f.gaps IS DISTINCT FROM c.gaps
"""

DAILY_ACTIVE_VESSELS_SQL = f"""
WITH {CURRENT_ROWS}
SELECT run_date, count(DISTINCT vessel.id) AS vessels,
       count(DISTINCT vessel.id) FILTER (WHERE type = 'port_visit') AS in_port,
       count(DISTINCT vessel.id) FILTER (WHERE type = 'loitering') AS loitering,
       count(DISTINCT vessel.id) FILTER (WHERE type = 'gap') AS dark
FROM cur WHERE vessel.id IS NOT NULL GROUP BY run_date
"""

EVENT_TYPE_DAILY_PIVOT_SQL = f"""
WITH {CURRENT_ROWS}
SELECT run_date,
       count(*) FILTER (WHERE type = 'port_visit') AS port_visit,
       count(*) FILTER (WHERE type = 'loitering') AS loitering,
       count(*) FILTER (WHERE type = 'gap') AS gap,
       count(*) FILTER (WHERE type IS NULL OR type NOT IN ('port_visit', 'loitering', 'gap')) AS other_kind
FROM cur GROUP BY run_date
"""

PORT_DAILY_ACTIVITY_SQL = f"""
WITH {SILVER},
p AS (SELECT *, {port_of('port_name')} AS port FROM silver)
SELECT run_date, port,
       count(*) FILTER (WHERE event_type = 'port_visit') AS port_visits,
       round(sum(port_visit_duration_hrs) FILTER (WHERE event_type = 'port_visit'), 2) AS port_visit_hrs,
       count(*) FILTER (WHERE loitering_duration_hrs > 0) AS loitering_events,
       count(DISTINCT vessel_id) AS vessels
FROM p WHERE port <> 'Outros' GROUP BY run_date, port
"""

TOP_LOITERING_VESSELS_DAILY_SQL = f"""
WITH {SILVER},
t AS (SELECT run_date, vessel_id, round(sum(loitering_duration_hrs), 2) AS loitering_hrs
      FROM silver GROUP BY run_date, vessel_id)
SELECT run_date, rank, vessel_id, loitering_hrs FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY loitering_hrs DESC, vessel_id) AS rank
  FROM t WHERE loitering_hrs > 0)
WHERE rank <= 10
"""

VESSEL_ROLLING_PORT_HOURS_SQL = f"""
WITH {SILVER},
d AS (SELECT vessel_id, run_date, sum(port_visit_duration_hrs) AS raw FROM silver GROUP BY vessel_id, run_date)
SELECT a.vessel_id, a.run_date, round(a.raw, 2) AS day_port_hrs,
       round((SELECT sum(b.raw) FROM d b WHERE b.vessel_id = a.vessel_id
              AND b.run_date BETWEEN a.run_date - 6 AND a.run_date), 2) AS rolling_7d_port_hrs
FROM d a
"""

LOITERING_SLIDING_WINDOWS_SQL = f"""
WITH {SILVER},
e AS (SELECT *, {port_of('port_name')} AS port FROM silver
      WHERE loitering_duration_hrs > 0 AND start_timestamp IS NOT NULL),
x AS (SELECT e.*, date_trunc('hour', start_timestamp) - to_hours(k) AS window_start
      FROM e, range(0, 6) t(k) WHERE port <> 'Outros')
SELECT port, window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS events,
       count(DISTINCT vessel_id) AS vessels, round(sum(loitering_duration_hrs), 2) AS loitering_hrs
FROM x GROUP BY port, window_start
"""

FLAG_ACTIVITY_CUBE_SQL = f"""
WITH {SILVER}
SELECT vessel_flag, vessel_type, grouping(vessel_flag) = 1 AS all_flags, grouping(vessel_type) = 1 AS all_types,
       count(*) AS events, round(sum(port_visit_duration_hrs), 2) AS port_hrs,
       round(sum(loitering_duration_hrs), 2) AS loitering_hrs
FROM silver GROUP BY CUBE (vessel_flag, vessel_type)
"""

REGION_EVENT_COUNTS_SQL = f"""
WITH {CURRENT_ROWS},
r AS (SELECT row_number() OVER () AS rid, run_date, vessel.id AS vid, eez_ids FROM cur),
z AS (SELECT DISTINCT rid, run_date, vid, eez_id FROM (SELECT rid, run_date, vid, unnest(eez_ids) AS eez_id FROM r))
SELECT eez_id, run_date, count(*) AS events, count(DISTINCT vid) AS vessels
FROM z WHERE eez_id IS NOT NULL GROUP BY eez_id, run_date
"""

DUPLICATE_EVENT_DELIVERIES_SQL = """
SELECT id AS event_id, count(*) AS deliveries, count(DISTINCT landing_id) AS landings,
       count(DISTINCT run_date) AS run_dates,
       count(DISTINCT (type, start, "end", vessel, port_visit, loitering, gap, eez_ids)) > 1 AS versions_differ
FROM vessel_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

RUN_DAY_ALIGNMENT_SQL = f"""
WITH {CURRENT_ROWS},
r AS (SELECT run_date, CAST({instant('start')} AS DATE) AS d FROM cur WHERE vessel.id IS NOT NULL)
SELECT run_date, count(*) AS "rows", count(*) FILTER (WHERE d = run_date) AS same_day,
       count(*) FILTER (WHERE d < run_date) AS before_day, count(*) FILTER (WHERE d > run_date) AS after_day,
       count(*) FILTER (WHERE d IS NULL) AS no_start
FROM r GROUP BY run_date
"""

VESSEL_RENAMES_SQL = f"""
WITH {CURRENT_ROWS}
SELECT vessel.id AS vessel_id, list_sort(list(DISTINCT vessel.name)) AS names,
       count(DISTINCT vessel.name) AS name_count
FROM cur WHERE vessel.id IS NOT NULL AND vessel.name IS NOT NULL
GROUP BY vessel.id HAVING count(DISTINCT vessel.name) >= 2
"""

ANCHORAGE_PORT_MAPPING_SQL = f"""
WITH n AS (SELECT port_visit.startAnchorage.name AS anchorage_name, count(*) AS events
           FROM vessel_events WHERE port_visit IS NOT NULL GROUP BY port_visit.startAnchorage.name)
SELECT anchorage_name, {port_of('anchorage_name')} AS port, events FROM n
"""

LANDING_LATENESS_SQL = """
WITH l AS (SELECT landing_id, request_region, run_date, landed_at, count(*) AS "rows"
           FROM vessel_events GROUP BY landing_id, request_region, run_date, landed_at)
SELECT landing_id, request_region, run_date, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(run_date + 1 AS TIMESTAMP))) / 3600000000.0 AS lateness_hours,
       row_number() OVER (PARTITION BY request_region, run_date ORDER BY landed_at, landing_id) > 1 AS relanding,
       "rows"
FROM l
"""

MISSING_LANDINGS_SQL = """
WITH regions AS (SELECT DISTINCT request_region FROM vessel_events),
span AS (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS d
         FROM vessel_events)
SELECT r.request_region, s.d AS run_date FROM regions r CROSS JOIN span s
WHERE NOT EXISTS (SELECT 1 FROM vessel_events e WHERE e.request_region = r.request_region AND e.run_date = s.d)
"""

PORT_WEEKLY_ROLLUP_SQL = f"""
WITH {SILVER},
p AS (SELECT *, {port_of('port_name')} AS port, CAST(date_trunc('week', run_date) AS DATE) AS week_start
      FROM silver)
SELECT port, week_start, CAST(2 - grouping(port) - grouping(week_start) AS INTEGER) AS level,
       count(*) AS events, round(sum(port_visit_duration_hrs), 2) AS port_visit_hrs,
       round(sum(loitering_duration_hrs), 2) AS loitering_hrs
FROM p WHERE port <> 'Outros' GROUP BY ROLLUP (port, week_start)
"""

VESSEL_TYPE_MIX_BY_PORT_SQL = f"""
WITH {SILVER},
p AS (SELECT *, {port_of('port_name')} AS port FROM silver WHERE event_type = 'port_visit')
SELECT port,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'cargo') AS cargo,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'fishing') AS fishing,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'carrier') AS carrier,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'tanker') AS tanker,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'passenger') AS passenger,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'support') AS support,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type = 'other') AS other,
       count(DISTINCT vessel_id) FILTER (WHERE vessel_type IS NULL OR vessel_type NOT IN
         ('cargo', 'fishing', 'carrier', 'tanker', 'passenger', 'support', 'other')) AS other_type
FROM p GROUP BY port
"""

VESSEL_METRICS_RANGE_SQL = f"""
WITH {SILVER}
SELECT vessel_id, vessel_name, vessel_type, count(DISTINCT run_date) AS days_active,
       round(sum(port_visit_duration_hrs), 2) AS total_port_hrs,
       round(sum(loitering_duration_hrs), 2) AS total_loitering_hrs,
       count(*) FILTER (WHERE gap_is_intentional) AS intentional_gaps_count
FROM silver GROUP BY vessel_id, vessel_name, vessel_type
HAVING round(sum(port_visit_duration_hrs), 2) > 0 OR round(sum(loitering_duration_hrs), 2) > 0
    OR count(*) FILTER (WHERE gap_is_intentional) > 0
"""

EVENT_VALIDATION_REPORT_SQL = f"""
WITH {CURRENT_ROWS},
r AS (SELECT *, {instant('start')} AS s, {instant('"end"')} AS e FROM cur),
checks AS (
  SELECT run_date, count(*) AS "rows",
         count(*) FILTER (WHERE vessel IS NULL OR vessel.id IS NULL) AS null_vessel_id,
         count(*) FILTER (WHERE s IS NULL) AS bad_start,
         count(*) FILTER (WHERE "end" IS NULL) AS null_end,
         count(*) FILTER (WHERE e < s) AS end_before_start,
         count(*) FILTER (WHERE port_visit.durationHrs < 0 OR loitering.totalTimeHours < 0
                          OR gap.durationHours < 0) AS negative_hours,
         count(*) FILTER (WHERE type IS NULL OR type NOT IN ('port_visit', 'loitering', 'gap')) AS unknown_type
  FROM r GROUP BY run_date),
uniq AS (SELECT run_date, count(*) AS n FROM (SELECT DISTINCT * FROM cur) GROUP BY run_date)
SELECT c.*, c."rows" - u.n AS repeated_rows FROM checks c JOIN uniq u USING (run_date)
"""

EVENT_TIME_QUARANTINE_SQL = f"""
WITH {CURRENT_ROWS},
r AS (SELECT landing_id, run_date, id AS event_id, start, "end", {instant('start')} AS s,
             {instant('"end"')} AS e FROM cur)
SELECT landing_id, run_date, event_id, start, "end",
       CASE WHEN s IS NULL THEN 'bad_start' ELSE 'end_before_start' END AS reason
FROM r WHERE s IS NULL OR e < s
"""

SELECT_FEED_EVENTS_SQL = f"""
WITH r AS (SELECT id AS event_id, type AS event_type, {instant('start')} AS start_timestamp, run_date, landing_id,
                  request_region, eez_ids FROM vessel_events)
SELECT event_id, event_type, start_timestamp, run_date, landing_id, request_region FROM r
WHERE event_type IN ('port_visit', 'loitering', 'gap') AND list_contains(eez_ids, '8464')
  AND start_timestamp >= TIMESTAMP '2025-03-01 00:00:00' AND start_timestamp < TIMESTAMP '2025-05-30 00:00:00'
"""
