"""Sea-state analyses and event/weather enrichment.

Weather has one row per port and hour, so it stays small whatever the event
volume; joins against it are equi-joins on (port, hour bucket) and the weather
side is broadcast only when adaptive execution measures it under the run-time
broadcast threshold. Time-range matches (as-of
within three hours, exposure over an event's duration) expand each event into
the few hour buckets it can match instead of pairing events with every
weather row of the port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.ports import UNKNOWN_PORT
from tidewater.functions.times import DAY_MICROS, HOUR_MICROS, floor_hour, hours_between
from tidewater.functions.values import round2
from tidewater.operators import events as ev
from tidewater.operators import impact as im
from tidewater.operators import sequence as sq
from tidewater.operators import weather as wx
from tidewater.operators.intervals import overlapping_pairs
from tidewater.plans.lake import OPERATIONAL_IMPACT_SQL, operational_impact
from tidewater.plans.sql_fragments import LATEST_VERSION, SILVER, SILVER_WEATHER, hourly, port_of
from tidewater.sources.lake import present_days, write_days
from tidewater.sources.tables import LandedInputs

ROUGH_WAVE_M = 2.5

MEASURES = ("wave_height_m", "wind_speed_kmh", "ocean_current_kmh")

# Known ports and the output column of each in the side-by-side pivot.
PIVOT_PORTS = (("Itaqui", "itaqui"), ("Suape", "suape"), ("Santos", "santos"),
               ("Paranagua", "paranagua"), ("Rio Grande", "rio_grande"))


def weather_hourly_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weather row per port and hour across all landings, the latest landing winning."""
    return wx.weather_hourly_upsert(LandedInputs(spark, tables_dir).weather_responses)


def merge_hourly_weather(existing: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Upsert new responses into an hourly table keyed by (port_name, weather_timestamp).

    The existing table keeps the winning landing's ``landed_at``; ties between
    the table and new rows resolve exactly as in a full rebuild.
    """
    rows = wx.hourly_rows(responses.where(F.col("status") == 200),
                          keep=("port_name", "landing_id", "landed_at"))
    cols = ["port_name", "weather_timestamp", *MEASURES, "landing_id", "landed_at", "pos"]
    both = rows.select(*cols) if existing is None else existing.select(*cols).unionByName(rows.select(*cols))
    return (both.groupBy("port_name", "weather_timestamp")
            .agg(F.max_by(F.struct(*MEASURES, "landing_id", "landed_at", "pos"),
                          F.struct("landed_at", "landing_id", "pos")).alias("w"))
            .select("port_name", "weather_timestamp", "w.*"))


def weather_hourly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free hourly series per port, missing hours and values interpolated linearly in time."""
    hourly = wx.weather_hourly_upsert(LandedInputs(spark, tables_dir).weather_responses)
    span = hourly.groupBy("port_name").agg(F.min("weather_timestamp").alias("lo"),
                                           F.max("weather_timestamp").alias("hi"))
    first = floor_hour(F.col("lo") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    whole = span.withColumns({"first": first, "last": floor_hour(F.col("hi"))}).where("first <= last")
    grid = whole.select("port_name", F.lit(True).alias("_whole"),
                        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("weather_timestamp"))
    # Values between whole hours are known points too; their own rows go at the end.
    rows = grid.join(hourly.withColumn("_row", F.lit(True)), ["port_name", "weather_timestamp"], "full")
    rows = rows.select("*", *[F.col(m).alias(f"_raw_{m}") for m in MEASURES])
    t = F.unix_micros("weather_timestamp")
    before = Window.partitionBy("port_name").orderBy("weather_timestamp").rowsBetween(Window.unboundedPreceding, 0)
    # Backwards from the end, so that each row is added to the frame once.
    after = (Window.partitionBy("port_name").orderBy(F.desc("weather_timestamp"))
             .rowsBetween(Window.unboundedPreceding, 0))
    out = rows
    for m in MEASURES:
        known = F.when(F.col(m).isNotNull(), F.struct(t.alias("t"), F.col(m).alias("v")))
        prev = F.last(known, ignorenulls=True).over(before)
        nxt = F.last(known, ignorenulls=True).over(after)
        out = out.withColumn(f"_p_{m}", prev).withColumn(f"_n_{m}", nxt)
    for m in MEASURES:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        span_us = n["t"] - p["t"]
        interp = F.when(span_us == 0, p["v"]).otherwise(p["v"] + (n["v"] - p["v"]) * (t - p["t"]) / span_us)
        out = out.withColumn(m, F.coalesce(F.col(m), interp))
    # A measure is taken as is only from a row at that hour holding a value.
    as_is = F.coalesce(F.col("_row"), F.lit(False))
    for m in MEASURES:
        as_is = as_is & F.col(f"_raw_{m}").isNotNull()
    return out.where("_whole").select("port_name", "weather_timestamp", *MEASURES, (~as_is).alias("filled"))


def rough_sea_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of rough sea per port, with the ships that arrived and those that waited there meanwhile.

    A spell ends with the first hour that is calmer, unknown or missing.
    """
    t = LandedInputs(spark, tables_dir)
    in_time = Window.partitionBy("port_name").orderBy("weather_timestamp")
    hour, micro = F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 MICROSECOND")
    goes_on = (F.lag("rough").over(in_time)
               & (F.lag("weather_timestamp").over(in_time) >= F.col("weather_timestamp") - hour))
    spells = (wx.weather_hourly_upsert(t.weather_responses)
              .withColumn("rough", F.coalesce(F.col("wave_height_m") >= ROUGH_WAVE_M, F.lit(False)))
              .withColumn("begins", F.col("rough") & ~F.coalesce(goes_on, F.lit(False)))
              .withColumn("spell", F.sum(F.col("begins").cast("int")).over(in_time)).where("rough")
              .groupBy(F.col("port_name").alias("port"), "spell")
              .agg(F.min("weather_timestamp").alias("episode_start"),
                   (F.max("weather_timestamp") + hour).alias("episode_end"),
                   F.count("*").alias("rough_hours"), F.max("wave_height_m").alias("peak_wave_m"),
                   F.max("wind_speed_kmh").alias("peak_wind_kmh")))
    # What an event adds to a spell: an arrival is a moment, waiting lasts from start to end.
    start, end = F.col("start_timestamp"), F.col("end_timestamp")
    arrival = F.when(F.col("event_type") == "port_visit",
                     F.struct(F.lit(True).alias("arrives"), start.alias("since"), (start + micro).alias("until")))
    waiting = F.when((F.col("loitering_duration_hrs") > 0) & (end > start),
                     F.struct(F.lit(False).alias("arrives"), start.alias("since"), end.alias("until")))
    ships = (ev.event_versions(t.vessel_events).where("vessel_id IS NOT NULL")
             .select("vessel_id", t.port_rules.port_of("port_name", unknown=None).alias("port"),
                     F.explode(F.array(arrival, waiting)).alias("s"))
             .where("port IS NOT NULL AND s.since IS NOT NULL").select("port", "vessel_id", "s.*"))
    met = (overlapping_pairs(spells.select("port", "spell", "episode_start", "episode_end"), ships, "port",
                             "episode_start", "episode_end", "since", "until")
           .groupBy("port", "spell")
           .agg(F.count_if("arrives").alias("arrivals"),
                F.count_distinct(F.when(~F.col("arrives"), F.col("vessel_id"))).alias("waiting_vessels")))
    return (spells.join(met, ["port", "spell"], "left").drop("spell")
            .fillna(0, ["arrivals", "waiting_vessels"]))


def wave_height_port_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly wave height at the known ports side by side, one column per port."""
    hourly = wx.weather_hourly_upsert(LandedInputs(spark, tables_dir).weather_responses)
    return hourly.groupBy("weather_timestamp").agg(
        *[F.max(F.when(F.col("port_name") == port, F.col("wave_height_m"))).alias(col)
          for port, col in PIVOT_PORTS])


def port_weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sea state per port: hours observed, maximum and mean wave height and wind."""
    silver = wx.silver_weather(LandedInputs(spark, tables_dir).weather_responses)
    return (silver.groupBy("run_date", "port_name")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.max("wave_height_m").alias("max_wave_m"), F.avg("wave_height_m").alias("avg_wave_m"),
                 F.max("wind_speed_kmh").alias("max_wind_kmh"), F.avg("wind_speed_kmh").alias("avg_wind_kmh")))


def weather_hour_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known port and run date: latest status, valid hours, missing hours and responses."""
    t = LandedInputs(spark, tables_dir)
    responses = t.weather_responses
    days = present_days(responses)
    grid = t.ports.select("port_name", F.explode(F.array(*[F.lit(d) for d in days])).alias("run_date"))
    latest = wx.latest_responses(responses).select("run_date", "port_name", "status", "responses")
    hours = (wx.silver_weather(responses).groupBy("run_date", "port_name")
             .agg(F.count_distinct("weather_timestamp").alias("valid_hours")))
    valid = F.coalesce("valid_hours", F.lit(0)).cast("long")
    return (grid.join(latest, ["run_date", "port_name"], "left")
            .join(hours, ["run_date", "port_name"], "left")
            .select("run_date", "port_name", "status", valid.alias("valid_hours"),
                    (F.lit(24) - valid).alias("missing_hours"),
                    F.coalesce("responses", F.lit(0)).cast("long").alias("responses")))


def sea_state(wave: str = "wave_height_m"):
    """'calm' below 1 m, 'moderate' below 2.5 m, 'rough' from 2.5 m, 'unknown' when null."""
    w = F.col(wave)
    return (F.when(w.isNull(), "unknown").when(w < 1.0, "calm").when(w < 2.5, "moderate")
            .otherwise("rough"))


def impact_by_sea_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loitering at known ports broken down by the wave height when it began."""
    impact = operational_impact(spark, tables_dir)
    return (impact.groupBy("port", sea_state().alias("sea_state"))
            .agg(F.count(F.lit(1)).alias("events"),
                 round2(F.sum("loitering_duration_hrs")).alias("loitering_hrs"),
                 F.avg("wind_speed_kmh").alias("avg_wind_kmh")))


def impact_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and port: impact rows, rows with weather, rows without a start, and coverage."""
    impact = operational_impact(spark, tables_dir)
    return (impact.groupBy("run_date", "port")
            .agg(F.count(F.lit(1)).alias("impact_rows"),
                 F.count_if(F.col("wave_height_m").isNotNull() | F.col("wind_speed_kmh").isNotNull())
                 .alias("with_weather"),
                 F.count_if(F.col("loitering_start").isNull()).alias("null_start"))
            .withColumn("coverage", F.col("with_weather") / F.col("impact_rows")))


def port_arrival_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port visits at known ports with the waves and wind of the hour the visit began."""
    t = LandedInputs(spark, tables_dir)
    ready = im.ready_days(t.vessel_events, t.weather_responses).where("ready").select("run_date")
    visits = (im.with_port(ev.silver_events(t.vessel_events).join(ready, "run_date", "left_semi"),
                           t.port_rules)
              .where((F.col("event_type") == "port_visit") & (F.col("port") != UNKNOWN_PORT)))
    joined = im.join_start_hour_weather(visits, wx.silver_weather(t.weather_responses))
    return joined.select("run_date", "event_id", "vessel_id", "port", F.col("start_timestamp").alias("arrival"),
                         "port_visit_duration_hrs", "wave_height_m", "wind_speed_kmh")


def run_port_arrival_weather(spark: SparkSession, tables_dir: str, root: str) -> dict:
    """Write the port visits with their weather, partitioned by run_date; every day with both inputs is replaced."""
    t = LandedInputs(spark, tables_dir)
    ready = im.ready_days(t.vessel_events, t.weather_responses).where("ready")
    return write_days(port_arrival_weather(spark, tables_dir), root, present_days(ready))


def impact_weather_asof(spark: SparkSession, tables_dir: str, within_hours: int = 3) -> DataFrame:
    """Loitering at known ports with the latest weather hour at or before its start, within a limit.

    Distinct (port, start) keys are matched once against the hour buckets they
    can reach, then joined back, so repeated events share one lookup.
    """
    t = LandedInputs(spark, tables_dir)
    events = (im.known_port_loitering(ev.silver_events(t.vessel_events), t.port_rules)
              .where(F.col("start_timestamp").isNotNull()))
    hourly = wx.weather_hourly_upsert(t.weather_responses).select(
        F.col("port_name").alias("port"), "weather_timestamp", "wave_height_m", "wind_speed_kmh",
        floor_hour("weather_timestamp").alias("_bucket"))
    keys = events.select("port", "start_timestamp").distinct()
    lo = F.unix_micros("start_timestamp") - within_hours * HOUR_MICROS
    reach = keys.withColumn("_bucket", F.explode(F.sequence(
        floor_hour(F.timestamp_micros(lo)), floor_hour("start_timestamp"), F.expr("INTERVAL 1 HOUR"))))
    matches = (reach.join(hourly, ["port", "_bucket"])
               .where((F.col("weather_timestamp") <= F.col("start_timestamp"))
                      & (F.unix_micros("weather_timestamp") >= lo))
               .groupBy("port", "start_timestamp")
               .agg(F.max_by(F.struct("weather_timestamp", "wave_height_m", "wind_speed_kmh"),
                             F.col("weather_timestamp")).alias("w")))
    return (events.join(matches, ["port", "start_timestamp"], "left")
            .select("run_date", "event_id", "vessel_name", "port",
                    F.col("start_timestamp").alias("loitering_start"), F.col("w.weather_timestamp"),
                    F.col("w.wave_height_m"), F.col("w.wind_speed_kmh")))


def loitering_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst waves and wind over each loitering event's duration at a known port."""
    t = LandedInputs(spark, tables_dir)
    events = (ev.event_versions(t.vessel_events)
              .where((F.col("loitering_duration_hrs") > 0) & F.col("start_timestamp").isNotNull()
                     & F.col("end_timestamp").isNotNull() & (F.col("end_timestamp") >= F.col("start_timestamp")))
              .withColumn("port", t.port_rules.port_of("port_name"))
              .where(F.col("port") != UNKNOWN_PORT)
              .select("event_id", "port", F.col("start_timestamp").alias("loitering_start"),
                      F.col("end_timestamp").alias("loitering_end")))
    hourly = wx.weather_hourly_upsert(t.weather_responses).select(
        F.col("port_name").alias("port"), "weather_timestamp", "wave_height_m", "wind_speed_kmh",
        floor_hour("weather_timestamp").alias("_bucket"))
    # Hours outside the weather's own span cannot match; clipping to it keeps
    # the expansion of very long (or malformed) events bounded.
    w_lo, w_hi = hourly.agg(F.min("_bucket"), F.max("_bucket")).first()
    if w_lo is None:
        return events.select("event_id", "port", "loitering_start", "loitering_end",
                             F.lit(0).cast("long").alias("hours_covered"),
                             F.lit(None).cast("double").alias("max_wave_m"),
                             F.lit(None).cast("double").alias("max_wind_kmh"))
    first = F.greatest(floor_hour("loitering_start"), F.lit(w_lo))
    last = F.least(floor_hour("loitering_end"), F.lit(w_hi))
    reach = (events.where(first <= last)
             .select("event_id", "port", "loitering_start", "loitering_end",
                     F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("_bucket")))
    matched = (reach.join(hourly, ["port", "_bucket"])
               .where((F.col("weather_timestamp") >= floor_hour("loitering_start"))
                      & (F.col("weather_timestamp") <= F.col("loitering_end")))
               .groupBy("event_id")
               .agg(F.count(F.lit(1)).alias("hours_covered"), F.max("wave_height_m").alias("max_wave_m"),
                    F.max("wind_speed_kmh").alias("max_wind_kmh")))
    return (events.join(matched, "event_id", "left")
            .select("event_id", "port", "loitering_start", "loitering_end",
                    F.coalesce("hours_covered", F.lit(0)).cast("long").alias("hours_covered"),
                    "max_wave_m", "max_wind_kmh"))



def berth_waiting_weather(spark: SparkSession, tables_dir: str, hours_before: int = 24) -> DataFrame:
    """Port visits at known ports with the loitering that preceded them and the sea meanwhile.

    For every port visit (latest version of each event) at a known port: the
    same vessel's loitering events that ended within ``hours_before`` hours
    before arrival (count and rounded hours: time spent waiting at anchor), and
    the worst waves and wind at that port over the hours before arrival -
    whether rough seas held ships back. Loitering is matched by a join on
    (vessel, UTC day of its end) against the one or two days each waiting
    window touches, so no pairs beyond the window form; each visit expands to
    at most ``hours_before + 1`` port-hours for the weather join.
    """
    t = LandedInputs(spark, tables_dir)
    versions = ev.event_versions(t.vessel_events)
    span = hours_before * HOUR_MICROS
    visits = (versions.where((F.col("event_type") == "port_visit") & F.col("vessel_id").isNotNull()
                             & F.col("start_timestamp").isNotNull())
              .select("event_id", "vessel_id", t.port_rules.port_of("port_name").alias("port"),
                      F.col("start_timestamp").alias("arrival"))
              .where(F.col("port") != UNKNOWN_PORT))
    window_start = F.timestamp_micros(F.unix_micros("arrival") - F.lit(span))
    days = visits.select("event_id", "vessel_id", "arrival", F.explode(F.sequence(
        F.floor(F.unix_micros(window_start) / DAY_MICROS), F.floor(F.unix_micros("arrival") / DAY_MICROS))).alias("_day"))
    loitering = (versions.where((F.col("loitering_duration_hrs") > 0) & F.col("vessel_id").isNotNull()
                                & F.col("end_timestamp").isNotNull())
                 .select("vessel_id", F.col("end_timestamp").alias("_end"),
                         F.col("loitering_duration_hrs").alias("_hrs"),
                         F.floor(F.unix_micros("end_timestamp") / DAY_MICROS).alias("_day")))
    waiting = (days.join(loitering, ["vessel_id", "_day"])
               .where((F.unix_micros("_end") >= F.unix_micros("arrival") - F.lit(span))
                      & (F.col("_end") <= F.col("arrival")))
               .groupBy("event_id").agg(F.count(F.lit(1)).alias("waiting_events"),
                                        round2(F.sum("_hrs")).alias("waiting_hrs")))
    hours = visits.select("event_id", "port", F.explode(F.sequence(
        floor_hour(window_start), floor_hour("arrival"), F.expr("INTERVAL 1 HOUR"))).alias("weather_timestamp"))
    weather = wx.weather_hourly_upsert(t.weather_responses).select(
        F.col("port_name").alias("port"), "weather_timestamp", "wave_height_m", "wind_speed_kmh")
    sea = (hours.join(weather, ["port", "weather_timestamp"])
           .groupBy("event_id").agg(F.max("wave_height_m").alias("max_wave_before_m"),
                                    F.max("wind_speed_kmh").alias("max_wind_before_kmh")))
    return (visits.join(waiting, "event_id", "left").join(sea, "event_id", "left")
            .select("event_id", "vessel_id", "port", "arrival",
                    F.coalesce("waiting_events", F.lit(0)).cast("long").alias("waiting_events"),
                    "waiting_hrs", "max_wave_before_m", "max_wind_before_kmh"))

def weather_waiting_effect(spark: SparkSession, tables_dir: str, hours_before: int = 24) -> DataFrame:
    """Waiting at anchor before berthing per known port and sea-state band of the day before.

    Port visits from ``berth_waiting_weather`` are grouped by port and by the
    band of the worst wave height in the ``hours_before`` hours before arrival
    ('unknown' when no weather hour matched). Per group: visits, visits that
    waited (loitering ended in the window), the share that waited, mean waiting
    hours over all visits (a visit without waiting counts 0) and over waiting
    visits only. A rough-sea band with longer waits suggests weather held ships
    back. The groups are few; partial aggregation keeps a hot port cheap.
    """
    visits = berth_waiting_weather(spark, tables_dir, hours_before)
    waited = F.col("waiting_events") > 0
    return (visits.groupBy("port", sea_state("max_wave_before_m").alias("sea_state"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_if(waited).alias("visits_waiting"),
                 F.avg(F.coalesce("waiting_hrs", F.lit(0.0))).alias("mean_waiting_hrs"),
                 F.avg(F.when(waited, F.col("waiting_hrs"))).alias("mean_hrs_when_waiting"))
            .withColumn("waiting_share", F.col("visits_waiting") / F.col("visits")))

def port_call_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel's port calls in order, with the passage to the next call and the sea at both ends.

    One row per port visit (latest version of each event) with a vessel and a
    start: its place in the vessel's sequence of calls (1 for the first, by
    start then event id), the next call's event, port and start, the hours at
    sea from this call's end to the next call's start, and the waves and wind
    of the departure hour at this port and of the arrival hour at the next one
    (from the upserted hourly weather; null when that port or hour has none).
    The last call of a vessel has no next call; hours at sea are negative when
    the next call starts before this one ends (overlapping records). The ordering runs per (vessel,
    UTC day) with the edges carried across days, so a vessel with a large share
    of all calls is not held by one task.
    """
    t = LandedInputs(spark, tables_dir)
    visits = (ev.event_versions(t.vessel_events)
              .where((F.col("event_type") == "port_visit") & F.col("vessel_id").isNotNull()
                     & F.col("start_timestamp").isNotNull())
              .select("event_id", "vessel_id", t.port_rules.port_of("port_name").alias("port"),
                      "start_timestamp", "end_timestamp", F.lit(1).alias("_one")))
    chained = sq.next_row(visits, "vessel_id", "start_timestamp", ["event_id"],
                          ["event_id", "port", "start_timestamp"], prefix="next_", keep_buckets=True)
    numbered = sq.running_sum(chained, "vessel_id", "start_timestamp", ["event_id"], "_one", "call_number")
    weather = (wx.weather_hourly_upsert(t.weather_responses).select(
        F.col("port_name").alias("_wport"), F.col("weather_timestamp").alias("_whour"),
        "wave_height_m", "wind_speed_kmh"))
    dep = weather.select("_wport", "_whour", F.col("wave_height_m").alias("departure_wave_m"),
                         F.col("wind_speed_kmh").alias("departure_wind_kmh"))
    arr = weather.select(F.col("_wport").alias("_aport"), F.col("_whour").alias("_ahour"),
                         F.col("wave_height_m").alias("arrival_wave_m"),
                         F.col("wind_speed_kmh").alias("arrival_wind_kmh"))
    joined = (numbered
              .join(dep, (F.col("port") == F.col("_wport")) & (floor_hour("end_timestamp") == F.col("_whour")), "left")
              .join(arr, (F.col("next_port") == F.col("_aport"))
                    & (floor_hour("next_start_timestamp") == F.col("_ahour")), "left"))
    return joined.select(
        "vessel_id", F.col("call_number").cast("long").alias("call_number"), "event_id", "port",
        F.col("start_timestamp").alias("arrival"), F.col("end_timestamp").alias("departure"),
        "next_event_id", "next_port", F.col("next_start_timestamp").alias("next_arrival"),
        round2(hours_between("next_start_timestamp", "end_timestamp")).alias("hours_at_sea"),
        "departure_wave_m", "departure_wind_kmh", "arrival_wave_m", "arrival_wind_kmh")

# ---------------------------------------------------------------- reference SQL (DuckDB)

UPSERT = hourly("h", "port_name, landing_id, landed_at", "weather_responses") + """,
up AS (
  SELECT port_name, weather_timestamp, wave_height_m, wind_speed_kmh, ocean_current_kmh, landing_id
  FROM h QUALIFY row_number() OVER (PARTITION BY port_name, weather_timestamp
                                    ORDER BY landed_at DESC, landing_id DESC, pos DESC) = 1)"""

WEATHER_HOURLY_UPSERT_SQL = f"""
WITH {UPSERT}
SELECT * FROM up
"""

IMPACT_WEATHER_ASOF_SQL = f"""
WITH {SILVER}, {UPSERT},
e AS (
  SELECT row_number() OVER () AS rid, *
  FROM (SELECT s.*, {port_of('s.port_name')} AS port FROM silver s)
  WHERE port <> 'Outros' AND loitering_duration_hrs > 0 AND start_timestamp IS NOT NULL)
SELECT e.run_date, e.event_id, e.vessel_name, e.port, e.start_timestamp AS loitering_start,
       w.weather_timestamp, w.wave_height_m, w.wind_speed_kmh
FROM e LEFT JOIN up w
  ON w.port_name = e.port AND w.weather_timestamp <= e.start_timestamp
 AND w.weather_timestamp >= e.start_timestamp - INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY e.rid ORDER BY w.weather_timestamp DESC NULLS LAST) = 1
"""

LOITERING_WEATHER_EXPOSURE_SQL = f"""
WITH {LATEST_VERSION}, {UPSERT},
e AS (
  SELECT event_id, {port_of('port_name')} AS port, start_timestamp, end_timestamp FROM lev
  WHERE loitering_duration_hrs > 0 AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
    AND end_timestamp >= start_timestamp)
SELECT e.event_id, e.port, e.start_timestamp AS loitering_start, e.end_timestamp AS loitering_end,
       count(w.weather_timestamp) AS hours_covered, max(w.wave_height_m) AS max_wave_m,
       max(w.wind_speed_kmh) AS max_wind_kmh
FROM e LEFT JOIN up w
  ON w.port_name = e.port
 AND w.weather_timestamp BETWEEN date_trunc('hour', e.start_timestamp) AND e.end_timestamp
WHERE e.port <> 'Outros'
GROUP BY e.event_id, e.port, e.start_timestamp, e.end_timestamp
"""

PORT_ARRIVAL_WEATHER_SQL = f"""
WITH {SILVER}, {SILVER_WEATHER},
ready AS (SELECT DISTINCT run_date FROM vessel_events
          INTERSECT SELECT DISTINCT run_date FROM weather_responses),
ev AS (SELECT s.*, {port_of('s.port_name')} AS port FROM silver s SEMI JOIN ready USING (run_date))
SELECT ev.run_date, ev.event_id, ev.vessel_id, ev.port, ev.start_timestamp AS arrival,
       ev.port_visit_duration_hrs, w.wave_height_m, w.wind_speed_kmh
FROM ev LEFT JOIN silver_weather w
  ON w.run_date = ev.run_date AND w.port_name = ev.port
 AND w.weather_timestamp = date_trunc('hour', ev.start_timestamp)
WHERE ev.port <> 'Outros' AND ev.event_type = 'port_visit'
"""

PORT_WEATHER_DAILY_SQL = f"""
WITH {SILVER_WEATHER}
SELECT run_date, port_name, count(*) AS hours,
       max(wave_height_m) AS max_wave_m, avg(wave_height_m) AS avg_wave_m,
       max(wind_speed_kmh) AS max_wind_kmh, avg(wind_speed_kmh) AS avg_wind_kmh
FROM silver_weather GROUP BY run_date, port_name
"""

WEATHER_HOURLY_FILLED_SQL = f"""
WITH {UPSERT},
span AS (SELECT port_name, min(weather_timestamp) AS lo, max(weather_timestamp) AS hi FROM up GROUP BY port_name),
grid AS (SELECT port_name, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS weather_timestamp FROM span),
g AS (SELECT grid.port_name, grid.weather_timestamp, u.wave_height_m AS w, u.wind_speed_kmh AS k,
             u.ocean_current_kmh AS c, u.port_name IS NOT NULL AS has_row
      FROM grid LEFT JOIN up u USING (port_name, weather_timestamp)),
n AS (
  SELECT *,
         last_value(w IGNORE NULLS) OVER back AS w_v0,
         last_value(CASE WHEN w IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER back AS w_t0,
         first_value(w IGNORE NULLS) OVER ahead AS w_v1,
         first_value(CASE WHEN w IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER ahead AS w_t1,
         last_value(k IGNORE NULLS) OVER back AS k_v0,
         last_value(CASE WHEN k IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER back AS k_t0,
         first_value(k IGNORE NULLS) OVER ahead AS k_v1,
         first_value(CASE WHEN k IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER ahead AS k_t1,
         last_value(c IGNORE NULLS) OVER back AS c_v0,
         last_value(CASE WHEN c IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER back AS c_t0,
         first_value(c IGNORE NULLS) OVER ahead AS c_v1,
         first_value(CASE WHEN c IS NOT NULL THEN weather_timestamp END IGNORE NULLS) OVER ahead AS c_t1
  FROM g
  WINDOW back AS (PARTITION BY port_name ORDER BY weather_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         ahead AS (PARTITION BY port_name ORDER BY weather_timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT port_name, weather_timestamp,
       coalesce(w, CASE WHEN w_t1 = w_t0 THEN w_v0 ELSE w_v0 + (w_v1 - w_v0)
                * (epoch_us(weather_timestamp) - epoch_us(w_t0)) / (epoch_us(w_t1) - epoch_us(w_t0)) END) AS wave_height_m,
       coalesce(k, CASE WHEN k_t1 = k_t0 THEN k_v0 ELSE k_v0 + (k_v1 - k_v0)
                * (epoch_us(weather_timestamp) - epoch_us(k_t0)) / (epoch_us(k_t1) - epoch_us(k_t0)) END) AS wind_speed_kmh,
       coalesce(c, CASE WHEN c_t1 = c_t0 THEN c_v0 ELSE c_v0 + (c_v1 - c_v0)
                * (epoch_us(weather_timestamp) - epoch_us(c_t0)) / (epoch_us(c_t1) - epoch_us(c_t0)) END) AS ocean_current_kmh,
       NOT (has_row AND w IS NOT NULL AND k IS NOT NULL AND c IS NOT NULL) AS filled
FROM n
"""

WAVE_HEIGHT_PORT_PIVOT_SQL = f"""
WITH {UPSERT}
SELECT weather_timestamp,
       max(wave_height_m) FILTER (WHERE port_name = 'Itaqui') AS itaqui,
       max(wave_height_m) FILTER (WHERE port_name = 'Suape') AS suape,
       max(wave_height_m) FILTER (WHERE port_name = 'Santos') AS santos,
       max(wave_height_m) FILTER (WHERE port_name = 'Paranagua') AS paranagua,
       max(wave_height_m) FILTER (WHERE port_name = 'Rio Grande') AS rio_grande
FROM up GROUP BY weather_timestamp
"""

WEATHER_HOUR_COMPLETENESS_SQL = f"""
WITH {SILVER_WEATHER},
days AS (SELECT DISTINCT run_date FROM weather_responses),
grid AS (SELECT d.run_date, p.port_name FROM days d CROSS JOIN ports p),
last_status AS (SELECT run_date, port_name, status FROM weather_responses QUALIFY row_number() OVER (
                  PARTITION BY run_date, port_name ORDER BY landed_at DESC, landing_id DESC) = 1),
counts AS (SELECT run_date, port_name, count(*) AS responses FROM weather_responses GROUP BY run_date, port_name),
valid AS (SELECT run_date, port_name, count(DISTINCT weather_timestamp) AS v FROM silver_weather
          GROUP BY run_date, port_name)
SELECT g.run_date, g.port_name, l.status, coalesce(v.v, 0) AS valid_hours, 24 - coalesce(v.v, 0) AS missing_hours,
       coalesce(c.responses, 0) AS responses
FROM grid g LEFT JOIN last_status l USING (run_date, port_name) LEFT JOIN counts c USING (run_date, port_name)
LEFT JOIN valid v USING (run_date, port_name)
"""

IMPACT_BY_SEA_STATE_SQL = f"""
WITH impact AS ({OPERATIONAL_IMPACT_SQL})
SELECT port, CASE WHEN wave_height_m IS NULL THEN 'unknown' WHEN wave_height_m < 1.0 THEN 'calm'
                  WHEN wave_height_m < 2.5 THEN 'moderate' ELSE 'rough' END AS sea_state,
       count(*) AS events, round(sum(loitering_duration_hrs), 2) AS loitering_hrs, avg(wind_speed_kmh) AS avg_wind_kmh
FROM impact GROUP BY ALL
"""

IMPACT_WEATHER_COVERAGE_SQL = f"""
WITH impact AS ({OPERATIONAL_IMPACT_SQL})
SELECT run_date, port, count(*) AS impact_rows,
       count(*) FILTER (WHERE wave_height_m IS NOT NULL OR wind_speed_kmh IS NOT NULL) AS with_weather,
       count(*) FILTER (WHERE loitering_start IS NULL) AS null_start,
       count(*) FILTER (WHERE wave_height_m IS NOT NULL OR wind_speed_kmh IS NOT NULL) / count(*) AS coverage
FROM impact GROUP BY run_date, port
"""

ROUGH_SEA_EPISODES_SQL = f"""
WITH {LATEST_VERSION}, {UPSERT},
rough AS (SELECT * FROM up WHERE wave_height_m >= {ROUGH_WAVE_M}),
-- A rough row begins a spell unless the row before it is rough too and at most an hour older.
begins AS (SELECT r.port_name, r.weather_timestamp AS t FROM rough r
           LEFT JOIN (SELECT port_name, weather_timestamp, lag(weather_timestamp) OVER w AS before,
                             lag(wave_height_m) OVER w AS wave_before FROM up
                      WINDOW w AS (PARTITION BY port_name ORDER BY weather_timestamp)) p USING (port_name, weather_timestamp)
           WHERE NOT coalesce(p.wave_before >= {ROUGH_WAVE_M} AND p.before >= r.weather_timestamp - INTERVAL 1 HOUR, false)),
s AS (SELECT r.port_name AS port, b.t AS episode_start, max(r.weather_timestamp) + INTERVAL 1 HOUR AS episode_end,
             count(*) AS rough_hours, max(wave_height_m) AS peak_wave_m, max(wind_speed_kmh) AS peak_wind_kmh
      FROM rough r ASOF JOIN begins b ON r.port_name = b.port_name AND r.weather_timestamp >= b.t GROUP BY 1, 2),
e AS (SELECT *, {port_of('port_name')} AS port FROM lev WHERE vessel_id IS NOT NULL)
SELECT s.port, episode_start, episode_end, rough_hours, peak_wave_m, peak_wind_kmh,
       count(*) FILTER (WHERE e.event_type = 'port_visit' AND e.start_timestamp >= episode_start) AS arrivals,
       count(DISTINCT e.vessel_id) FILTER (WHERE e.loitering_duration_hrs > 0 AND e.end_timestamp > e.start_timestamp
                                           AND e.end_timestamp > episode_start) AS waiting_vessels
FROM s LEFT JOIN e ON e.port = s.port AND e.start_timestamp < episode_end
GROUP BY ALL
"""

BERTH_WAITING_WEATHER_SQL = f"""
WITH {LATEST_VERSION}, {UPSERT},
v AS (SELECT event_id, vessel_id, {port_of('port_name')} AS port, start_timestamp AS arrival FROM lev
      WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL AND start_timestamp IS NOT NULL),
l AS (SELECT vessel_id, end_timestamp AS l_end, loitering_duration_hrs AS h FROM lev
      WHERE loitering_duration_hrs > 0 AND vessel_id IS NOT NULL AND end_timestamp IS NOT NULL),
wait AS (SELECT v.event_id, count(l.h) AS n, round(sum(l.h), 2) AS hrs FROM v LEFT JOIN l
           ON l.vessel_id = v.vessel_id AND l.l_end BETWEEN v.arrival - INTERVAL 24 HOUR AND v.arrival
         GROUP BY v.event_id),
sea AS (SELECT v.event_id, max(u.wave_height_m) AS wave, max(u.wind_speed_kmh) AS wind FROM v LEFT JOIN up u
          ON u.port_name = v.port AND u.weather_timestamp BETWEEN date_trunc('hour', v.arrival - INTERVAL 24 HOUR)
                                                              AND date_trunc('hour', v.arrival)
        GROUP BY v.event_id)
SELECT v.event_id, v.vessel_id, v.port, v.arrival, wait.n AS waiting_events, wait.hrs AS waiting_hrs,
       sea.wave AS max_wave_before_m, sea.wind AS max_wind_before_kmh
FROM v JOIN wait USING (event_id) JOIN sea USING (event_id) WHERE v.port <> 'Outros'
"""

WEATHER_WAITING_EFFECT_SQL = f"""
WITH b AS ({BERTH_WAITING_WEATHER_SQL}),
g AS (SELECT port, CASE WHEN max_wave_before_m IS NULL THEN 'unknown' WHEN max_wave_before_m < 1.0 THEN 'calm'
                        WHEN max_wave_before_m < 2.5 THEN 'moderate' ELSE 'rough' END AS sea_state,
             waiting_events, waiting_hrs FROM b)
SELECT port, sea_state, count(*) AS visits, count(*) FILTER (WHERE waiting_events > 0) AS visits_waiting,
       avg(coalesce(waiting_hrs, 0.0)) AS mean_waiting_hrs,
       avg(CASE WHEN waiting_events > 0 THEN waiting_hrs END) AS mean_hrs_when_waiting,
       count(*) FILTER (WHERE waiting_events > 0) / count(*) AS waiting_share
FROM g GROUP BY port, sea_state
"""

PORT_CALL_CHAIN_SQL = f"""
WITH {LATEST_VERSION}, {UPSERT},
v AS (SELECT event_id, vessel_id, {port_of('port_name')} AS port, start_timestamp, end_timestamp FROM lev
      WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL AND start_timestamp IS NOT NULL),
c AS (SELECT *, row_number() OVER w AS call_number, lead(event_id) OVER w AS next_event_id,
             lead(port) OVER w AS next_port, lead(start_timestamp) OVER w AS next_arrival
      FROM v WINDOW w AS (PARTITION BY vessel_id ORDER BY start_timestamp, event_id))
SELECT c.vessel_id, c.call_number, c.event_id, c.port, c.start_timestamp AS arrival, c.end_timestamp AS departure,
       c.next_event_id, c.next_port, c.next_arrival,
       round((epoch_us(c.next_arrival) - epoch_us(c.end_timestamp)) / 3600e6, 2) AS hours_at_sea,
       d.wave_height_m AS departure_wave_m, d.wind_speed_kmh AS departure_wind_kmh,
       a.wave_height_m AS arrival_wave_m, a.wind_speed_kmh AS arrival_wind_kmh
FROM c
LEFT JOIN up d ON d.port_name = c.port AND d.weather_timestamp = date_trunc('hour', c.end_timestamp)
LEFT JOIN up a ON a.port_name = c.next_port AND a.weather_timestamp = date_trunc('hour', c.next_arrival)
"""
