"""How things end: where each landed event ends up, and how long tracking gaps last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import floor_hour, parse_instant
from tidewater.operators import events as ev
from tidewater.operators import landings as ld
from tidewater.operators import sequence as sq
from tidewater.operators import weather as wx
from tidewater.plans.sql_fragments import CURRENT_ROWS, LATEST_VERSION, SILVER_WEATHER, instant, port_of
from tidewater.sources.tables import LandedInputs


def event_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, how many landed events were replaced, lost, dropped on the way or enriched with weather.

    Every landed row counts once, under the first outcome that applies, so a day's
    counts add up to its rows.
    """
    t = LandedInputs(spark, tables_dir)
    current = ld.current_landings(t.vessel_events).select(*ld.REQUEST, "landing_id", F.lit(True).alias("in_effect"))
    rows = (t.vessel_events.join(current, [*ld.REQUEST, "landing_id"], "left")
            .select("run_date", "id", F.col("in_effect").isNotNull().alias("in_effect"), F.col("vessel.id").alias("vessel_id"),
                    F.col("loitering.totalTimeHours").alias("hours"), F.col("port_visit.startAnchorage.name").alias("anchorage"),
                    floor_hour(parse_instant("start")).alias("hour")))

    # Rows of landings no longer in effect: is their event still delivered by any landing that is?
    delivered = rows.where("in_effect and id is not null").select(F.col("id").alias("_id")).distinct()
    stale = rows.where("not in_effect").groupBy("run_date", "id").agg(F.count(F.lit(1)).alias("events"))
    stale = (stale.join(delivered, F.col("id") == F.col("_id"), "left")
             .select("run_date", F.when(F.col("id").isNotNull() & F.col("_id").isNull(), "lost").otherwise("replaced")
                     .alias("outcome"), "events"))

    port = t.port_rules.port_of("anchorage", unknown=None)
    reached = (F.when(F.col("vessel_id").isNull(), "no_vessel_id")
               .when(~F.coalesce(F.col("hours") > 0, F.lit(False)), "no_loitering")
               .when(F.col("anchorage").isNull(), "no_anchorage").when(port.isNull(), "unknown_port"))
    kept = (rows.where("in_effect").groupBy("run_date", reached.alias("outcome"),
                                            F.when(reached.isNull(), port).alias("port"),
                                            F.when(reached.isNull(), F.col("hour")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("events")))
    days = t.weather_responses.select("run_date").distinct().withColumn("_day", F.lit(True))
    hours = (wx.silver_weather(t.weather_responses)
             .select("run_date", F.col("port_name").alias("port"), F.col("weather_timestamp").alias("hour")).distinct()
             .withColumn("_hour", F.lit(True)))
    ended = (F.when(F.col("outcome").isNotNull(), F.col("outcome")).when(F.col("_day").isNull(), "day_skipped")
             .when(F.col("_hour").isNull(), "no_weather").otherwise("enriched"))
    enriched = (kept.join(days, "run_date", "left").join(hours, ["run_date", "port", "hour"], "left")
                .select("run_date", ended.alias("outcome"), "events"))
    return stale.unionByName(enriched).groupBy("run_date", "outcome").agg(F.sum("events").alias("events"))


def survival(durations: DataFrame, group: str, hours: str, ended: str) -> DataFrame:
    """(group, hours, at_risk, ended, lasting): Kaplan-Meier estimate per group and duration at which something ended.

    ``ended`` says whether a duration is over; one that isn't counts as at risk up to its
    length. Durations are added up in buckets of a day, so a large group needs no single task.
    """
    counts = (durations.groupBy(group, F.col(hours).alias("hours"))
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(ended)).alias("ended"))
              .withColumn("_length", F.timestamp_micros((F.col("hours") * 3.6e9).cast("long"))))
    totals = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("_n").alias("_all"))
    upto = sq.running_sum(counts, group, "_length", ["hours"], "_n", "_upto")
    risk = (upto.join(totals, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("at_risk", F.col("_all") - F.col("_upto") + F.col("_n")).where("ended > 0")
            .withColumn("_log", F.when(F.col("ended") < F.col("at_risk"), F.log1p(-F.col("ended") / F.col("at_risk")))))
    # Where all that are at risk end, nothing lasts longer; no later duration can follow.
    chance = F.when(F.col("ended") < F.col("at_risk"), F.exp("_sum")).otherwise(0.0)
    return (sq.running_sum(risk.select(group, "hours", "_length", "at_risk", "ended", "_log"), group, "_length", ["hours"],
                           "_log", "_sum")
            .select(group, "hours", "at_risk", "ended", chance.alias("lasting")))


def dark_period_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a tracking gap outlasts each duration, intentional or not; open gaps count as long as they are known."""
    versions = ev.latest_event_version(LandedInputs(spark, tables_dir).vessel_events)
    gaps = (versions.where("event_type = 'gap' and gap_duration_hrs > 0")
            .select("gap_is_intentional", "gap_duration_hrs", F.col("end_timestamp").isNotNull().alias("over")))
    return survival(gaps, "gap_is_intentional", "gap_duration_hrs", "over").withColumnRenamed("lasting", "still_dark")


# ---------------------------------------------------------------- reference SQL (DuckDB)

EVENT_OUTCOMES_SQL = f"""
WITH {CURRENT_ROWS}, {SILVER_WEATHER},
delivered AS (SELECT DISTINCT id FROM cur WHERE id IS NOT NULL),
stale AS (
  SELECT e.run_date, CASE WHEN e.id IS NOT NULL AND e.id NOT IN (SELECT id FROM delivered)
                          THEN 'lost' ELSE 'replaced' END AS outcome
  FROM vessel_events e ANTI JOIN cur_landing c USING (request_region, run_date, landing_id)),
located AS (
  SELECT *, nullif({port_of('port_visit.startAnchorage.name')}, 'Outros') AS port,
         date_trunc('hour', {instant('start')}) AS start_hour FROM cur),
kept AS (
  SELECT run_date, CASE
    WHEN vessel.id IS NULL THEN 'no_vessel_id'
    WHEN loitering.totalTimeHours IS NULL OR loitering.totalTimeHours <= 0 THEN 'no_loitering'
    WHEN port_visit.startAnchorage.name IS NULL THEN 'no_anchorage'
    WHEN port IS NULL THEN 'unknown_port'
    WHEN run_date NOT IN (SELECT run_date FROM weather_responses) THEN 'day_skipped'
    WHEN NOT EXISTS (SELECT 1 FROM silver_weather w WHERE w.run_date = l.run_date AND w.port_name = l.port
                     AND w.weather_timestamp = l.start_hour) THEN 'no_weather'
    ELSE 'enriched' END AS outcome
  FROM located l)
SELECT run_date, outcome, count(*) AS events FROM (FROM stale UNION ALL FROM kept) GROUP BY ALL
"""

DARK_PERIOD_SURVIVAL_SQL = f"""
WITH {LATEST_VERSION},
gaps AS (SELECT gap_is_intentional AS g, gap_duration_hrs AS h, end_timestamp IS NOT NULL AS over
         FROM lev WHERE event_type = 'gap' AND gap_duration_hrs > 0),
risk AS (SELECT g, h, (SELECT count(*) FROM gaps o WHERE o.g IS NOT DISTINCT FROM gaps.g AND o.h >= gaps.h) AS at_risk,
                count(*) AS ended FROM gaps WHERE over GROUP BY g, h)
SELECT g AS gap_is_intentional, h AS hours, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY g ORDER BY h) AS still_dark
FROM risk
"""
