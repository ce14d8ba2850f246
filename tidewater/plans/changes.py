"""A change feed of the daily vessel metrics: what each landing added, removed or changed.

A landing replaces what earlier landings of the same region and day delivered. Each
landing is first added up per vessel. It counts from its own arrival until the next landing
of its request, so the totals after every landing are running sums of what came and what
went; no day is computed again from its events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators.landings import REQUEST
from tidewater.operators.metrics import VESSEL_KEY
from tidewater.session import fresh_dir
from tidewater.sources.lake import present_days, read_days, write_days
from tidewater.sources.tables import LandedInputs

LANDING = ["landed_at", "landing_id"]
METRICS = ["port_hrs", "loitering_hrs", "intentional_gaps"]
# What a landing holds of a vessel. Values are counted beside their sums: without any, hours are null.
TOTALS = ["events", "port_values", "port_sum", "loitering_values", "loitering_sum", "gaps"]


def landing_totals(landed: DataFrame) -> DataFrame:
    """Totals per request, landing and vessel (id, name, type).

    Hours are added as decimals, so that taking them away again leaves no rounding error; values
    that aren't finite count as missing. Events without a vessel id form one row per request and
    landing: it shows that the landing replaced earlier ones.
    """
    known = F.col("vessel.id").isNotNull()
    port, loitering = (F.col(c).try_cast("decimal(24,12)") for c in ("port_visit.durationHrs", "loitering.totalTimeHours"))
    rows = landed.select(*REQUEST, *LANDING, F.col("vessel.id").alias("vessel_id"),
                         F.when(known, F.col("vessel.name")).alias("vessel_name"),
                         F.when(known, F.col("vessel.type")).alias("vessel_type"),
                         port.alias("port"), loitering.alias("loitering"), F.col("gap.intentionalDisabling").alias("dark"))
    return (rows.groupBy(*REQUEST, *LANDING, *VESSEL_KEY)
            .agg(F.count(F.lit(1)).alias("events"), F.count("port").alias("port_values"), F.sum("port").alias("port_sum"),
                 F.count("loitering").alias("loitering_values"), F.sum("loitering").alias("loitering_sum"),
                 F.count_if("dark").alias("gaps")))


def metric_changes(totals: DataFrame) -> DataFrame:
    """One row per landing, day and vessel whose metrics the landing altered, from :func:`landing_totals`."""
    in_order = Window.partitionBy(*REQUEST).orderBy(*LANDING)
    landings = (totals.select(*REQUEST, *LANDING).distinct().withColumn("_next", F.lead(F.struct(*LANDING)).over(in_order))
                .where("_next is not null").withColumnsRenamed({c: f"_{c}" for c in [*REQUEST, *LANDING]}))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*REQUEST, *LANDING]]
    spans = totals.where("vessel_id is not null").join(landings, same, "left")

    def step(at: Column, sign: int) -> Column:
        values = [F.coalesce(F.col(c), F.lit(0)) for c in TOTALS]
        return F.struct(*[at[c].alias(c) for c in LANDING],
                        *[(v if sign > 0 else -v).alias(c) for c, v in zip(TOTALS, values)])

    came, went = step(F.struct(*LANDING), 1), F.when(F.col("_next").isNotNull(), step(F.col("_next"), -1))
    group = ["run_date", *VESSEL_KEY]
    steps = (spans.select(*group, F.explode(F.array_compact(F.array(came, went))).alias("_step")).select(*group, "_step.*")
             .groupBy(*group, *LANDING).agg(*[F.sum(c).alias(c) for c in TOTALS]))

    # A vessel's rows of one day: as many as landings of that day, not as its events.
    history = Window.partitionBy(*group).orderBy(*LANDING)
    upto = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = steps.select(*group, *LANDING, *[F.sum(c).over(upto).alias(c) for c in TOTALS])
    metrics = after.select(
        *group, *LANDING, (F.col("events") > 0).alias("_present"),
        F.when(F.col("port_values") > 0, F.round("port_sum", 6).cast("double")).alias("port_hrs"),
        F.when(F.col("loitering_values") > 0, F.round("loitering_sum", 6).cast("double")).alias("loitering_hrs"),
        F.when(F.col("events") > 0, F.col("gaps")).alias("intentional_gaps"))
    now, before = F.struct(*METRICS), F.col("_before")
    change = (F.when(F.col("_present") & ~F.coalesce(before["_present"], F.lit(False)), "added")
              .when(~F.col("_present") & before["_present"], "removed")
              .when(F.col("_present") & ~now.eqNullSafe(F.struct(*[before[c].alias(c) for c in METRICS])), "changed"))
    return (metrics.withColumn("_before", F.lag(F.struct("_present", *METRICS)).over(history))
            .select(*LANDING, *group, change.alias("change"), *METRICS).where("change is not null"))


def metrics_from_changes(changes: DataFrame) -> DataFrame:
    """The metrics that a change feed leads to: each vessel's last change of a day, unless it was removed."""
    last = F.max_by(F.struct("change", *METRICS), F.struct(*LANDING))
    return (changes.groupBy("run_date", *VESSEL_KEY).agg(last.alias("_last"))
            .select("run_date", *VESSEL_KEY, "_last.*").where("change <> 'removed'").drop("change"))


def record_landings(landed: DataFrame, root: str) -> list[dt.date]:
    """Take in whole landings: keep their totals, bring the change feed and the metrics of their days up to date.

    ``root`` gets three tables: ``totals``, ``changes`` and ``metrics``. Only days that the landings
    hold are written. Landings may come in any order: one that arrives late takes its place among
    the changes. One that comes twice changes nothing, also after a run that stopped halfway.
    Returns the days; without any, nothing is written.
    """
    spark, days = landed.sparkSession, present_days(landed)
    if not days:
        return days
    totals = landing_totals(landed)
    totals.write.mode("append").partitionBy("run_date").parquet(f"{root}/totals")
    kept = read_days(spark, f"{root}/totals", totals.schema, days).distinct()
    changes = metric_changes(kept)
    write_days(changes, f"{root}/changes", days)
    write_days(metrics_from_changes(read_days(spark, f"{root}/changes", changes.schema, days)), f"{root}/metrics", days)
    return days


def vessel_metrics_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed of the daily vessel metrics over all landings."""
    landed, root = LandedInputs(spark, tables_dir).vessel_events, fresh_dir(spark, "vessel-metrics")
    days = record_landings(landed, root)
    feed = read_days(spark, f"{root}/changes") if days else metric_changes(landing_totals(landed))
    return feed.select(*LANDING, "run_date", *VESSEL_KEY, "change", *METRICS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The day's vessels after each landing, from the rows in effect then, compared with those before it.
VESSEL_METRICS_CHANGES_SQL = """
WITH landing AS (SELECT DISTINCT request_region, run_date, landed_at, landing_id FROM vessel_events),
span AS (
  SELECT *, lead((landed_at, landing_id)) OVER (PARTITION BY request_region, run_date ORDER BY landed_at, landing_id) AS until
  FROM landing),
moment AS (
  SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY landed_at, landing_id) AS seq
  FROM (SELECT DISTINCT run_date, landed_at, landing_id FROM landing)),
state AS (
  SELECT m.run_date, m.seq, vessel.id AS id, vessel.name AS name, vessel.type AS type,
         round(sum(port_visit.durationHrs), 6) AS port_hrs, round(sum(loitering.totalTimeHours), 6) AS loitering_hrs,
         count(*) FILTER (gap.intentionalDisabling) AS gaps
  FROM moment m JOIN span s ON s.run_date = m.run_date AND (s.landed_at, s.landing_id) <= (m.landed_at, m.landing_id)
                           AND (s.until IS NULL OR s.until > (m.landed_at, m.landing_id))
  JOIN vessel_events e ON e.request_region = s.request_region AND e.run_date = s.run_date
                      AND e.landed_at = s.landed_at AND e.landing_id = s.landing_id
  WHERE vessel.id IS NOT NULL GROUP BY ALL),
both_states AS (
  SELECT coalesce(a.run_date, b.run_date) AS run_date, coalesce(a.seq, b.seq + 1) AS seq, coalesce(a.id, b.id) AS vessel_id,
         CASE WHEN a.id IS NULL THEN b.name ELSE a.name END AS vessel_name,
         CASE WHEN a.id IS NULL THEN b.type ELSE a.type END AS vessel_type,
         CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed'
              WHEN (a.port_hrs, a.loitering_hrs, a.gaps) IS DISTINCT FROM (b.port_hrs, b.loitering_hrs, b.gaps)
              THEN 'changed' END AS change,
         a.port_hrs, a.loitering_hrs, a.gaps AS intentional_gaps
  FROM state a FULL JOIN state b ON a.run_date = b.run_date AND a.seq = b.seq + 1 AND a.id = b.id
       AND a.name IS NOT DISTINCT FROM b.name AND a.type IS NOT DISTINCT FROM b.type)
SELECT landed_at, landing_id, run_date, vessel_id, vessel_name, vessel_type, change, port_hrs, loitering_hrs, intentional_gaps
FROM both_states JOIN moment USING (run_date, seq) WHERE change IS NOT NULL
"""
