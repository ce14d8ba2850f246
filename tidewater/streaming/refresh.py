"""Keeping the lake current as event and weather landings arrive.

Both landed inputs are read as one stream (a union of two file streams, each
row carrying either an event or a weather response), so one checkpoint
orders all progress. Per micro-batch the rows are stored under the batch id and
the run dates they touch are marked. Once no landing is left, each marked day is
rebuilt in full from every row landed so far: silver events and weather, daily
vessel metrics and, for days holding both inputs, operational impact. A day that many
batches touch is thus rebuilt once, and marks left by a job that stopped are
worked off by the next one. The current-landing rule is
applied during the rebuild, so a late or repeated landing replaces its day's
results and a replayed batch rewrites the same partitions with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.ports import PortRules
from tidewater.operators import events as ev
from tidewater.operators import impact as im
from tidewater.operators import metrics as mt
from tidewater.operators import weather as wx
from tidewater.sources.lake import read_days, write_days
from tidewater.streaming.landing import (BATCH, ensure_table, landing_stream, read_stored, run_until_caught_up,
                                         store_batch)

LANDED_EVENTS = "landed/vessel_events"
LANDED_WEATHER = "landed/weather_responses"
TOUCHED_DAYS = "landed/touched_days"
TOUCHED_SCHEMA = T.StructType([T.StructField("run_date", T.DateType()), T.StructField("waiting", T.BooleanType())])
SILVER_EVENTS = "silver/events"
SILVER_WEATHER = "silver/weather"
VESSEL_METRICS = "gold/vessel_metrics"
OPERATIONAL_IMPACT = "gold/operational_impact"


def landings_stream(spark: SparkSession, events_folder: str, weather_folder: str,
                    events_schema: T.StructType, weather_schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Event and weather landings as one stream of rows holding either ``event`` or ``weather``."""
    events = landing_stream(spark, events_folder, events_schema, max_files_per_trigger)
    weather = landing_stream(spark, weather_folder, weather_schema, max_files_per_trigger)
    return (events.select(F.struct(*events.columns).alias("event"))
            .unionByName(weather.select(F.struct(*weather.columns).alias("weather")),
                         allowMissingColumns=True))


class LakeRefresh:
    """The per-batch work of the refresh stream, writing under ``lake``."""

    def __init__(self, lake: str, rules: PortRules, events_schema: T.StructType,
                 weather_schema: T.StructType, ingested_at: dt.datetime | None = None):
        self.lake = lake.rstrip("/")
        self.rules = rules
        self.events_schema = events_schema
        self.weather_schema = weather_schema
        self.ingested_at = ingested_at

    def path(self, table: str) -> str:
        return f"{self.lake}/{table}"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's landings, then rebuild every run date they touch."""
        self.store(batch, batch_id)
        self.rebuild_touched(batch.sparkSession)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's landings and mark the run dates they touch."""
        batch = batch.persist()
        try:
            day = F.coalesce(F.col("event.run_date"), F.col("weather.run_date"))
            days = sorted(r[0] for r in batch.select(day.alias("d")).distinct().collect()
                          if r[0] is not None)
            if not days:
                return
            store_batch(batch.where(F.col("event").isNotNull()).select("event.*"),
                        self.path(LANDED_EVENTS), batch_id, ["run_date"])
            store_batch(batch.where(F.col("weather").isNotNull()).select("weather.*"),
                        self.path(LANDED_WEATHER), batch_id, ["run_date"])
        finally:
            batch.unpersist()
        self.mark(batch.sparkSession, [(day, batch_id) for day in days], waiting=True)

    def mark(self, spark: SparkSession, touched: list[tuple[dt.date, int]], waiting: bool) -> None:
        """Note for each day and batch that touched it whether the day still waits to be rebuilt."""
        rows = spark.createDataFrame(touched, "run_date date, batch_id bigint").coalesce(1)
        (rows.select("run_date", F.lit(waiting).alias("waiting"), BATCH)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path(TOUCHED_DAYS)))

    def rebuild_touched(self, spark: SparkSession) -> None:
        """Rebuild every marked day once, however many batches touched it."""
        marks = spark.read.schema(T.StructType([*TOUCHED_SCHEMA, T.StructField(BATCH, T.LongType())])).parquet(self.path(TOUCHED_DAYS))
        touched = [(row.run_date, row[BATCH]) for row in marks.where("waiting").collect()]
        if touched:
            self.rebuild(spark, sorted({day for day, _ in touched}))
            self.mark(spark, touched, waiting=False)

    def rebuild(self, spark: SparkSession, days: list[dt.date]) -> dict[str, dict[dt.date, int]]:
        """Recompute silver and gold for ``days`` from every row landed so far."""
        in_days = F.col("run_date").isin(days)
        events = read_stored(spark, self.path(LANDED_EVENTS), self.events_schema, in_days)
        weather = read_stored(spark, self.path(LANDED_WEATHER), self.weather_schema, in_days)
        written = {
            "silver_events": write_days(ev.silver_events(events, self.ingested_at),
                                        self.path(SILVER_EVENTS), days),
            "silver_weather": write_days(wx.silver_weather(weather, self.ingested_at),
                                         self.path(SILVER_WEATHER), days),
        }
        silver = read_days(spark, self.path(SILVER_EVENTS), days=days)
        written["vessel_metrics"] = write_days(mt.vessel_metrics(silver), self.path(VESSEL_METRICS), days)
        ready = im.ready_days(events, weather).where("ready")
        ready_list = sorted(r.run_date for r in ready.select("run_date").collect())
        if ready_list:
            hourly = read_days(spark, self.path(SILVER_WEATHER), days=ready_list)
            impact = im.operational_impact(silver, hourly, ready, self.rules)
            written["operational_impact"] = write_days(impact, self.path(OPERATIONAL_IMPACT), ready_list)
        return written


def refresh_from_landings(spark: SparkSession, events_folder: str, weather_folder: str, lake: str,
                          rules: PortRules, events_schema: T.StructType, weather_schema: T.StructType,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                          ingested_at: dt.datetime | None = None) -> LakeRefresh:
    """Process every landing not yet seen, rebuilding touched days, then stop.

    ``checkpoint`` defaults to ``<lake>/_checkpoints/refresh``; run again when
    new files land and the stream continues where it stopped.
    """
    job = LakeRefresh(lake, rules, events_schema, weather_schema, ingested_at)
    ensure_table(spark, job.path(LANDED_EVENTS), events_schema, ["run_date"])
    ensure_table(spark, job.path(LANDED_WEATHER), weather_schema, ["run_date"])
    ensure_table(spark, job.path(TOUCHED_DAYS), TOUCHED_SCHEMA)
    stream = landings_stream(spark, events_folder, weather_folder, events_schema, weather_schema,
                             max_files_per_trigger)
    run_until_caught_up(stream, job.store, checkpoint or f"{job.lake}/_checkpoints/refresh",
                        name=None)
    job.rebuild_touched(spark)
    return job


def refreshed_table(spark: SparkSession, lake: str, table: str, columns: list[str]) -> DataFrame:
    """A gold table kept by the refresh stream, all run dates."""
    return spark.read.parquet(f"{lake.rstrip('/')}/{table}").select(*columns)
