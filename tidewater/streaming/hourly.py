"""Hourly event counts by event time, kept current as event landings stream in.

A row belongs to the UTC hour of its start. It is on time when it landed no
more than ``grace`` after that hour closed, and late otherwise; lateness is a
property of the row (its landed_at against its hour), so the counts are exact
and do not depend on when a batch ran. Per micro-batch the job stores, under
the batch id and the day of the hour, the batch's per-hour row counts and its
distinct on-time (hour, vessel) pairs, then rebuilds the result rows of every
touched day: counts summed over all batches, vessels counted over the union
of pairs. Late rows of old hours simply rebuild that old day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import HOUR_MICROS, floor_hour, parse_instant, utc_date
from tidewater.sources.lake import write_days
from tidewater.streaming.landing import (ensure_table, landing_stream, read_stored, run_until_caught_up,
                                         store_batch)

COUNTS = "state/hour_counts"
PAIRS = "state/hour_vessels"
RESULT = "hourly_event_counts"
DAY = "window_day"

COUNT_SCHEMA = T.StructType([T.StructField(DAY, T.DateType()), T.StructField("window_start", T.TimestampType()),
                             T.StructField("events", T.LongType()), T.StructField("late_rows", T.LongType())])
PAIR_SCHEMA = T.StructType([T.StructField(DAY, T.DateType()), T.StructField("window_start", T.TimestampType()),
                            T.StructField("vessel_id", T.StringType())])
RESULT_COLUMNS = ["window_start", "window_end", "events", "vessels", "late_rows"]


def hour_rows(events: DataFrame, grace_hours: int = 48) -> DataFrame:
    """Rows with a parseable start: hour window, vessel id and whether the row is late."""
    start = parse_instant("start")
    window_start = floor_hour(start)
    window_end = window_start + F.expr("INTERVAL 1 HOUR")
    deadline = F.unix_micros(window_end) + F.lit(grace_hours * HOUR_MICROS)
    return (events.select(window_start.alias("window_start"), F.col("vessel.id").alias("vessel_id"),
                          (F.unix_micros("landed_at") > deadline).alias("late"))
            .where(F.col("window_start").isNotNull())
            .withColumn(DAY, utc_date(F.col("window_start"))))


def hourly_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Result rows from stored per-batch counts and on-time vessel pairs."""
    totals = counts.groupBy(DAY, "window_start").agg(F.sum("events").alias("events"),
                                                     F.sum("late_rows").alias("late_rows"))
    vessels = (pairs.select(DAY, "window_start", "vessel_id").distinct()
               .groupBy(DAY, "window_start").agg(F.count(F.lit(1)).alias("vessels")))
    return (totals.join(vessels, [DAY, "window_start"], "left")
            .select(DAY, "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    F.col("events").cast("long").alias("events"),
                    F.coalesce("vessels", F.lit(0)).cast("long").alias("vessels"),
                    F.col("late_rows").cast("long").alias("late_rows")))


class HourlyCounts:
    """Per-batch work of the hourly count stream, writing under ``root``."""

    def __init__(self, root: str, grace_hours: int = 48):
        self.root = root.rstrip("/")
        self.grace_hours = grace_hours

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = hour_rows(batch, self.grace_hours).persist()
        try:
            days = sorted(r[0] for r in rows.select(DAY).distinct().collect())
            if not days:
                return
            counts = rows.groupBy(DAY, "window_start").agg(
                F.count_if(~F.col("late")).alias("events"), F.count_if(F.col("late")).alias("late_rows"))
            pairs = rows.where(~F.col("late") & F.col("vessel_id").isNotNull()).select(
                DAY, "window_start", "vessel_id").distinct()
            store_batch(counts, f"{self.root}/{COUNTS}", batch_id, [DAY])
            store_batch(pairs, f"{self.root}/{PAIRS}", batch_id, [DAY])
        finally:
            rows.unpersist()
        self.rebuild(spark, days)

    def rebuild(self, spark: SparkSession, days: list[dt.date]) -> None:
        in_days = F.col(DAY).isin(days)
        counts = read_stored(spark, f"{self.root}/{COUNTS}", COUNT_SCHEMA, in_days)
        pairs = read_stored(spark, f"{self.root}/{PAIRS}", PAIR_SCHEMA, in_days)
        result = hourly_counts(counts, pairs).withColumnRenamed(DAY, "run_date")
        write_days(result, f"{self.root}/{RESULT}", days, empty_days=False)


def count_hours_from_landings(spark: SparkSession, events_folder: str, events_schema: T.StructType,
                              root: str, checkpoint: str | None = None, grace_hours: int = 48,
                              max_files_per_trigger: int | None = None) -> HourlyCounts:
    """Count every event landing not yet seen into the hourly table under ``root``, then stop."""
    job = HourlyCounts(root, grace_hours)
    ensure_table(spark, f"{job.root}/{COUNTS}", COUNT_SCHEMA, [DAY])
    ensure_table(spark, f"{job.root}/{PAIRS}", PAIR_SCHEMA, [DAY])
    stream = landing_stream(spark, events_folder, events_schema, max_files_per_trigger)
    run_until_caught_up(stream, job.handle, checkpoint or f"{job.root}/_checkpoints/hourly")
    return job


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly counts kept by the stream (one row per hour with at least one row)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{RESULT}").select(*RESULT_COLUMNS)
