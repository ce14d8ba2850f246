"""Alarms for vessels that fall silent, raised while the event feed is landing.

The clock is the latest ``landed_at`` that has arrived, so a vessel's silence is noticed when
other vessels' rows land. Each vessel's state is one row: when it was last seen, since
which landing that is known, and whether its alarm was raised. Every
micro-batch adds its landings to the state of the batch before, works out the alarms that fell due up to
its own latest landing, and stores the new state and the alarms under its batch id. A
replayed batch starts from the same earlier state and overwrites its own results, so
a silence gives one alarm, whatever the batches and restarts.

Landings must arrive in order, and rows that landed at the same moment in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.times import parse_instant
from tidewater.streaming.landing import BATCH, ensure_table, landing_stream, read_stored, run_until_caught_up, store_batch

ALARMS, STATE = "silent_vessel_alarms", "silent_vessel_state"
ALARM_SCHEMA = T.StructType([T.StructField("vessel_id", T.StringType()), T.StructField("last_seen", T.TimestampType()),
                             T.StructField("alarm_at", T.TimestampType())])
STATE_SCHEMA = T.StructType([T.StructField("vessel_id", T.StringType()), T.StructField("last_seen", T.TimestampType()),
                             T.StructField("known_at", T.TimestampType()), T.StructField("raised", T.BooleanType())])


def sightings(events: DataFrame) -> DataFrame:
    """(vessel_id, last_seen, known_at): the latest sighting of each vessel in each landing.

    A sighting is the later of an event's start and end; times that can't be read or lie after the landing don't count.
    """
    usable = [F.when(time <= F.col("landed_at"), time) for time in map(parse_instant, ("start", "end"))]
    return (events.select(F.col("vessel.id").alias("vessel_id"), F.greatest(*usable).alias("last_seen"), "landed_at")
            .where("vessel_id is not null and last_seen is not null")
            .groupBy("vessel_id", F.col("landed_at").alias("known_at")).agg(F.max("last_seen").alias("last_seen")))


def follow(state: DataFrame, seen: DataFrame, silence_hours: int, now) -> DataFrame:
    """(vessel_id, last_seen, known_at, raised, latest, alarm_at): every value that a vessel's last sighting takes.

    ``alarm_at`` is null if a later sighting landed in time, or if it lies after ``now``.
    """
    in_order = Window.partitionBy("vessel_id").orderBy("known_at", "last_seen")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    values = (state.unionByName(seen.withColumn("raised", F.lit(False)))
              .withColumn("_before", F.max("last_seen").over(before))
              .where(F.col("_before").isNull() | (F.col("last_seen") > F.col("_before"))))
    due = F.greatest(F.col("last_seen") + F.make_dt_interval(hours=F.lit(silence_hours)), F.col("known_at"))
    following = F.lead("known_at").over(in_order)
    silent = (due <= F.lit(now).cast("timestamp")) & (F.col("_next").isNull() | (F.col("_next") > due))
    return (values.withColumn("_next", following)
            .select("vessel_id", "last_seen", "known_at", "raised", F.col("_next").isNull().alias("latest"),
                    F.when(silent, due).alias("alarm_at")))


class SilenceWatch:
    """The per-batch work of the alarm stream, writing under ``root``."""

    def __init__(self, root: str, silence_hours: int = 336):
        self.root = root.rstrip("/")
        self.silence_hours = silence_hours

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_stored(spark, f"{self.root}/{STATE}", STATE_SCHEMA, F.col(BATCH) == batch_id - 1)
        now = batch.select("landed_at").unionAll(state.select("known_at")).agg(F.max("landed_at")).first()[0]
        values = follow(state, sightings(batch), self.silence_hours, now).persist()
        try:
            alarms = values.where("alarm_at is not null and not raised").select(*ALARM_SCHEMA.fieldNames())
            store_batch(alarms, f"{self.root}/{ALARMS}", batch_id)
            kept = values.where("latest").withColumn("raised", F.col("raised") | F.col("alarm_at").isNotNull())
            store_batch(kept.select(*STATE_SCHEMA.fieldNames()), f"{self.root}/{STATE}", batch_id)
        finally:
            values.unpersist()


def watch_landings(spark: SparkSession, events_folder: str, events_schema: T.StructType, root: str,
                   silence_hours: int = 336, checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None) -> SilenceWatch:
    """Raise the alarms that fell due with the landings not yet seen, then stop."""
    job = SilenceWatch(root, silence_hours)
    ensure_table(spark, f"{job.root}/{ALARMS}", ALARM_SCHEMA)
    ensure_table(spark, f"{job.root}/{STATE}", STATE_SCHEMA)
    run_until_caught_up(landing_stream(spark, events_folder, events_schema, max_files_per_trigger), job.handle,
                        checkpoint or f"{job.root}/_checkpoints/silence")
    return job


def raised_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Every alarm raised so far."""
    return read_stored(spark, f"{root.rstrip('/')}/{ALARMS}", ALARM_SCHEMA)
