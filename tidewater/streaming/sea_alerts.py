"""One alert per vessel that loiters at a known port in rough sea, raised while both feeds are landing.

Loitering may land before or after the weather it met. Each micro-batch stores its
loitering and its rough hours by landing day, and joins what is new with everything that landed at most
30 days earlier; older days are pruned from the scan, so a batch costs the same
however long the stream has run. An alert is appended once, under the id of the first batch
that holds a match, and never changes. A replayed batch sees only what earlier batches
stored and overwrites its own rows.

Landings of both feeds must arrive in order: a batch holds all rows up to its latest moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.ports import PortRules
from tidewater.functions.times import DAY_MICROS, HOUR_MICROS, parse_instant, utc_date
from tidewater.operators.weather import hourly_rows
from tidewater.streaming.landing import BATCH, ensure_table, read_stored, run_until_caught_up, store_batch
from tidewater.streaming.refresh import landings_stream

LOITERING, ROUGH_HOURS, ALERTS = "loitering", "rough_hours", "rough_sea_alerts"
KEY = ["event_id", "vessel_id", "port"]


def schema(**columns: str) -> T.StructType:
    fields = T.StructType()
    for name, kind in columns.items():
        fields.add(name, kind)
    return fields


def known_loitering(events: DataFrame, rules: PortRules) -> DataFrame:
    """Loitering at known ports that lasts from ``start_at`` to ``end_at``; events with unusable times are left out."""
    return (events.select(F.col("id").alias("event_id"), F.col("vessel.id").alias("vessel_id"),
                          rules.port_of("port_visit.startAnchorage.name", unknown=None).alias("port"),
                          parse_instant("start").alias("start_at"), parse_instant("end").alias("end_at"), "landed_at",
                          F.col("loitering.totalTimeHours").alias("hours"))
            .where("event_id is not null and vessel_id is not null and port is not null and hours > 0 and end_at > start_at")
            .drop("hours").distinct().withColumn("landed_day", utc_date("landed_at")))


def rough_hours(responses: DataFrame, least_wave: float) -> DataFrame:
    """Hours with waves of ``least_wave`` metres or more, of every successful response."""
    return (hourly_rows(responses.where("status = 200"), keep=("port_name", "landed_at"))
            .where(F.col("wave_height_m") >= least_wave)
            .select(F.col("port_name").alias("port"), F.col("weather_timestamp").alias("rough_hour"), "wave_height_m",
                    "landed_at").withColumn("landed_day", utc_date("landed_at")))


def first_matches(loitering: DataFrame, hours: DataFrame, days: int) -> DataFrame:
    """Per loitering the rough hour that it met, by the first landing that completed a match.

    Both sides meet by port and day, so a busy port is spread over its days.
    """
    start, end = F.unix_micros("start_at"), F.unix_micros("end_at")
    own = loitering.withColumn("_day", F.explode(F.sequence(F.floor((start - HOUR_MICROS) / DAY_MICROS), F.floor(end / DAY_MICROS))))
    met = hours.select("port", "rough_hour", "wave_height_m", F.col("landed_at").alias("_landed"),
                       F.floor(F.unix_micros("rough_hour") / DAY_MICROS).alias("_day"))
    hour = F.unix_micros("rough_hour")
    apart = F.abs(F.unix_micros("landed_at") - F.unix_micros("_landed"))
    best = F.min(F.struct(F.greatest("landed_at", "_landed").alias("raised_at"), "rough_hour",
                          (-F.col("wave_height_m")).alias("_wave"))).alias("b")
    return (own.join(met, ["port", "_day"]).where((hour < end) & (hour + HOUR_MICROS > start) & (apart <= days * DAY_MICROS))
            .groupBy(*KEY).agg(best).select(*KEY, "b.raised_at", "b.rough_hour", (-F.col("b._wave")).alias("wave_height_m")))


class RoughSeaWatch:
    """The per-batch work of the alert stream, writing under ``root``."""

    tables = {
        LOITERING: schema(event_id="string", vessel_id="string", port="string", start_at="timestamp", end_at="timestamp",
                          landed_at="timestamp", landed_day="date"),
        ROUGH_HOURS: schema(port="string", rough_hour="timestamp", wave_height_m="double", landed_at="timestamp",
                            landed_day="date"),
        ALERTS: schema(event_id="string", vessel_id="string", port="string", raised_at="timestamp", rough_hour="timestamp",
                       wave_height_m="double"),
    }

    def __init__(self, root: str, rules: PortRules, least_wave: float = 2.5, days: int = 30):
        self.root, self.rules, self.least_wave, self.days = root.rstrip("/"), rules, least_wave, days

    def partitions(self, table: str) -> list[str]:
        return [] if table == ALERTS else ["landed_day"]

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = {LOITERING: known_loitering(batch.where("event is not null").select("event.*"), self.rules),
               ROUGH_HOURS: rough_hours(batch.where("weather is not null").select("weather.*"), self.least_wave)}
        for table, rows in new.items():
            store_batch(rows, f"{self.root}/{table}", batch_id, self.partitions(table))
        landed = F.coalesce("event.landed_at", "weather.landed_at")
        oldest = batch.agg(utc_date(F.min(landed))).first()[0]
        if oldest is None:
            return
        recent = F.col("landed_day") >= F.lit(oldest - dt.timedelta(days=self.days))

        def stored(table: str, which) -> DataFrame:
            return read_stored(spark, f"{self.root}/{table}", self.tables[table], recent & which)

        this, before = F.col(BATCH) == batch_id, F.col(BATCH) < batch_id
        found = (first_matches(stored(LOITERING, this), stored(ROUGH_HOURS, this | before), self.days)
                 .unionByName(first_matches(stored(LOITERING, before), stored(ROUGH_HOURS, this), self.days)))
        first = F.min(F.struct("raised_at", "rough_hour", (-F.col("wave_height_m")).alias("_wave"))).alias("b")
        found = (found.groupBy(*KEY).agg(first)
                 .select(*KEY, "b.raised_at", "b.rough_hour", (-F.col("b._wave")).alias("wave_height_m")))
        raised = read_stored(spark, f"{self.root}/{ALERTS}", self.tables[ALERTS], before).select(*KEY)
        store_batch(found.join(raised, KEY, "left_anti"), f"{self.root}/{ALERTS}", batch_id)


def watch_sea(spark: SparkSession, events_folder: str, weather_folder: str, events_schema: T.StructType,
              weather_schema: T.StructType, root: str, rules: PortRules, checkpoint: str | None = None) -> RoughSeaWatch:
    """Raise the alerts that the landings not yet seen complete, then stop."""
    job = RoughSeaWatch(root, rules)
    for table, columns in job.tables.items():
        ensure_table(spark, f"{job.root}/{table}", columns, job.partitions(table))
    stream = landings_stream(spark, events_folder, weather_folder, events_schema, weather_schema)
    run_until_caught_up(stream, job.handle, checkpoint or f"{job.root}/_checkpoints/sea_alerts")
    return job


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert raised so far."""
    return read_stored(spark, f"{root.rstrip('/')}/{ALERTS}", RoughSeaWatch.tables[ALERTS])
