"""Loitering at known ports enriched with the weather of its starting hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ports import UNKNOWN_PORT, PortRules
from tidewater.functions.times import floor_hour

IMPACT_COLUMNS = ["run_date", "vessel_name", "port", "loitering_start", "loitering_duration_hrs",
                  "wave_height_m", "wind_speed_kmh"]

def ready_days(vessel_events: DataFrame, weather_responses: DataFrame) -> DataFrame:
    """Per run date present in either input: has_events, has_weather and ready (both)."""
    ev = vessel_events.select("run_date").distinct().withColumn("has_events", F.lit(True))
    we = weather_responses.select("run_date").distinct().withColumn("has_weather", F.lit(True))
    return (ev.join(we, "run_date", "full")
            .select("run_date", F.coalesce("has_events", F.lit(False)).alias("has_events"),
                    F.coalesce("has_weather", F.lit(False)).alias("has_weather"))
            .withColumn("ready", F.col("has_events") & F.col("has_weather")))


def with_port(df: DataFrame, rules: PortRules, name_col: str = "port_name",
              out: str = "port") -> DataFrame:
    return df.withColumn(out, rules.port_of(F.col(name_col)))


def known_port_loitering(silver: DataFrame, rules: PortRules) -> DataFrame:
    """Rows at a known port with loitering hours above zero, whatever their event type."""
    return (with_port(silver, rules)
            .where((F.col("port") != UNKNOWN_PORT) & (F.col("loitering_duration_hrs") > 0)))


def join_start_hour_weather(events: DataFrame, silver_weather: DataFrame,
                            start_col: str = "start_timestamp") -> DataFrame:
    """Left join on (run_date, port, start floored to the hour); duplicates multiply.

    Adaptive execution measures the weather stage and broadcasts it only if it is small.
    """
    weather = silver_weather.select(
        "run_date", F.col("port_name").alias("port"), F.col("weather_timestamp").alias("event_hour"),
        "wave_height_m", "wind_speed_kmh")
    return (events.withColumn("event_hour", floor_hour(F.col(start_col)))
            .join(weather, ["run_date", "port", "event_hour"], "left"))


def operational_impact(silver: DataFrame, silver_weather: DataFrame, ready: DataFrame,
                       rules: PortRules) -> DataFrame:
    """Impact rows for the ready days."""
    days = ready.where("ready").select("run_date")
    return impact_rows(silver.join(days, "run_date", "left_semi"), silver_weather, rules)


def impact_rows(silver: DataFrame, silver_weather: DataFrame, rules: PortRules) -> DataFrame:
    """Impact rows of all days in ``silver``."""
    return (join_start_hour_weather(known_port_loitering(silver, rules), silver_weather)
            .select("run_date", "vessel_name", "port", F.col("start_timestamp").alias("loitering_start"),
                    "loitering_duration_hrs", "wave_height_m", "wind_speed_kmh"))
