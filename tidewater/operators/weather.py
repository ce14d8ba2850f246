"""Weather documents: latest response per port and day, and hourly rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import parse_weather_hour
from tidewater.operators.events import processing_time

SILVER_WEATHER_COLUMNS = ["run_date", "port_name", "weather_timestamp", "wave_height_m",
                          "wind_speed_kmh", "ocean_current_kmh", "ingested_at"]


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per (run_date, port_name) the response landed last (greatest landed_at, then landing_id).

    One aggregate, no join: the winning row travels as the value of ``max_by``.
    """
    return (responses.groupBy("run_date", "port_name")
            .agg(F.max_by(F.struct("landing_id", "status", "hourly"),
                          F.struct("landed_at", "landing_id")).alias("w"),
                 F.count(F.lit(1)).alias("responses"))
            .select("run_date", "port_name", "w.landing_id", "w.status", "w.hourly", "responses"))


def bronze_weather(responses: DataFrame) -> DataFrame:
    """Latest response per port and day, kept only when it succeeded (status 200)."""
    return (latest_responses(responses).where(F.col("status") == 200)
            .select("run_date", "port_name", "landing_id", "hourly"))


def hourly_rows(documents: DataFrame, keep: tuple[str, ...] = ("run_date", "port_name")) -> DataFrame:
    """One row per array position of each document's hourly series.

    Positions run over the longest array; shorter arrays give nulls. A null
    ``hourly`` or any null array gives no rows for the document. Adds ``pos``.
    """
    zipped = F.arrays_zip(F.col("hourly.time").alias("time"),
                          F.col("hourly.wave_height").alias("wave_height"),
                          F.col("hourly.wind_speed_10m").alias("wind_speed_10m"),
                          F.col("hourly.ocean_current_velocity").alias("ocean_current_velocity"))
    return (documents.select(*keep, F.posexplode(zipped).alias("pos", "h"))
            .select(*keep, "pos",
                    parse_weather_hour(F.col("h.time")).alias("weather_timestamp"),
                    F.col("h.wave_height").alias("wave_height_m"),
                    F.col("h.wind_speed_10m").alias("wind_speed_kmh"),
                    F.col("h.ocean_current_velocity").alias("ocean_current_kmh"))
            .where(F.col("weather_timestamp").isNotNull()))


def unnest_weather(documents: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Bronze weather documents to silver hourly rows with valid UTC hours."""
    return (hourly_rows(documents)
            .select(*SILVER_WEATHER_COLUMNS[:-1], processing_time(ingested_at).alias("ingested_at")))


def silver_weather(responses: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    return unnest_weather(bronze_weather(responses), ingested_at)


def weather_hourly_upsert(responses: DataFrame) -> DataFrame:
    """One row per (port_name, hour) across all landings, the latest-landed response winning.

    Within the winning response a repeated hour takes the later array position.
    """
    rows = hourly_rows(responses.where(F.col("status") == 200),
                       keep=("port_name", "landing_id", "landed_at"))
    return (rows.groupBy("port_name", "weather_timestamp")
            .agg(F.max_by(F.struct("wave_height_m", "wind_speed_kmh", "ocean_current_kmh", "landing_id"),
                          F.struct("landed_at", "landing_id", "pos")).alias("w"))
            .select("port_name", "weather_timestamp", "w.wave_height_m", "w.wind_speed_kmh",
                    "w.ocean_current_kmh", "w.landing_id"))
