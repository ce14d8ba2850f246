"""Waves expected at each port: a daily cycle and a slow one, fitted to the port's past weather."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import weather as wx
from tidewater.session import fresh_dir
from tidewater.sources.tables import LandedInputs

DAY_HOURS = 24.0
# Slow cycles that are tried: from three days up to the length of the past.
SHORTEST_SLOW_HOURS = 72.0
SLOW_CYCLES = 60

WAVE_MODEL = ("port_name string, level double, day_cos double, day_sin double, slow_hours double, slow_cos double, "
              "slow_sin double, lowest double, highest double")


def _design(hours: np.ndarray, cycles: list[float]) -> np.ndarray:
    angles = [2 * np.pi * hours / cycle for cycle in cycles]
    return np.column_stack([np.ones(len(hours)), *[wave(a) for a in angles for wave in (np.cos, np.sin)]])


def _fit_port(past: pd.DataFrame) -> pd.DataFrame:
    """Least squares over a port's hours; the slow cycle is the one that leaves the smallest error."""
    hours, height = past["hour"].to_numpy(dtype=float), past["wave_height_m"].to_numpy(dtype=float)
    span = np.ptp(hours)
    options = [[DAY_HOURS]] if span >= DAY_HOURS else [[]]
    if span >= 2 * SHORTEST_SLOW_HOURS:
        options = [[DAY_HOURS, slow] for slow in np.geomspace(SHORTEST_SLOW_HOURS, span, SLOW_CYCLES)]
    fits = []
    for cycles in options:
        design = _design(hours, cycles)
        weights = np.linalg.lstsq(design, height, rcond=None)[0]
        fits.append((float(np.sum((design @ weights - height) ** 2)), cycles, weights))
    _, cycles, weights = min(fits, key=lambda fit: fit[0])
    level, day_cos, day_sin, slow_cos, slow_sin = [*weights, *[0.0] * (5 - len(weights))]
    return pd.DataFrame([[past["port_name"].iloc[0], level, day_cos, day_sin, cycles[1] if len(cycles) > 1 else DAY_HOURS,
                          slow_cos, slow_sin, height.min(), height.max()]], columns=[c.split()[0] for c in WAVE_MODEL.split(", ")])


def _hour(time: str) -> Column:
    return F.unix_seconds(time) / 3600


def fit_waves(past: DataFrame) -> DataFrame:
    """One row per port: its wave model, from hourly weather. A port has one row per hour, however many vessels call."""
    known = past.where("port_name is not null and wave_height_m is not null")
    return (known.select("port_name", _hour("weather_timestamp").alias("hour"), "wave_height_m")
            .groupBy("port_name").applyInPandas(_fit_port, WAVE_MODEL))


def expected_waves(model: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """(port_name, weather_timestamp, forecast_m) for ``hours`` hours from ``start``, within the heights the port has seen."""
    ahead = F.sequence(F.lit(start), F.lit(start + dt.timedelta(hours=hours - 1)), F.expr("INTERVAL 1 HOUR"))
    day, slow = (2 * np.pi * _hour("weather_timestamp") / cycle for cycle in (F.lit(DAY_HOURS), F.col("slow_hours")))
    height = (F.col("level") + F.col("day_cos") * F.cos(day) + F.col("day_sin") * F.sin(day)
              + F.col("slow_cos") * F.cos(slow) + F.col("slow_sin") * F.sin(slow))
    return (model.withColumn("weather_timestamp", F.explode(ahead))
            .select("port_name", "weather_timestamp",
                    F.greatest(F.lit(0.0), F.least(F.greatest(height, "lowest"), "highest")).alias("forecast_m")))


def forecast_errors(forecast: DataFrame, past: DataFrame) -> DataFrame:
    """Per port: mean error of the forecast in metres beside that of repeating the port's last known height."""
    last = (past.where("wave_height_m is not null").groupBy("port_name")
            .agg(F.max_by("wave_height_m", "weather_timestamp").alias("_last")))
    return (forecast.where("wave_height_m is not null").join(last, "port_name").groupBy("port_name")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg(F.abs(F.col("forecast_m") - F.col("wave_height_m"))).alias("error_m"),
                 F.avg(F.abs(F.col("_last") - F.col("wave_height_m"))).alias("last_value_error_m")))


def wave_forecast(spark: SparkSession, tables_dir: str, start: dt.datetime = dt.datetime(2025, 5, 16, tzinfo=dt.timezone.utc),
                  hours: int = 14 * 24) -> DataFrame:
    """Hourly waves per port for two weeks from ``start``, from earlier weather only, beside what came.

    The fitted models and the errors are saved as tables ``model`` and ``errors`` in a new folder
    of the shared one.
    """
    hourly = (wx.weather_hourly_upsert(LandedInputs(spark, tables_dir).weather_responses)
              .select("port_name", "weather_timestamp", "wave_height_m"))
    past, root = hourly.where(F.col("weather_timestamp") < F.lit(start)), fresh_dir(spark, "wave-forecast")
    fit_waves(past).write.parquet(f"{root}/model")
    forecast = (expected_waves(spark.read.schema(WAVE_MODEL).parquet(f"{root}/model"), start, hours)
                .join(hourly, ["port_name", "weather_timestamp"], "left"))
    forecast_errors(forecast, past).write.parquet(f"{root}/errors")
    return forecast
