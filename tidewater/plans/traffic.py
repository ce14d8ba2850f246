"""Port traffic over any range of days, and dates on which a port's traffic changed for good.

Distinct vessels and medians of a range can't be added up from daily numbers. Each port
and day therefore keeps a small summary that can be merged: a HyperLogLog sketch of its
vessels and a KLL sketch of its visit lengths. Summaries are written once per day; a range
of any length is answered from them without reading events again.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.operators import events as ev
from tidewater.plans.activity import port_daily_activity
from tidewater.session import fresh_dir
from tidewater.sources.lake import present_days, read_days, write_days
from tidewater.sources.tables import LandedInputs

# Sketch sizes: a vessel estimate has a standard error of 0.8 %, a median's rank one of about 0.4 %.
VESSEL_SKETCH_BITS = 14
VISIT_SKETCH_SIZE = 800


def daily_summaries(events: DataFrame) -> DataFrame:
    """(port, run_date, events, vessels, visit_hours): one mergeable summary per port and day.

    ``events`` are silver rows with a ``port``; rows where it is null are left out.
    """
    # Sketches skip empty text, so they get a hash of the id.
    vessels = F.hll_sketch_agg(F.xxhash64("vessel_id"), VESSEL_SKETCH_BITS)
    visit = F.when(F.col("port_visit_duration_hrs") > 0, F.col("port_visit_duration_hrs"))
    return (events.where(F.col("port").isNotNull()).groupBy("port", "run_date")
            .agg(F.count(F.lit(1)).alias("events"), vessels.alias("vessels"),
                 F.kll_sketch_agg_double(visit, VISIT_SKETCH_SIZE).alias("visit_hours")))


def port_summaries(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Summaries of the known ports from the landings in effect, for the given days or all."""
    t = LandedInputs(spark, tables_dir)
    landed = t.vessel_events if days is None else t.vessel_events.where(F.col("run_date").isin(list(days)))
    return daily_summaries(ev.silver_events(landed).withColumn("port", t.port_rules.port_of("port_name", unknown=None)))


def store_summaries(spark: SparkSession, tables_dir: str, root: str, days: Iterable | None = None) -> dict[dt.date, int]:
    """Write the summaries of the given days (default: all landed days); other days keep theirs."""
    days = present_days(LandedInputs(spark, tables_dir).vessel_events) if days is None else list(days)
    return write_days(port_summaries(spark, tables_dir, days), root, days)


def _answers(over: Window | None = None) -> list[Column]:
    """Merged events, vessels and median visit, of groups or of the rows in a window."""
    def merged(total: Column) -> Column:
        return total if over is None else total.over(over)
    visits = merged(F.kll_merge_agg_double("visit_hours"))
    return [merged(F.sum("events")).alias("events"),
            F.hll_sketch_estimate(merged(F.hll_union_agg("vessels"))).alias("vessels_estimate"),
            F.when(F.kll_sketch_get_n_double(visits) > 0, F.kll_sketch_get_quantile_double(visits, F.lit(0.5)))
            .alias("median_visit_hrs")]


def traffic_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events, distinct vessels and median visit length per port from ``first`` through ``last``."""
    return summaries.where(F.col("run_date").between(first, last)).groupBy("port").agg(*_answers())


def rolling_traffic(summaries: DataFrame, days: Sequence[dt.date], width: int = 28) -> DataFrame:
    """Traffic per port over the ``width`` days that end on each of ``days``; windows without events give no row.

    The window holds one row per port and day, however many events the days have.
    """
    reached = (summaries.select("port", F.explode(F.sequence("run_date", F.date_add("run_date", width - 1))).alias("run_date"))
               .where(F.col("run_date").isin(list(days))).distinct())
    daily = reached.join(summaries, ["port", "run_date"], "full").withColumn("_day", F.unix_date("run_date"))
    window = Window.partitionBy("port").orderBy("_day").rangeBetween(1 - width, 0)
    return daily.select("port", "run_date", *_answers(window)).where(F.col("run_date").isin(list(days)))


def port_traffic_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known port and landed day: events, distinct vessels and median visit length of the last 28 days."""
    root = fresh_dir(spark, "port-summaries")
    days = list(store_summaries(spark, tables_dir, root))
    # Without any landed day nothing is stored.
    return rolling_traffic(read_days(spark, root) if days else port_summaries(spark, tables_dir), days)


def level_shifts(values: np.ndarray, weekdays: np.ndarray, shortest: int = 7) -> list[int]:
    """Positions at which a daily series moves to a lasting new level.

    Of all ways to cut the series, freed of its weekly pattern, into segments of at least
    ``shortest`` days, this is the one with the smallest squared error plus a price per cut.
    The price follows from how much neighbouring days differ, so noise alone gives no cut.
    """
    n = len(values)
    level = values - pd.Series(values).groupby(weekdays).transform("mean").to_numpy()
    price = 3 * math.log(n) * float(np.mean(np.diff(level) ** 2)) / 2 if n > 1 else 0.0
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level ** 2))

    # best[end]: cost and cuts of the best way to split the days before ``end``.
    best: dict[int, tuple[float, list[int]]] = {0: (-price, [])}
    for end in range(shortest, n + 1):
        for start in [s for s in best if s <= end - shortest]:
            error = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)
            cost, cuts = best[start][0] + price + error, best[start][1] + [start] * (start > 0)
            known = best.get(end)
            tied = known is not None and abs(cost - known[0]) <= 1e-6
            if known is None or ((len(cuts), cuts) < (len(known[1]), known[1]) if tied else cost < known[0]):
                best[end] = (cost, cuts)
    return best[n][1] if n in best else []


def port_activity_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which a known port's daily visits moved to a lasting new level, with the means before and after."""
    days = pd.Index(present_days(LandedInputs(spark, tables_dir).vessel_events))

    def shifts(series: pd.DataFrame) -> pd.DataFrame:
        visits = series.set_index("run_date")["port_visits"].reindex(days, fill_value=0).to_numpy(dtype=float)
        cuts = level_shifts(visits, np.array([day.weekday() for day in days]))
        edges = [0, *cuts, len(days)]
        means = [visits[start:end].mean() for start, end in zip(edges, edges[1:])]
        return pd.DataFrame({"port": series["port"].iloc[0], "shift_date": pd.Series([days[cut] for cut in cuts], dtype=object),
                             "visits_before": means[:-1], "visits_after": means[1:]})

    # One group holds one row per day, however many visits the port has.
    daily = port_daily_activity(spark, tables_dir).select("port", "run_date", "port_visits")
    return daily.groupBy("port").applyInPandas(
        shifts, "port string, shift_date date, visits_before double, visits_after double")
