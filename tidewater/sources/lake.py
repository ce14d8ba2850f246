"""Day-partitioned lake tables: writing whole days and reading them back.

A job writes the days it processed with dynamic partition overwrite, so other
days stay as they are. Days that were processed but produced no rows are
emptied explicitly, because dynamic overwrite only touches days that appear in
the data. Per-day row counts come from the write job itself through
``DataFrame.observe``, so nothing is computed twice and no rows are collected:
only the list of processed dates and one count per date come back. They are one
histogram with a bin for each day, so a row costs about the same however many days
are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import fresh_dir

PARTITION = "run_date"


def _as_dates(days: Iterable) -> list[dt.date]:
    out = []
    for d in days:
        out.append(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
    return sorted(set(out))


def partition_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{PARTITION}={day.isoformat()}"


def write_days(df: DataFrame, root: str, days: Iterable, fmt: str = "parquet",
               extra_partitions: tuple[str, ...] = (), empty_days: bool = True,
               rebalance: bool = True) -> dict[dt.date, int]:
    """Overwrite the given days of a table partitioned by ``run_date``.

    ``df`` must only hold rows of those days. Returns rows written per day.
    With ``empty_days`` a processed day without rows is rewritten empty, so a
    rerun that now yields nothing does not leave stale rows behind.
    """
    spark = df.sparkSession
    dates = _as_dates(days)
    if not dates:
        return {}
    observation = Observation(f"rows_per_day_{id(df)}")
    # With a bin for every day the histogram is exact; merged parts may hold a day twice.
    day = F.when(F.col(PARTITION).isin(dates), F.unix_date(PARTITION).cast("double"))
    per_day = F.histogram_numeric(day, F.lit(max(len(dates), 2))).alias("per_day")
    # One task per day partition is the wrong shape for a hot day; rebalance
    # splits large days and merges small ones into sensible files. Rows are counted
    # above it: below, the count is lost when the whole result is empty.
    observed = (df.hint("rebalance", PARTITION) if rebalance else df).observe(observation, per_day)
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer = writer.partitionBy(PARTITION, *extra_partitions)
    getattr(writer, fmt)(root)
    counts = dict.fromkeys(dates, 0)
    for day_number, rows in observation.get["per_day"] or []:
        counts[dt.date(1970, 1, 1) + dt.timedelta(round(day_number))] += int(rows)
    if empty_days:
        schema = T.StructType([f for f in df.schema.fields
                               if f.name not in (PARTITION, *extra_partitions)])
        for day, n in counts.items():
            if n == 0:
                write_empty_day(spark, schema, root, day, fmt)
    return counts


def write_empty_day(spark: SparkSession, schema: T.StructType, root: str, day: dt.date,
                    fmt: str = "parquet") -> None:
    """Replace one day partition by an empty one that keeps the schema."""
    empty = spark.createDataFrame([], schema)
    getattr(empty.write.mode("overwrite"), fmt)(partition_path(root, day))


def read_days(spark: SparkSession, root: str, schema: T.StructType | str | None = None,
              days: Iterable | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table, pruned to ``days`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = getattr(reader, fmt)(root)
    if days is not None:
        df = df.where(F.col(PARTITION).isin(_as_dates(days)))
    return df


def fetched(rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written to a new shared folder: later steps read them there and repeat no request or computation."""
    spark = rows.sparkSession
    path = fresh_dir(spark, purpose)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def present_days(df: DataFrame) -> list[dt.date]:
    """Distinct run dates of a DataFrame (a short list: one entry per day)."""
    return sorted(r[0] for r in df.select(PARTITION).distinct().collect() if r[0] is not None)
