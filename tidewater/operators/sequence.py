"""Ordered per-key operations (previous row, next row, running totals) that split hot keys.

A window partitioned by vessel alone sends every event of a vessel to one
task; a vessel holding a large share of all events would then decide the
run time of the whole job. Here each key's timeline is cut into time buckets
(a UTC day by default) and windows run per (key, bucket). What crosses a
bucket edge - the last row of the previous bucket, the first row of the next,
the running total so far - comes from a summary with one row per (key,
bucket), which is small whatever the data volume, and is joined back. The
results equal those of a window over the whole key.

The order is ``(time, *tiebreak)`` and the bucket is taken from ``time``, so
ordering across buckets agrees with ordering inside one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.times import DAY_MICROS

BUCKET = "_bucket"
# Rows without a time sort first, as nulls do in an ascending window order.
NO_TIME_BUCKET = -(2 ** 63)
# A key as plain join columns: whether it is null, and its text otherwise. Equal
# keys give equal columns, so windows and joins on them are ordinary equi-keys
# and the join after a window reuses the window's partitioning.
PART = ["_knull", "_kval", BUCKET]


def _bucketed(df: DataFrame, key: str, time: str, width: int) -> DataFrame:
    if all(c in df.columns for c in PART):
        return df
    bucket = F.coalesce(F.floor(F.unix_micros(F.col(time)) / width), F.lit(NO_TIME_BUCKET))
    return (df.withColumn("_knull", F.col(key).isNull())
            .withColumn("_kval", F.coalesce(F.col(key).cast("string"), F.lit("")))
            .withColumn(BUCKET, bucket))


def _output(df: DataFrame, joined: DataFrame, extra: list[Column], keep_buckets: bool) -> DataFrame:
    """The input columns plus ``extra``; the bucket columns stay when asked, so a following
    sequence step over the same key and time reuses this partitioning instead of shuffling."""
    base = [c for c in df.columns if c not in PART]
    return joined.select(*base, *(PART if keep_buckets else []), *extra)


def previous_row(df: DataFrame, key: str, time: str, tiebreak: Sequence[str], values: Sequence[str],
                 prefix: str = "prev_", width: int = DAY_MICROS, keep_buckets: bool = False,
                 place: str | None = None) -> DataFrame:
    """Add ``prefix + v`` for each value: the value of the key's previous row (null for the first).

    With ``place``, also add a column of that name: how many rows of the key come before this one.
    """
    return _neighbour(df, key, time, tiebreak, values, prefix, width, False, keep_buckets, place)


def next_row(df: DataFrame, key: str, time: str, tiebreak: Sequence[str], values: Sequence[str],
             prefix: str = "next_", width: int = DAY_MICROS, keep_buckets: bool = False) -> DataFrame:
    """Add ``prefix + v`` for each value: the value of the key's next row (null for the last)."""
    return _neighbour(df, key, time, tiebreak, values, prefix, width, True, keep_buckets)


def _neighbour(df: DataFrame, key: str, time: str, tiebreak: Sequence[str], values: Sequence[str],
               prefix: str, width: int, forward: bool, keep_buckets: bool, place: str | None = None) -> DataFrame:
    b = _bucketed(df, key, time, width)
    inner = Window.partitionBy(*PART).orderBy(time, *tiebreak)
    payload = F.struct(*[F.col(v).alias(v) for v in values])
    shift = F.lead if forward else F.lag
    local = b.withColumn("_near", shift(payload).over(inner))
    # The edge row of every (key, bucket) - first looking forward, last looking back - is found
    # with a partial aggregate, so only one small row per key and bucket leaves each task.
    pick = F.min_by if forward else F.max_by
    edges = b.groupBy(*PART).agg(pick(payload, F.struct(time, *tiebreak)).alias("_edge"),
                                 *([F.count(F.lit(1)).alias("_rows")] if place else []))
    across = Window.partitionBy(*PART[:2]).orderBy(BUCKET)
    carry, extra = [shift("_edge").over(across).alias("_carry")], []
    if place:
        local = local.withColumn("_row", F.row_number().over(inner))
        carry.append((F.sum("_rows").over(across) - F.col("_rows")).alias("_before"))
        extra.append((F.col("_before") + F.col("_row") - 1).alias(place))
    joined = local.join(edges.select(*PART, *carry), PART, "left")
    near = F.coalesce(F.col("_near"), F.col("_carry"))
    return _output(df, joined, [near.getField(v).alias(prefix + v) for v in values] + extra, keep_buckets)


def running_sum(df: DataFrame, key: str, time: str, tiebreak: Sequence[str], value: str, out: str,
                width: int = DAY_MICROS, keep_buckets: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Like a window sum it ignores nulls and is null while every value so far is null.
    """
    b = _bucketed(df, key, time, width)
    inner = Window.partitionBy(*PART).orderBy(time, *tiebreak)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (b.withColumn("_local", F.sum(value).over(upto))
             .withColumn("_local_n", F.count(value).over(upto)))
    # Bucket totals with a partial aggregate: one small row per key and bucket leaves each task.
    totals = b.groupBy(*PART).agg(F.sum(value).alias("_total"), F.count(value).alias("_n"))
    before = (Window.partitionBy(*PART[:2]).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*PART, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset_n"))
    joined = local.join(offsets, PART, "left")
    total = F.when(F.col("_offset_n") + F.col("_local_n") > 0,
                   F.col("_offset") + F.coalesce(F.col("_local"), F.lit(0)))
    return _output(df, joined, [total.alias(out)], keep_buckets)


def count_ahead(df: DataFrame, key: str, time: str, span_micros: int, out: str) -> DataFrame:
    """Add ``out``: rows of the same key whose time lies in [time, time + span].

    Buckets are ``span`` wide, so the rows a row can see lie in its own bucket
    and the next one; each row is copied once into the previous bucket as a
    look-ahead row. The count is the difference of two running counts, up to
    time + span and up to just before time, so each row is added once however
    many others its span holds. Rows without a time see each other only.
    """
    own = (df.withColumn("_t", F.coalesce(F.unix_micros(F.col(time)), F.lit(-(2 ** 62))))
           .withColumn(BUCKET, F.floor(F.col("_t") / span_micros)).withColumn("_own", F.lit(True)))
    ahead = own.withColumn(BUCKET, F.col(BUCKET) - 1).withColumn("_own", F.lit(False))
    in_order = Window.partitionBy(key, BUCKET).orderBy("_t")
    reached = F.count(F.lit(1)).over(in_order.rangeBetween(Window.unboundedPreceding, span_micros))
    passed = F.count(F.lit(1)).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    counted = own.unionByName(ahead).withColumn(out, reached - passed)
    return counted.where("_own").select(*df.columns, out)


def common_runs(steps: DataFrame, key: str, place: str, value: str, least: int) -> Iterator[DataFrame]:
    """Runs of neighbouring values that at least ``least`` keys share, one table (run, keys, times) per length from 2.

    ``steps`` numbers each key's values by ``place`` without holes. A run can only be common if both
    runs that are one value shorter are, so each length is built from the common runs before it,
    joined by key and place. The lengths end where no run is common any more.
    """
    runs = steps.select(key, place, F.array(value).alias("run"))
    while True:
        following = runs.select(key, (F.col(place) - 1).alias(place), F.element_at("run", -1).alias("_last"))
        longer = runs.join(following, [key, place]).select(key, place, F.array_append("run", F.col("_last")).alias("run"))
        common = (longer.groupBy("run").agg(F.count_distinct(key).alias("keys"), F.count(F.lit(1)).alias("times"))
                  .where(F.col("keys") >= least).checkpoint())
        if common.isEmpty():
            return
        yield common
        runs = longer.join(common.select("run"), "run", "left_semi").checkpoint()
