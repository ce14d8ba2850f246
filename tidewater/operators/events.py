"""Flattening landed events into typed silver rows, and event versions.

Silver rows are the feed's nested events projected to 15 flat columns plus
``run_date``. Times are parsed strictly (see :mod:`tidewater.functions.times`);
absent kinds arrive as null structs and give null columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import parse_instant
from tidewater.operators.landings import current_rows

SILVER_EVENT_COLUMNS = [
    "run_date", "event_id", "event_type", "start_timestamp", "end_timestamp",
    "vessel_id", "vessel_name", "vessel_type", "vessel_flag",
    "port_visit_duration_hrs", "port_name", "loitering_duration_hrs",
    "loitering_dist_shore_km", "gap_duration_hrs", "gap_is_intentional", "ingested_at",
]


def processing_time(ingested_at: dt.datetime | None = None) -> Column:
    """One processing time for all rows of a query; a fixed value when given."""
    if ingested_at is None:
        return F.current_timestamp()
    return F.lit(ingested_at).cast("timestamp")


def event_columns(prefix: str = "") -> dict[str, Column]:
    """The flat columns of a nested event, keyed by silver name."""
    p = prefix
    return {
        "event_id": F.col(f"{p}id"),
        "event_type": F.col(f"{p}type"),
        "start_timestamp": parse_instant(F.col(f"{p}start")),
        "end_timestamp": parse_instant(F.col(f"{p}end")),
        "vessel_id": F.col(f"{p}vessel.id"),
        "vessel_name": F.col(f"{p}vessel.name"),
        "vessel_type": F.col(f"{p}vessel.type"),
        "vessel_flag": F.col(f"{p}vessel.flag"),
        "port_visit_duration_hrs": F.col(f"{p}port_visit.durationHrs").cast("double"),
        "port_name": F.col(f"{p}port_visit.startAnchorage.name"),
        "loitering_duration_hrs": F.col(f"{p}loitering.totalTimeHours").cast("double"),
        "loitering_dist_shore_km": F.col(f"{p}loitering.averageDistanceFromShoreKm").cast("double"),
        "gap_duration_hrs": F.col(f"{p}gap.durationHours").cast("double"),
        "gap_is_intentional": F.col(f"{p}gap.intentionalDisabling").cast("boolean"),
    }


def flatten_events(rows: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Nested events (with run_date) to silver rows; rows without a vessel id are dropped.

    Empty-string ids, null times and repeated rows stay.
    """
    cols = event_columns()
    return (rows.where(F.col("vessel.id").isNotNull())
            .select(F.col("run_date"), *[c.alias(n) for n, c in cols.items()],
                    processing_time(ingested_at).alias("ingested_at")))


def silver_events(vessel_events: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Silver events: current landings only, flattened, vessel id required."""
    return flatten_events(current_rows(vessel_events), ingested_at)


# Columns of an event version, in the order used to break ties between
# differing rows of one landing (after landed_at and landing_id).
VERSION_COLUMNS = [
    "event_id", "run_date", "landing_id", "landed_at", "event_type", "start_timestamp",
    "end_timestamp", "vessel_id", "port_visit_duration_hrs", "loitering_duration_hrs",
    "gap_duration_hrs", "gap_is_intentional",
]

# Further attributes of a version that some analyses need; they break ties last.
VERSION_EXTRAS = [
    "vessel_name", "vessel_type", "vessel_flag", "port_name", "loitering_dist_shore_km",
]


def event_versions(vessel_events: DataFrame, latest: bool = True, extras: bool = True) -> DataFrame:
    """One row per event id: the version from its latest (or first) landing.

    The winner is the greatest (landed_at, landing_id, then the version columns
    in order, nulls lowest) for ``latest``, the smallest (landed_at,
    landing_id) then greatest columns otherwise. An id missing from a later
    landing keeps its older version. A partial aggregate per id keeps hot ids
    and repeated deliveries cheap to shuffle.
    """
    cols = event_columns()
    flat = vessel_events.where(F.col("id").isNotNull()).select(
        F.col("id").alias("event_id"), "run_date", "landing_id", "landed_at",
        *[cols[n].alias(n) for n in VERSION_COLUMNS[4:]],
        *([cols[n].alias(n) for n in VERSION_EXTRAS] if extras else []))
    rest = [c for c in VERSION_COLUMNS if c not in ("event_id", "landing_id", "landed_at")]
    rest += VERSION_EXTRAS if extras else []
    if latest:
        key = F.struct("landed_at", "landing_id", *rest)
        best = F.max(key)
    else:
        # Earliest landing first, then the greatest row within it.
        neg = F.struct((F.unix_micros("landed_at") * -1).alias("neg_at"),
                       (F.col("landing_id") * -1).alias("neg_id"), *rest)
        best = F.max(neg)
    picked = flat.groupBy("event_id").agg(best.alias("v"))
    if latest:
        out = picked.select("event_id", "v.*")
    else:
        out = picked.select("event_id", F.timestamp_micros(F.col("v.neg_at") * -1).alias("landed_at"),
                            (F.col("v.neg_id") * -1).alias("landing_id"),
                            *[F.col(f"v.{c}").alias(c) for c in rest])
    return out.select(*VERSION_COLUMNS, *(VERSION_EXTRAS if extras else []))


def latest_event_version(vessel_events: DataFrame) -> DataFrame:
    """Each event id once, in the version from its latest landing."""
    return event_versions(vessel_events, latest=True, extras=False)
