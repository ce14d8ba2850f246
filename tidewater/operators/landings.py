"""Which landing of a (request_region, run_date) request is in effect.

A request may be landed several times; the landing with the greatest
``landed_at`` (ties: greatest ``landing_id``) replaces the earlier ones. The
choice is made on the small table of landings (one row per landing, built with
a partial aggregate) and applied with a left-semi join, so the large event
table is neither windowed nor collected. The chosen landings, one short row per
request, are sent to every task, so event rows aren't shuffled to be filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST = ["request_region", "run_date"]


def landings(events: DataFrame) -> DataFrame:
    """One row per landing: request_region, run_date, landing_id, landed_at, rows."""
    return (events.groupBy(*REQUEST, "landing_id")
            .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("rows")))


def _pick(landing_table: DataFrame, latest: bool) -> DataFrame:
    order = F.struct("landed_at", "landing_id")
    chooser = F.max_by if latest else F.min_by
    return (landing_table.groupBy(*REQUEST)
            .agg(chooser(F.struct("landing_id", "landed_at", "rows"), order).alias("w"),
                 F.count(F.lit(1)).alias("landings"))
            .select(*REQUEST, "w.landing_id", "w.landed_at", "w.rows", "landings"))


def current_landings(events: DataFrame) -> DataFrame:
    """Per request: the landing in effect, its landed_at and rows, and how many landings exist."""
    return _pick(landings(events), latest=True)


def first_landings(events: DataFrame) -> DataFrame:
    """Per request: the earliest landing (smallest landed_at, then landing_id)."""
    return _pick(landings(events), latest=False)


def rows_of(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """Event rows that belong to the chosen landings."""
    return events.join(F.broadcast(chosen.select(*REQUEST, "landing_id")), [*REQUEST, "landing_id"], "left_semi")


def current_rows(events: DataFrame) -> DataFrame:
    """Event rows of the landings in effect; repeats and null vessels kept."""
    return rows_of(events, current_landings(events))


def first_rows(events: DataFrame) -> DataFrame:
    """Event rows of the first landing of each request."""
    return rows_of(events, first_landings(events))
