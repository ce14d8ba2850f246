"""Networks of vessels and ports: vessels linked through loitering together, central anchorages, common routes.

Two vessels are linked when both loiter at the same known port in the same
UTC hour; the groups of vessels linked directly or through others are the
connected components of that graph (:mod:`tidewater.operators.graph`).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.ports import UNKNOWN_PORT
from tidewater.functions.times import floor_hour
from tidewater.operators import events as ev
from tidewater.operators import sequence as sq
from tidewater.operators.graph import connected_components, node_importance
from tidewater.plans.sql_fragments import LATEST_VERSION, SILVER, port_of
from tidewater.sources.tables import LandedInputs


def co_loitering_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linked vessel: its component (smallest vessel id in it) and the component's size."""
    t = LandedInputs(spark, tables_dir)
    silver = ev.silver_events(t.vessel_events)
    loitering = (silver.where((F.col("loitering_duration_hrs") > 0) & F.col("start_timestamp").isNotNull())
                 .select("vessel_id", t.port_rules.port_of("port_name").alias("port"),
                         floor_hour("start_timestamp").alias("hour"))
                 .where(F.col("port") != UNKNOWN_PORT))
    groups = loitering.select("vessel_id", F.struct("port", "hour").alias("port_hour"))
    return (connected_components(groups, "vessel_id", "port_hour")
            .select("vessel_id", F.col("component").alias("component_id"),
                    F.col("component_size").cast("long").alias("component_size")))


IN_ORDER = ("start_timestamp", ["event_id"])


def _port_visits(vessel_events: DataFrame) -> DataFrame:
    """Port visits whose place in their vessel's journey is known, each event once."""
    return (ev.event_versions(vessel_events)
            .where("event_type = 'port_visit' and vessel_id is not null and start_timestamp is not null")
            .select("event_id", "vessel_id", "start_timestamp", "port_name"))


def anchorage_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchorages by how central they are in the vessels' moves from one to the next; names differ by more than case."""
    name = F.lower(F.regexp_replace("port_name", r"(?U)^\s+|\s+$", ""))
    visits = _port_visits(LandedInputs(spark, tables_dir).vessel_events).withColumn("anchorage", name).where("anchorage <> ''")
    moves = (sq.next_row(visits, "vessel_id", *IN_ORDER, ["anchorage"]).where("next_anchorage <> anchorage")
             .groupBy(F.col("anchorage").alias("source"), F.col("next_anchorage").alias("target"))
             .agg(F.count(F.lit(1)).alias("weight")))
    counts = visits.groupBy("anchorage").agg(F.count(F.lit(1)).alias("visits")).checkpoint()
    importance = node_importance(counts.select(F.col("anchorage").alias("node")), moves)
    return counts.join(importance.withColumnRenamed("node", "anchorage"), "anchorage").select("anchorage", "visits", "importance")


def common_port_routes(spark: SparkSession, tables_dir: str, min_vessels: int = 3, min_share: float = 0.01) -> DataFrame:
    """Routes over three or more known ports that at least ``min_vessels`` and ``min_share`` of all vessels followed."""
    t = LandedInputs(spark, tables_dir)
    visits = (_port_visits(t.vessel_events).withColumn("port", t.port_rules.port_of("port_name", unknown=None))
              .where("port is not null"))
    # Visits to one port in a row are one call.
    calls = (sq.previous_row(visits, "vessel_id", *IN_ORDER, ["port"], keep_buckets=True)
             .where("prev_port is null or prev_port <> port").withColumn("_call", F.lit(1)))
    calls = sq.running_sum(calls, "vessel_id", *IN_ORDER, "_call", "place").select("vessel_id", "place", "port").checkpoint()
    vessels = calls.agg(F.count_distinct("vessel_id")).first()[0]
    lengths = list(sq.common_runs(calls, "vessel_id", "place", "port", max(min_vessels, math.ceil(vessels * min_share))))
    none = spark.createDataFrame([], "run array<string>, keys bigint, times bigint")
    return (reduce(DataFrame.unionByName, lengths[1:], none)
            .select(F.array_join("run", " > ").alias("route"), F.size("run").cast("long").alias("ports"),
                    F.col("keys").alias("vessels"), F.col("times").alias("trips")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CO_LOITERING_COMPONENTS_SQL = f"""
WITH RECURSIVE {SILVER},
member AS (
  SELECT DISTINCT vessel_id, {port_of('port_name')} AS port, date_trunc('hour', start_timestamp) AS hour
  FROM silver WHERE loitering_duration_hrs > 0 AND start_timestamp IS NOT NULL),
edge AS (
  SELECT a.vessel_id AS a, b.vessel_id AS b FROM member a JOIN member b
    ON a.port = b.port AND a.hour = b.hour AND a.vessel_id <> b.vessel_id
  WHERE a.port <> 'Outros'),
reach(v, c) AS (
  SELECT DISTINCT a, a FROM edge
  UNION
  SELECT e.b, r.c FROM reach r JOIN edge e ON r.v = e.a),
comp AS (SELECT v AS vessel_id, min(c) AS component_id FROM reach GROUP BY v)
SELECT vessel_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

# Every route of every vessel, however long.
COMMON_PORT_ROUTES_SQL = f"""
WITH RECURSIVE {LATEST_VERSION},
visit AS (
  SELECT vessel_id, start_timestamp, event_id, {port_of('port_name')} AS port FROM lev
  WHERE event_type = 'port_visit' AND vessel_id IS NOT NULL AND start_timestamp IS NOT NULL),
known AS (
  SELECT *, lag(port) OVER (PARTITION BY vessel_id ORDER BY start_timestamp, event_id) AS before
  FROM visit WHERE port <> 'Outros'),
call AS (
  SELECT vessel_id, port, row_number() OVER (PARTITION BY vessel_id ORDER BY start_timestamp, event_id) AS place
  FROM known WHERE before IS DISTINCT FROM port),
least AS (SELECT greatest(3, count(DISTINCT vessel_id) * 0.01) AS vessels FROM call),
followed AS (
  SELECT vessel_id, place, port AS route, 1 AS ports FROM call
  UNION ALL
  SELECT f.vessel_id, c.place, f.route || ' > ' || c.port, f.ports + 1
  FROM followed f JOIN call c ON c.vessel_id = f.vessel_id AND c.place = f.place + 1)
SELECT route, ports, count(DISTINCT vessel_id) AS vessels, count(*) AS trips FROM followed
WHERE ports >= 3 GROUP BY route, ports HAVING count(DISTINCT vessel_id) >= (SELECT vessels FROM least)
"""
