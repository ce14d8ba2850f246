"""Reusable DuckDB SQL pieces for the reference statements kept beside each plan.

The reference statements are plain SQL over the landed tables registered as
views under their own names. They state what a plan returns so tests can
compare the Spark result with an independent engine.
"""

from __future__ import annotations

ISO_INSTANT_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
WEATHER_HOUR_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def instant(expr: str) -> str:
    """ISO-8601 instant with zone to a UTC timestamp, else null."""
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_INSTANT_RE}') "
            f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END")


def weather_hour(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{WEATHER_HOUR_RE}') "
            f"THEN TRY_CAST({expr} || ':00' AS TIMESTAMP) END")


def port_of(expr: str) -> str:
    """First alias rule (by rule_order) whose pattern occurs in the name, ignoring case only."""
    return (f"coalesce((SELECT arg_min(alias_port, alias_order) FROM (SELECT port_name AS alias_port, "
            f"rule_order AS alias_order, pattern AS alias_pattern FROM port_aliases) "
            f"WHERE contains(lower({expr}), lower(alias_pattern))), 'Outros')")


CURRENT_ROWS = """
landing AS (
  SELECT request_region, run_date, landing_id, max(landed_at) AS landed_at, count(*) AS n
  FROM vessel_events GROUP BY request_region, run_date, landing_id),
cur_landing AS (
  SELECT * FROM landing QUALIFY row_number() OVER (
    PARTITION BY request_region, run_date ORDER BY landed_at DESC, landing_id DESC) = 1),
cur AS (
  SELECT e.* FROM vessel_events e
  SEMI JOIN cur_landing c USING (request_region, run_date, landing_id))"""

SILVER = CURRENT_ROWS + f""",
silver AS (
  SELECT run_date, id AS event_id, type AS event_type,
         {instant('start')} AS start_timestamp, {instant('"end"')} AS end_timestamp,
         vessel.id AS vessel_id, vessel.name AS vessel_name, vessel.type AS vessel_type,
         vessel.flag AS vessel_flag, port_visit.durationHrs AS port_visit_duration_hrs,
         port_visit.startAnchorage.name AS port_name, loitering.totalTimeHours AS loitering_duration_hrs,
         loitering.averageDistanceFromShoreKm AS loitering_dist_shore_km,
         gap.durationHours AS gap_duration_hrs, gap.intentionalDisabling AS gap_is_intentional
  FROM cur WHERE vessel.id IS NOT NULL)"""

LATEST_WEATHER = """
latest_resp AS (
  SELECT * FROM weather_responses QUALIFY row_number() OVER (
    PARTITION BY run_date, port_name ORDER BY landed_at DESC, landing_id DESC) = 1)"""

def hourly(name: str, keep: str, source: str) -> str:
    """CTE ``name``: one row per array position of each successful response with a valid hour."""
    return f"""
{name} AS (
  SELECT {keep}, u.i AS pos,
         {weather_hour('hourly.time[u.i]')} AS weather_timestamp,
         hourly.wave_height[u.i] AS wave_height_m,
         hourly.wind_speed_10m[u.i] AS wind_speed_kmh,
         hourly.ocean_current_velocity[u.i] AS ocean_current_kmh
  FROM {source},
       LATERAL (SELECT unnest(range(1, 1 + greatest(len(hourly.time), len(hourly.wave_height),
                len(hourly.wind_speed_10m), len(hourly.ocean_current_velocity)))) AS i) u
  WHERE status = 200 AND hourly.time IS NOT NULL AND hourly.wave_height IS NOT NULL
    AND hourly.wind_speed_10m IS NOT NULL AND hourly.ocean_current_velocity IS NOT NULL
    AND {weather_hour('hourly.time[u.i]')} IS NOT NULL)"""


SILVER_WEATHER = LATEST_WEATHER + "," + hourly("silver_weather", "run_date, port_name", "latest_resp")

LATEST_VERSION = f"""
flat_all AS (
  SELECT id AS event_id, run_date, landing_id, landed_at, type AS event_type,
         {instant('start')} AS start_timestamp, {instant('"end"')} AS end_timestamp,
         vessel.id AS vessel_id, port_visit.durationHrs AS port_visit_duration_hrs,
         loitering.totalTimeHours AS loitering_duration_hrs, gap.durationHours AS gap_duration_hrs,
         gap.intentionalDisabling AS gap_is_intentional,
         vessel.name AS vessel_name, vessel.type AS vessel_type, vessel.flag AS vessel_flag,
         port_visit.startAnchorage.name AS port_name,
         loitering.averageDistanceFromShoreKm AS loitering_dist_shore_km
  FROM vessel_events WHERE id IS NOT NULL),
lev AS (
  SELECT * FROM flat_all QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY landed_at DESC, landing_id DESC,
    run_date DESC NULLS LAST, event_type DESC NULLS LAST, start_timestamp DESC NULLS LAST,
    end_timestamp DESC NULLS LAST, vessel_id DESC NULLS LAST, port_visit_duration_hrs DESC NULLS LAST,
    loitering_duration_hrs DESC NULLS LAST, gap_duration_hrs DESC NULLS LAST,
    gap_is_intentional DESC NULLS LAST, vessel_name DESC NULLS LAST, vessel_type DESC NULLS LAST,
    vessel_flag DESC NULLS LAST, port_name DESC NULLS LAST, loitering_dist_shore_km DESC NULLS LAST) = 1)"""
