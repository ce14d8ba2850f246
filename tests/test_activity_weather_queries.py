"""Activity, weather and network queries agree with reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql, duck
from tidewater.plans import activity as a
from tidewater.plans import feed_quality as q
from tidewater.plans import network as n
from tidewater.plans import weather as w

MIDPOINT = 0.0100001

CASES = [
    ("daily_active_vessels", a.daily_active_vessels, a.DAILY_ACTIVE_VESSELS_SQL),
    ("event_type_daily_pivot", a.event_type_daily_pivot, a.EVENT_TYPE_DAILY_PIVOT_SQL),
    ("port_daily_activity", a.port_daily_activity, a.PORT_DAILY_ACTIVITY_SQL),
    ("top_loitering_vessels_daily", a.top_loitering_vessels_daily, a.TOP_LOITERING_VESSELS_DAILY_SQL),
    ("vessel_rolling_port_hours", a.vessel_rolling_port_hours, a.VESSEL_ROLLING_PORT_HOURS_SQL),
    ("loitering_sliding_windows", a.loitering_sliding_windows, a.LOITERING_SLIDING_WINDOWS_SQL),
    ("flag_activity_cube", a.flag_activity_cube, a.FLAG_ACTIVITY_CUBE_SQL),
    ("region_event_counts", a.region_event_counts, a.REGION_EVENT_COUNTS_SQL),
    ("duplicate_event_deliveries", a.duplicate_event_deliveries, a.DUPLICATE_EVENT_DELIVERIES_SQL),
    ("metrics_rerun_changes", a.metrics_rerun_changes, a.METRICS_RERUN_CHANGES_SQL),
    ("run_day_alignment", a.run_day_alignment, a.RUN_DAY_ALIGNMENT_SQL),
    ("vessel_renames", a.vessel_renames, a.VESSEL_RENAMES_SQL),
    ("anchorage_port_mapping", a.anchorage_port_mapping, a.ANCHORAGE_PORT_MAPPING_SQL),
    ("landing_lateness", a.landing_lateness, a.LANDING_LATENESS_SQL),
    ("missing_landings", a.missing_landings, a.MISSING_LANDINGS_SQL),
    ("port_weekly_rollup", a.port_weekly_rollup, a.PORT_WEEKLY_ROLLUP_SQL),
    ("vessel_type_mix_by_port", a.vessel_type_mix_by_port, a.VESSEL_TYPE_MIX_BY_PORT_SQL),
    ("vessel_metrics_range", a.vessel_metrics_range, a.VESSEL_METRICS_RANGE_SQL),
    ("weather_hourly_upsert", w.weather_hourly_upsert, w.WEATHER_HOURLY_UPSERT_SQL),
    ("port_weather_daily", w.port_weather_daily, w.PORT_WEATHER_DAILY_SQL),
    ("impact_weather_asof", w.impact_weather_asof, w.IMPACT_WEATHER_ASOF_SQL),
    ("loitering_weather_exposure", w.loitering_weather_exposure, w.LOITERING_WEATHER_EXPOSURE_SQL),
    ("port_arrival_weather", w.port_arrival_weather, w.PORT_ARRIVAL_WEATHER_SQL),
    ("event_validation_report", a.event_validation_report, a.EVENT_VALIDATION_REPORT_SQL),
    ("event_time_quarantine", a.event_time_quarantine, a.EVENT_TIME_QUARANTINE_SQL),
    ("weather_hourly_filled", w.weather_hourly_filled, w.WEATHER_HOURLY_FILLED_SQL),
    ("wave_height_port_pivot", w.wave_height_port_pivot, w.WAVE_HEIGHT_PORT_PIVOT_SQL),
    ("weather_hour_completeness", w.weather_hour_completeness, w.WEATHER_HOUR_COMPLETENESS_SQL),
    ("impact_by_sea_state", w.impact_by_sea_state, w.IMPACT_BY_SEA_STATE_SQL),
    ("impact_weather_coverage", w.impact_weather_coverage, w.IMPACT_WEATHER_COVERAGE_SQL),
    ("select_feed_events", a.select_feed_events, a.SELECT_FEED_EVENTS_SQL),
    ("berth_waiting_weather", w.berth_waiting_weather, w.BERTH_WAITING_WEATHER_SQL),
    ("weather_waiting_effect", w.weather_waiting_effect, w.WEATHER_WAITING_EFFECT_SQL),
    ("rough_sea_episodes", w.rough_sea_episodes, w.ROUGH_SEA_EPISODES_SQL),
    ("unidentified_event_matches", q.unidentified_event_matches, q.UNIDENTIFIED_EVENT_MATCHES_SQL),
    ("port_call_chain", w.port_call_chain, w.PORT_CALL_CHAIN_SQL),
    ("co_loitering_components", n.co_loitering_components, n.CO_LOITERING_COMPONENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, folder, name, query, sql):
    path = tables(folder)
    check_against_sql(query(spark, path), duck(path), sql, tol=MIDPOINT, label=f"{name} {folder}")
