"""The lake queries agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tidewater.plans import lake
from tests.conftest import check_against_sql, duck

# Hour totals are rounded to two decimals; where an exact sum sits on a rounding
# midpoint the engines may pick different neighbours, which both count as right.
MIDPOINT = 0.0100001

CASES = [
    ("vessel_metrics", lake.vessel_metrics, lake.VESSEL_METRICS_SQL),
    ("operational_impact", lake.operational_impact, lake.OPERATIONAL_IMPACT_SQL),
    ("ready_days", lake.ready_days, lake.READY_DAYS_SQL),
    ("ingest_counts", lake.ingest_counts, lake.INGEST_COUNTS_SQL),
    ("landing_status", lake.landing_status, lake.LANDING_STATUS_SQL),
    ("feed_page_audit", lake.feed_page_audit, lake.FEED_PAGE_AUDIT_SQL),
    ("feed_page_quarantine", lake.feed_page_quarantine, lake.FEED_PAGE_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables, folder, name, query, sql):
    path = tables(folder)
    check_against_sql(query(spark, path), duck(path), sql, tol=MIDPOINT, label=f"{name} {folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", [
    ("silver_events", lake.silver_events, lake.SILVER_EVENTS_SQL),
    ("silver_weather", lake.silver_weather, lake.SILVER_WEATHER_SQL),
    ("bronze_weather", lake.bronze_weather, lake.BRONZE_WEATHER_SQL),
], ids=["silver_events", "silver_weather", "bronze_weather"])
def test_tables_match_reference_sql(spark, tables, folder, name, query, sql):
    path = tables(folder)
    df = query(spark, path)
    columns = [c for c in df.columns if c != "ingested_at"]
    check_against_sql(df, duck(path), sql, columns=columns, label=f"{name} {folder}")
