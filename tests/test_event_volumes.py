"""Queries over landed events read and shuffle no more than they need."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.operators import landings as ld
from tidewater.plans import activity, models
from tidewater.sources.tables import VESSEL_EVENTS


@pytest.fixture
def folder(spark, scratch):
    """Made-up events: two vessels that alternate gaps and port visits, each event in a landing of its own."""
    at = dt.datetime(2025, 4, 1)
    rows = []
    for k in range(160):
        start, gap = at + dt.timedelta(days=k // 2, hours=k % 2), k % 4 < 2
        rows.append((f"e{k:03}", "gap" if gap else "port_visit", f"{start:%Y-%m-%dT%H:%M:%SZ}", f"{start:%Y-%m-%dT23:00:00Z}",
                     (f"v{k % 2}", "Old" if k < 80 else "New", "cargo", "BRA"), None if gap else (float(k), (f"Santos {k}",)),
                     None, (float(k), k % 3 == 0) if gap else None, [], "r", start.date(), k, start))
    spark.createDataFrame(rows, VESSEL_EVENTS).write.parquet(f"{scratch}/vessel_events.parquet")
    spark.createDataFrame([(1, "santos", "Santos")], "rule_order int, pattern string, port_name string").write.parquet(
        f"{scratch}/port_aliases.parquet")
    return scratch


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reads_events(df):
    return any("vessel_events" in file for file in df.inputFiles())


def test_rows_in_effect_are_not_shuffled(spark, folder):
    events = spark.read.parquet(f"{folder}/vessel_events.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(ld.current_rows(events))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ld.current_rows(events).count() == 80


def test_clusters_are_fitted_to_stored_profiles(spark, folder):
    clusters = models.vessel_behavior_clusters(spark, folder, k=2)
    assert not reads_events(clusters)
    assert {row.vessel_id: row.events for row in clusters.collect()} == {"v0": 80.0, "v1": 80.0}


def test_repeated_deliveries_send_each_row_once(spark, scratch):
    """Made-up deliveries: equal ones, two zeros that are equal, and a value against none."""
    def row(key, hours, landing):
        day = dt.date(2025, 4, landing)
        return (key, "gap", None, None, None, None, None, hours and (hours[0], None), None, "r", day, landing,
                dt.datetime(2025, 4, landing))

    rows = [row("same", (1.0,), 1), row("same", (1.0,), 2), row("zeros", (0.0,), 1), row("zeros", (-0.0,), 1),
            row("none", None, 1), row("none", (None,), 2), row("once", None, 1)]
    spark.createDataFrame(rows, VESSEL_EVENTS).write.parquet(f"{scratch}/vessel_events.parquet")
    found = activity.duplicate_event_deliveries(spark, scratch)
    assert "Expand" not in plan_of(found)
    assert sorted(map(tuple, found.collect())) == [("none", 2, 2, 2, True), ("same", 2, 2, 2, False), ("zeros", 2, 1, 1, False)]


def test_gap_classifier_is_fitted_to_stored_examples(spark, folder):
    scored = models.intentional_gap_classifier(spark, folder)
    assert not reads_events(scored)
    assert scored.count() == 50


def test_changes_of_reruns_do_not_shuffle_events(spark, folder):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan_of(activity.metrics_rerun_changes(spark, folder))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
