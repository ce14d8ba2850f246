"""Central anchorages, common routes, expected waves and vessel identities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import check_against_sql, duck
from tidewater.operators.graph import node_importance
from tidewater.operators.identity import link_quality, link_reports
from tidewater.plans import forecast, network, weather


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_routes_match_reference_sql(spark, tables, folder):
    path = tables(folder)
    check_against_sql(network.common_port_routes(spark, path), duck(path), network.COMMON_PORT_ROUTES_SQL, label=folder)


def test_importance_equals_dense_solution(spark):
    moves = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "d", 5), ("e", "a", 1)]
    names = list("abcdef")  # d and f have no moves of their own
    share = np.full((6, 6), 1 / 6)
    for source in {m[0] for m in moves}:
        row = np.zeros(6)
        for a, b, n in moves:
            if a == source:
                row[names.index(b)] += n
        share[names.index(source)] = row / row.sum()
    want = np.linalg.solve(np.eye(6) - 0.85 * share.T, np.full(6, 0.15 / 6))
    found = node_importance(spark.createDataFrame([(n,) for n in names], "node string"),
                            spark.createDataFrame(moves, "source string, target string, weight long")).collect()
    assert {r.node for r in found} == set(names)
    assert max(abs(r.importance - want[names.index(r.node)]) for r in found) < 1e-8
    empty = node_importance(spark.createDataFrame([], "node string"),
                            spark.createDataFrame([], "source string, target string, weight long"))
    assert empty.count() == 0


def test_importance_of_anchorages(spark, tables):
    found = network.anchorage_importance(spark, tables("odd")).collect()
    assert abs(sum(r.importance for r in found) - 1) < 1e-9
    assert len({r.anchorage for r in found}) == len(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_last_value(spark, tables, folder):
    rows = forecast.wave_forecast(spark, tables(folder))
    found = rows.collect()
    assert len(found) == len({(r.port_name, r.weather_timestamp) for r in found}) == 14 * 24 * len({r.port_name for r in found})
    assert all(r.forecast_m is not None and r.forecast_m >= 0 for r in found)
    start = min(r.weather_timestamp for r in found)
    past = weather.weather_hourly_upsert(spark, tables(folder)).where(F.col("weather_timestamp") < F.lit(start))
    errors = forecast.forecast_errors(rows, past).collect()
    assert sum(e.error_m * e.hours for e in errors) <= 0.6 * sum(e.last_value_error_m * e.hours for e in errors)


def test_forecast_of_short_pasts(spark):
    past = spark.sql("""SELECT * FROM VALUES ('one', timestamp'2025-01-01 00:00', 1.5D), ('two', timestamp'2025-01-01 00:00', 1.0D),
                        ('two', timestamp'2025-01-03 05:00', 3.0D), ('none', timestamp'2025-01-01 00:00', null)
                        AS t(port_name, weather_timestamp, wave_height_m)""")
    start = past.selectExpr("max(weather_timestamp)").first()[0]
    found = forecast.expected_waves(forecast.fit_waves(past), start, 48).collect()
    assert {r.port_name for r in found} == {"one", "two"} and len(found) == 96
    assert all(r.forecast_m == 1.5 if r.port_name == "one" else 1.0 <= r.forecast_m <= 3.0 for r in found)


def test_reports_link_to_clear_matches_only(spark):
    # Vessel names and misspelt reports are made up for the test.
    vessels = [("v1", "Estrela", "cargo", "BRA"), ("v2", "ONDA REAL", "cargo", "BRA"), ("v3", "onda real ", "cargo", "BRA"),
               ("v4", "ONDA REAL", "tanker", None), ("v5", "BRISA", "cargo", "BRA"), ("v6", None, None, None)]
    reports = [(1, "ESTERLA", "cargo", "BRA", "v1"), (2, "ONDA REL", "cargo", "BRA", None), (3, "OONDA REAL", "tanker", None, "v4"),
               (4, "ESTRELA", "tanker", "BRA", None), (5, "BIRAS", "cargo", "BRA", None), (6, "estrela", "cargo", "BRA", "v1"),
               (7, "BRIXA", "cargo", "BRA", "v5"), (8, "ESTRELLA", "cargo", "BRA", "v1"), (9, "LUA", None, None, None)]
    links = link_reports(spark.createDataFrame(reports, "report int, name string, type string, flag string, truth string"),
                         spark.createDataFrame(vessels, "vessel_id string, name string, type string, flag string"))
    found = {r.report: r for r in links.collect()}
    assert {n: r.matched_vessel_id for n, r in found.items()} == {r[0]: r[4] for r in reports}
    assert all((r.probability is None) == (r.matched_vessel_id is None) for r in found.values())
    quality = link_quality(links, "truth").first()
    assert (quality.reports, quality.matches, quality.right, quality.precision) == (9, 5, 5, 1.0)
