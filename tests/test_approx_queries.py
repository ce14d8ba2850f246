"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from math import ceil

import pytest

from tests.conftest import duck
from tidewater.plans import activity
from tidewater.plans.sql_fragments import CURRENT_ROWS, SILVER, port_of


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_vessel_estimates(spark, tables, folder):
    path = tables(folder)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(path).sql(f"""
        WITH {SILVER}
        SELECT run_date, {port_of('port_name')} AS port, count(DISTINCT vessel_id), count(*)
        FROM silver GROUP BY ALL""").fetchall()}
    got = {(r.run_date, r.port): (r.vessels_estimate, r.events)
           for r in activity.approx_distinct_vessels_daily(spark, path).collect()}
    assert set(got) == set(exact)
    for key, (estimate, events) in got.items():
        vessels, rows = exact[key]
        assert events == rows
        assert abs(estimate - vessels) <= (1 if vessels < 20 else 0.05 * vessels), key


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_loitering_quantiles_are_nearest_ranks(spark, tables, folder):
    path = tables(folder)
    values = {}
    for port, hours in duck(path).sql(f"""
            WITH {SILVER}
            SELECT port, loitering_duration_hrs FROM (
              SELECT {port_of('port_name')} AS port, loitering_duration_hrs FROM silver
              WHERE loitering_duration_hrs > 0) WHERE port <> 'Outros'""").fetchall():
        values.setdefault(port, []).append(hours)
    got = activity.approx_loitering_quantiles(spark, path).collect()
    assert {r.port for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.port])
        n = len(ordered)
        assert r.events == n
        for q, v in ((0.5, r.p50_hrs), (0.9, r.p90_hrs), (0.99, r.p99_hrs)):
            assert v == ordered[max(ceil(q * n), 1) - 1], (r.port, q)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_top_anchorages_bounds(spark, tables, folder):
    path = tables(folder)
    con = duck(path)
    total = con.sql(f"WITH {CURRENT_ROWS} SELECT count(*) FROM cur WHERE type = 'port_visit'").fetchall()[0][0]
    counts = dict(con.sql(f"""
        WITH {CURRENT_ROWS}
        SELECT port_visit.startAnchorage.name, count(*) FROM cur
        WHERE type = 'port_visit' AND port_visit.startAnchorage.name IS NOT NULL GROUP BY ALL""").fetchall())
    got = {r.anchorage_name: r.visits_estimate for r in activity.approx_top_anchorages(spark, path).collect()}
    for name, n in counts.items():
        if n >= 0.01 * total:
            assert name in got, name
        if n < 0.005 * total:
            assert name not in got, name
    for name, estimate in got.items():
        assert abs(estimate - counts[name]) <= 0.001 * total, name
