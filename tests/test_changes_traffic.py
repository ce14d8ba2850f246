"""The change feed leads to the current metrics; port summaries answer any range; level shifts are found."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import assert_same_rows, check_against_sql, duck, rows_of_spark
from tidewater.plans import changes, forecast, network, traffic
from tidewater.plans.sql_fragments import SILVER, port_of
from tidewater.sources.lake import read_days
from tidewater.sources.tables import LandedInputs

PORT_ROWS_SQL = f"""
WITH {SILVER}
SELECT nullif({port_of('port_name')}, 'Outros') AS port, run_date, vessel_id, port_visit_duration_hrs FROM silver
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_reference_sql(spark, tables, folder):
    path = tables(folder)
    check_against_sql(changes.vessel_metrics_changes(spark, path), duck(path), changes.VESSEL_METRICS_CHANGES_SQL,
                      label=folder)


def test_landings_in_any_order_and_twice(spark, tables, scratch):
    landed = LandedInputs(spark, tables("sf0.01")).vessel_events.where("run_date between '2025-04-01' and '2025-04-20'")
    want = changes.metric_changes(changes.landing_totals(landed))
    parts = [landed.where("landing_id % 2 = 1"), landed.where("landing_id % 2 = 0")]
    for number, order in enumerate([[0, 1], [1, 0, 1]]):
        root = f"{scratch}/{number}"
        for part in order:
            changes.record_landings(parts[part], root)
        assert_same_rows(rows_of_spark(read_days(spark, f"{root}/changes"), want.columns), rows_of_spark(want))
        metrics = read_days(spark, f"{root}/metrics")
        assert_same_rows(rows_of_spark(metrics), rows_of_spark(changes.metrics_from_changes(want), metrics.columns))


def assert_close(found, rows, label):
    """``rows`` are all (vessel, hours) of the range; the estimates may be off by the sketches' errors."""
    vessels = len({vessel for vessel, _ in rows})
    hours = np.array([h for _, h in rows if h is not None and h > 0])
    assert found.events == len(rows), label
    assert abs(found.vessels_estimate - vessels) <= max(1, 0.05 * vessels), label
    if len(hours) == 0:
        assert found.median_visit_hrs is None, label
    else:
        off = max(1, 0.03 * len(hours))
        low, high = (hours < found.median_visit_hrs).sum() + 1, (hours <= found.median_visit_hrs).sum()
        assert low <= high and low - off <= len(hours) / 2 <= high + off, label


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_answer_ranges(spark, tables, scratch, folder):
    path = tables(folder)
    rows: dict = {}
    for port, day, vessel, hours in duck(path).sql(PORT_ROWS_SQL).fetchall():
        if port is not None:
            rows.setdefault(port, []).append((day, vessel, hours))

    def within(port, first, last):
        return [(vessel, hours) for day, vessel, hours in rows[port] if first <= day <= last]

    days = list(traffic.store_summaries(spark, path, scratch))
    summaries = read_days(spark, scratch)
    found = {(r.port, r.run_date): r for r in traffic.rolling_traffic(summaries, days).collect()}
    expected = {(port, day) for port in rows for day in days if within(port, day - dt.timedelta(27), day)}
    assert set(found) == expected
    for (port, day), r in found.items():
        assert_close(r, within(port, day - dt.timedelta(27), day), (port, day))
    first, last = dt.date(2025, 3, 10), dt.date(2025, 5, 2)
    for r in traffic.traffic_between(summaries, first, last).collect():
        assert_close(r, within(r.port, first, last), (r.port, first, last))
    # A day written again replaces its own summaries only.
    before = rows_of_spark(summaries, ["port", "run_date", "events"])
    traffic.store_summaries(spark, path, scratch, days[:1])
    assert rows_of_spark(read_days(spark, scratch), ["port", "run_date", "events"]) == before


def cheapest_cuts(values, weekdays, shortest):
    """Every way to cut a short series, tried in full."""
    n = len(values)
    level = np.array([v - np.mean(values[weekdays == d]) for v, d in zip(values, weekdays)])
    price = 3 * np.log(n) * np.mean(np.diff(level) ** 2) / 2

    def ways(start):
        yield []
        for cut in range(start + shortest, n - shortest + 1):
            yield from ([cut, *rest] for rest in ways(cut))

    def cost(cuts):
        edges = [0, *cuts, n]
        return sum(((level[a:b] - level[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + price * len(cuts)

    return min(ways(0), key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts))


def test_level_shifts():
    rng = np.random.default_rng(5)
    weekdays = np.arange(40) % 7
    for _ in range(10):
        values = rng.poisson(5, 40) + np.repeat(rng.integers(0, 12, 4), 10)
        assert traffic.level_shifts(values.astype(float), weekdays) == cheapest_cuts(values, weekdays, 7)
    assert traffic.level_shifts(np.full(40, 3.0), weekdays) == []
    assert traffic.level_shifts(np.array([3.0]), weekdays[:1]) == []


def test_shifts_of_ports(spark, tables):
    found = traffic.port_activity_shifts(spark, tables("sf0.01")).collect()
    assert all(r.visits_before != r.visits_after for r in found)


@pytest.mark.parametrize("query", [changes.vessel_metrics_changes, traffic.port_traffic_28d, traffic.port_activity_shifts,
                                   network.anchorage_importance, network.common_port_routes, forecast.wave_forecast])
def test_empty_tables_give_no_rows(spark, tables, scratch, query):
    source = LandedInputs(spark, tables("sf0.001"))
    for name in ("vessel_events", "weather_responses", "port_aliases"):
        rows = source.table(name)
        (rows if name == "port_aliases" else rows.limit(0)).write.parquet(f"{scratch}/{name}.parquet")
    assert query(spark, scratch).count() == 0
