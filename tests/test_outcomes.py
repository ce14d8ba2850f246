"""Outcomes of landed events and lengths of tracking gaps agree with reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import check_against_sql, duck
from tidewater.plans import outcomes

CASES = [("event_outcomes", outcomes.event_outcomes, outcomes.EVENT_OUTCOMES_SQL),
         ("dark_period_survival", outcomes.dark_period_survival, outcomes.DARK_PERIOD_SURVIVAL_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("name", "query", "sql"), CASES, ids=[case[0] for case in CASES])
def test_matches_reference_sql(spark, tables, folder, name, query, sql):
    path = tables(folder)
    check_against_sql(query(spark, path), duck(path), sql, label=f"{name} {folder}")


def test_survival_with_open_durations(spark):
    rows = [("a", 1.0, True), ("a", 2.0, False), ("a", 2.0, True), ("a", 30.0, True), ("a", 90.0, False), (None, 5.0, True)]
    found = outcomes.survival(spark.createDataFrame(rows, "kind string, h double, over boolean"), "kind", "h", "over").collect()
    assert {(r.kind, r.hours, r.at_risk, r.ended, round(r.lasting, 9)) for r in found} == {
        ("a", 1.0, 5, 1, 0.8), ("a", 2.0, 4, 1, 0.6), ("a", 30.0, 2, 1, 0.3), (None, 5.0, 1, 1, 0.0)}
