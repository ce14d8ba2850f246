"""Near misses of the port rules and field types of the feed, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from tidewater.functions.ports import PortRules
from tidewater.plans import feed_quality

DAYS = [dt.date(2025, 3, 1), dt.date(2025, 3, 4)]


def test_names_missed_through_accents_form_or_spacing(spark):
    rules = PortRules(((1, "são marcos", "Itaqui"), (2, "rio grande", "Rio Grande"), (3, "marcos", "Other"), (4, "\u0301", "None")))
    rows = [("SAO  MARCOS bay", "a", 2.0), ("São Marcós", "a", 2.0), ("São Marcós", "a", None),
            ("São Marcós", "b", 0.0), ("RIO GRANDE", "b", 1.0), ("Rio Grande", "b", 1.0),
            ("Elsewhere", "c", 1.0), ("", "c", 1.0), (None, "c", 1.0)]
    silver = spark.createDataFrame(rows, "port_name string, vessel_id string, loitering_duration_hrs double")
    got = {tuple(r) for r in feed_quality.near_misses(silver, rules).collect()}
    # "SAO  MARCOS bay" holds "marcos", so a rule maps it already.
    assert got == {("São Marcós", "Itaqui", 3, 2, 1), ("RIO GRANDE", "Rio Grande", 1, 1, 1)}
    assert feed_quality.near_misses(silver.limit(0), rules).count() == 0


def test_field_types_at_any_depth(spark):
    first = {"entries": [{"id": "1", "gap": {"hours": "2.5", "on": True}, "zones": [1, "2", [None]]}, "no object", None]}
    second = {"entries": [{"id": 7, "gap": None, "zones": [{"a.b": 1.5}]}]}
    pages = [(DAYS[0], 200, json.dumps(first)), (DAYS[1], 200, json.dumps(second)), (DAYS[1], 200, json.dumps(second)),
             (DAYS[1], 500, json.dumps(first)), (DAYS[1], 200, json.dumps(first) + " trailing"), (DAYS[1], 200, "[]"),
             (DAYS[1], 200, '{"entries": {"id": 1}}'), (DAYS[1], 200, None)]
    got = {tuple(r) for r in feed_quality.field_types(
        spark.createDataFrame(pages, "run_date date, status int, body string")).collect()}
    a, b = DAYS
    assert got == {
        ("id", "string", 1, 1, a, a), ("id", "number", 2, 1, b, b), ("gap", "object", 1, 1, a, a),
        ("gap", "null", 2, 1, b, b), ("gap.hours", "string", 1, 1, a, a), ("gap.on", "boolean", 1, 1, a, a),
        ("zones", "array", 3, 2, a, b), ("zones[]", "number", 1, 1, a, a), ("zones[]", "string", 1, 1, a, a),
        ("zones[]", "array", 1, 1, a, a), ("zones[][]", "null", 1, 1, a, a), ("zones[]", "object", 2, 1, b, b),
        ("zones[].a.b", "number", 2, 1, b, b)}
