"""Bronze events and flattened page events against a plain-Python reading of the page bodies."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from tidewater.plans import lake

NUMBER = re.compile(r"^\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
INSTANT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _pages(spark, path):
    return spark.read.parquet(f"{path}/event_pages.parquet").collect()


def _completed_entries(pages):
    """(request_id, page_offset, index, entry) of every entry of requests whose pages all succeeded."""
    failed = {p.request_id for p in pages if p.status != 200}
    out = []
    for p in pages:
        if p.request_id in failed:
            continue
        try:
            entries = json.loads(p.body).get("entries")
        except (ValueError, AttributeError):
            continue
        if isinstance(entries, list):
            out += [(p.request_id, p.page_offset, i, e) for i, e in enumerate(entries)]
    return out


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and NUMBER.match(v) else None


def _flag(v):
    if isinstance(v, bool):
        return v
    return {"true": True, "false": False}.get(v.lower()) if isinstance(v, str) else None


def _instant(v):
    if not isinstance(v, str) or not INSTANT.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def _get(e, *path):
    for key in path:
        if not isinstance(e, dict):
            return None
        e = e.get(key)
    return e


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_events_hold_every_entry_of_completed_requests(spark, tables, folder):
    path = tables(folder)
    want = sorted((r, o, i, json.dumps(e, sort_keys=True)) for r, o, i, e in _completed_entries(_pages(spark, path)))
    got = sorted((r.request_id, r.page_offset, r.entry_index, json.dumps(json.loads(r.payload), sort_keys=True))
                 for r in lake.bronze_events(spark, path).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_events_flat_reads_quoted_values(spark, tables, folder):
    path = tables(folder)
    want = []
    for r, _, _, e in _completed_entries(_pages(spark, path)):
        if not isinstance(e, dict) or _get(e, "vessel", "id") is None:
            continue
        want.append((r, _text(e.get("id")), _text(e.get("type")), _instant(e.get("start")), _instant(e.get("end")),
                     _text(_get(e, "vessel", "id")), _text(_get(e, "vessel", "name")),
                     _number(_get(e, "port_visit", "durationHrs")),
                     _text(_get(e, "port_visit", "startAnchorage", "name")),
                     _number(_get(e, "loitering", "totalTimeHours")), _number(_get(e, "gap", "durationHours")),
                     _flag(_get(e, "gap", "intentionalDisabling"))))
    cols = ["request_id", "event_id", "event_type", "start_timestamp", "end_timestamp", "vessel_id", "vessel_name",
            "port_visit_duration_hrs", "port_name", "loitering_duration_hrs", "gap_duration_hrs", "gap_is_intentional"]
    got = [tuple(r) for r in lake.page_events_flat(spark, path).select(*cols).collect()]
    assert sorted(got, key=_order) == sorted(want, key=_order)
