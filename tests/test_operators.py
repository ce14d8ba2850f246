"""Operators on small hand-built inputs, compared with plain windows or brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.ports import PortRules
from tidewater.functions.times import HOUR_MICROS, parse_instant, parse_weather_hour
from tidewater.operators import graph, sequence


def _events(spark, seed: int = 3):
    """A hot key with many rows, equal times, null values and multi-day quiet spells."""
    rng = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(400):
        key = "hot" if i % 3 else rng.choice(["a", "b", "c", None])
        t = base + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 200, 700]) + rng.randrange(0, 2000))
        value = None if i % 11 == 0 else rng.randrange(0, 5)
        rows.append((f"e{i:04d}", key, t, value))
    rows.append(("e9998", "hot", base, 1))
    rows.append(("e9999", "hot", base, None))
    rows.append(("e9997", "hot", None, 2))
    rows.append(("e9996", "hot", None, None))
    return spark.createDataFrame(rows, "event_id string, k string, t timestamp, v int")


def _collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_previous_and_next_row_equal_plain_windows(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "event_id")
    want = df.select("event_id", F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"))
    got = sequence.next_row(sequence.previous_row(df, "k", "t", ["event_id"], ["v"]),
                            "k", "t", ["event_id"], ["t"])
    assert _collect(got, ["event_id", "prev_v", "next_t"]) == _collect(want, ["event_id", "prev_v", "next_t"])


def test_running_sum_equals_plain_window(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("event_id", F.sum("v").over(w).alias("s"))
    got = sequence.running_sum(df, "k", "t", ["event_id"], "v", "s")
    assert _collect(got, ["event_id", "s"]) == _collect(want, ["event_id", "s"])


def test_count_ahead_equals_range_window(spark):
    df = _events(spark)
    span = 168 * HOUR_MICROS
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(0, span)
    want = df.select("event_id", F.count(F.lit(1)).over(w).alias("n"))
    got = sequence.count_ahead(df, "k", "t", span, "n")
    assert _collect(got, ["event_id", "n"]) == _collect(want, ["event_id", "n"])


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in groups.values() for x in members}


def test_components_match_union_find(spark):
    # A long chain through shared groups, a star, a group with one member and a null member.
    memberships = [(f"v{i:03d}", f"g{i}") for i in range(60)] + [(f"v{i + 1:03d}", f"g{i}") for i in range(60)]
    memberships += [(f"s{i}", "star") for i in range(25)] + [("alone", "solo"), (None, "star")]
    memberships += [("s3", "star"), ("x1", "pair"), ("x2", "pair"), ("x1", "pair")]
    df = spark.createDataFrame(memberships, "member string, group string")
    got = {r.member: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    by_group = {}
    for m, g in memberships:
        if m is not None:
            by_group.setdefault(g, set()).add(m)
    pairs = [(min(ms), m) for ms in by_group.values() if len(ms) > 1 for m in ms]
    assert got == _union_find(pairs)


def test_time_parsing_is_strict(spark):
    texts = ["2025-03-01T10:59:59Z", "2025-03-01T10:59:59.123Z", "2025-03-01T07:00:00-03:00",
             "2025-03-01T10:00:00", "2025-02-30T10:00:00Z", "garbage", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_instant("s")).collect()]
    assert got[0] == dt.datetime(2025, 3, 1, 10, 59, 59)
    assert got[1] == dt.datetime(2025, 3, 1, 10, 59, 59, 123000)
    assert got[2] == dt.datetime(2025, 3, 1, 10, 0, 0)
    assert got[3:] == [None] * 5
    hours = spark.createDataFrame([("2025-03-01T10:00",), ("2025-03-01T10:00:00",), ("x",)], "s string")
    assert [r[0] for r in hours.select(parse_weather_hour("s")).collect()] == [
        dt.datetime(2025, 3, 1, 10, 0), None, None]


def test_port_rules_ignore_case_only(spark):
    names = ["Porto de SANTOS", "são marcos bay", "SAO MARCOS", "Paranaguá", "PARANAGUA", None, "rio  grande"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(PortRules.default().port_of("n")).collect()]
    assert got == ["Santos", "Itaqui", "Outros", "Paranagua", "Paranagua", "Outros", "Outros"]
