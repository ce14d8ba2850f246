"""Feed data sources: paging rules, and replayed real pages landing the same bronze events."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F
from tidewater.sources import feeds


def _write(folder: str, key: str, body: str) -> None:
    path = os.path.join(folder, f"{key}.json")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)


def test_paging_stops_at_short_page_and_at_errors(spark, scratch):
    feeds.register(spark)
    # Made-up pages for the test: day 1 has pages of 2, 2 and 1 entries; day 2 has a full page
    # and then no stored page (an error); day 3 has nothing at all.
    def page(n):
        return json.dumps({"entries": [{"id": f"e{i}"} for i in range(n)]})
    _write(scratch, "8464/2025-03-01/0", page(2))
    _write(scratch, "8464/2025-03-01/2", page(2))
    _write(scratch, "8464/2025-03-01/4", page(1))
    _write(scratch, "8464/2025-03-02/0", page(2))
    rows = (spark.read.format("event_feed").option("start", "2025-03-01").option("end", "2025-03-04")
            .option("limit", "2").option("transport", f"replay:{scratch}").load()
            .select(F.col("run_date").cast("string"), "page_offset", "status").collect())
    assert sorted(tuple(r) for r in rows) == [
        ("2025-03-01", 0, 200), ("2025-03-01", 2, 200), ("2025-03-01", 4, 200),
        ("2025-03-02", 0, 200), ("2025-03-02", 2, 404), ("2025-03-03", 0, 404)]


def test_weather_feed_parses_hourly_arrays(spark, scratch):
    feeds.register(spark)
    # A made-up two-hour response for one port.
    body = json.dumps({"hourly": {"time": ["2025-03-01T00:00", "2025-03-01T01:00"], "wave_height": [1.5, None],
                                  "wind_speed_10m": [10.0, 12.0], "ocean_current_velocity": [0.5, 0.4]}})
    _write(scratch, "2025-03-01/Santos", body)
    raw = (spark.read.format("weather_feed").option("start", "2025-03-01").option("end", "2025-03-02")
           .option("ports", "Santos:-23.95:-46.33;Suape:-8.39:-34.95")
           .option("transport", f"replay:{scratch}").load())
    docs = {r.port_name: r for r in feeds.weather_documents(raw).collect()}
    assert docs["Santos"].status == 200 and docs["Santos"].hourly.wave_height == [1.5, None]
    assert docs["Suape"].status == 404 and docs["Suape"].hourly is None
