"""Fetching the event feed and the marine-weather feed as Spark data sources.

Both are Python Data Source API readers, so requests run on executors: the
event feed has one input partition per (region, day) and pages through it
there; the weather feed has one partition per day holding one request per
port. Each yields the raw responses, shaped like the landed ``event_pages``
and ``weather_responses`` tables, and the lake jobs take it from there.

Paging follows the feed's rules: ask for ``limit`` entries from
``offset``, continue while pages come back full, stop at the first short page;
an error status ends the request, and is kept as a row so audits and
quarantine see it. The transport is pluggable: ``http`` (bearer token read
from an environment variable on the executor, with a timeout) or
``replay:<folder>`` (stored responses, for tests and backfills).

Options of ``event_feed``: ``start`` and ``end`` (``yyyy-MM-dd``, end
exclusive), ``region`` (default ``8464``), ``limit`` (default 5000),
``transport``, ``url``, ``token_env``, ``timeout``. Options of
``weather_feed``: ``start``, ``end``, ``ports`` (``name:lat:lon`` joined by
``;``, default the five known ports), ``transport``, ``url``, ``timeout``.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidewater.functions.ports import DEFAULT_PORTS

# Feed defaults: the region requested (an exclusive economic zone id), the page
# size, and the event datasets asked for (port visits, loitering, gaps).
DEFAULT_REGION = "8464"
DEFAULT_LIMIT = 5000
EVENT_DATASETS = ("public-global-port-visits-events:latest", "public-global-loitering-events:latest",
                  "public-global-gaps-events:latest")
# Hourly variables asked from the weather service, in UTC.
WEATHER_VARIABLES = ("wave_height", "wind_speed_10m", "ocean_current_velocity")

PAGES_SCHEMA = ("request_id bigint, run_date date, request_region string, page_offset bigint, "
                "page_limit int, status int, received_at timestamp, body string")
WEATHER_SCHEMA = ("run_date date, port_name string, latitude double, longitude double, status int, "
                  "received_at timestamp, body string")


def _days(start: str, end: str) -> list[dt.date]:
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if hi <= lo:
        raise ValueError(f"empty day range [{start}, {end})")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days)]


def request_id(load: uuid.UUID, region: str, day: dt.date) -> int:
    """The id of one fetch. Scans of one loaded table agree on it, and a later load has ids of its own,
    so a failed fetch never taints its retry.
    """
    return uuid.uuid5(load, f"{region}/{day.isoformat()}").int >> 65


def entry_count(body: str) -> int:
    """Entries in a page body; a body that is not a JSON object with an entries list counts 0."""
    try:
        entries = json.loads(body).get("entries")
    except (ValueError, AttributeError):
        return 0
    return len(entries) if isinstance(entries, list) else 0


class ReplayTransport:
    """Stored responses: ``<folder>/<key>.json`` holds a body; a missing file answers 404."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, key: str) -> tuple[int, str]:
        path = os.path.join(self.folder, f"{key}.json")
        if not os.path.exists(path):
            return 404, ""
        with open(path, encoding="utf-8") as f:
            return 200, f.read()


class HttpTransport:
    """Requests to the live services; the token comes from the executor's environment."""

    def __init__(self, url: str, token_env: str | None, timeout: float):
        self.url = url
        self.token = os.environ.get(token_env, "") if token_env else ""
        self.timeout = timeout

    def request(self, params: dict, payload: dict | None = None) -> tuple[int, str]:
        url = f"{self.url}?{urllib.parse.urlencode(params, doseq=True)}"
        data = json.dumps(payload).encode() if payload is not None else None
        req = urllib.request.Request(url, data=data, method="POST" if data else "GET")
        if self.token:
            req.add_header("Authorization", f"Bearer {self.token}")
        if data:
            req.add_header("Content-Type", "application/json")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _transport(options: dict):
    kind = options.get("transport", "http")
    if kind.startswith("replay:"):
        return ReplayTransport(kind.removeprefix("replay:"))
    if kind != "http":
        raise ValueError(f"unknown transport {kind!r}")
    return HttpTransport(options["url"], options.get("token_env"), float(options.get("timeout", "60")))


class _Day(InputPartition):
    def __init__(self, day: dt.date):
        self.day = day


class EventFeedReader(DataSourceReader):
    def __init__(self, options: dict, load: uuid.UUID):
        self.options = dict(options)
        self.load = load
        self.days = _days(options["start"], options["end"])
        self.region = options.get("region", DEFAULT_REGION)
        self.limit = int(options.get("limit", DEFAULT_LIMIT))

    def partitions(self):
        return [_Day(d) for d in self.days]

    def read(self, partition: _Day):
        transport = _transport(self.options)
        day, offset = partition.day, 0
        rid = request_id(self.load, self.region, day)
        while True:
            if isinstance(transport, ReplayTransport):
                status, body = transport.get(f"{self.region}/{day.isoformat()}/{offset}")
            else:
                window = {"startDate": day.isoformat(), "endDate": (day + dt.timedelta(days=1)).isoformat()}
                payload = {"datasets": list(EVENT_DATASETS), **window,
                           "region": {"dataset": "public-eez-areas", "id": self.region}}
                status, body = transport.request({"limit": self.limit, "offset": offset}, payload)
            yield (rid, day, self.region, offset, self.limit, status,
                   dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)
            if status != 200 or entry_count(body) < self.limit:
                return
            offset += self.limit


class EventFeedSource(DataSource):
    """``spark.read.format("event_feed")``: raw event-feed pages, one partition per day."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.load = uuid.uuid4()

    @classmethod
    def name(cls) -> str:
        return "event_feed"

    def schema(self) -> str:
        return PAGES_SCHEMA

    def reader(self, schema) -> EventFeedReader:
        return EventFeedReader(self.options, self.load)


def _ports(options: dict) -> list[tuple[str, float, float]]:
    text = options.get("ports")
    if not text:
        return list(DEFAULT_PORTS)
    out = []
    for item in text.split(";"):
        name, lat, lon = item.rsplit(":", 2)
        out.append((name, float(lat), float(lon)))
    return out


class WeatherFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.days = _days(options["start"], options["end"])
        self.ports = _ports(options)

    def partitions(self):
        return [_Day(d) for d in self.days]

    def read(self, partition: _Day):
        transport = _transport(self.options)
        day = partition.day
        for name, lat, lon in self.ports:
            if isinstance(transport, ReplayTransport):
                status, body = transport.get(f"{day.isoformat()}/{name}")
            else:
                status, body = transport.request({
                    "latitude": lat, "longitude": lon, "hourly": ",".join(WEATHER_VARIABLES),
                    "start_date": day.isoformat(), "end_date": day.isoformat(), "timezone": "UTC"})
            yield (day, name, lat, lon, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)


class WeatherFeedSource(DataSource):
    """``spark.read.format("weather_feed")``: one raw response per port and day."""

    @classmethod
    def name(cls) -> str:
        return "weather_feed"

    def schema(self) -> str:
        return WEATHER_SCHEMA

    def reader(self, schema) -> WeatherFeedReader:
        return WeatherFeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``event_feed`` and ``weather_feed`` available to ``spark.read.format``."""
    spark.dataSource.register(EventFeedSource)
    spark.dataSource.register(WeatherFeedSource)


def weather_documents(raw):
    """Raw weather-feed rows as landed responses: with hourly arrays parsed from the body and the landing's id and time.
    """
    hourly = ("struct<hourly: struct<time: array<string>, wave_height: array<double>, "
              "wind_speed_10m: array<double>, ocean_current_velocity: array<double>>>")
    return raw.withColumns({
        "hourly": F.from_json("body", hourly).getField("hourly"), "landed_at": F.col("received_at"),
        "landing_id": F.xxhash64("run_date", "port_name", "received_at"),
        "error": F.when(F.col("status") != 200, F.col("body"))})
