"""The landed input tables of one data folder.

``vessel_events`` holds every delivered event with the landing that carried it;
``event_pages`` the raw event-feed responses; ``weather_responses`` the raw
hourly weather responses; ``ports`` and ``port_aliases`` the port dimension and
the anchorage-name rules. Each reader returns a lazy DataFrame, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.ports import PortRules
from tidewater.session import configure


# Columns of landed events. A kind that no event of a folder has may be absent from
# its files; it then reads as null.
VESSEL_EVENTS = (
    "id string, type string, start string, end string, "
    "vessel struct<id: string, name: string, type: string, flag: string>, "
    "port_visit struct<durationHrs: double, startAnchorage: struct<name: string>>, "
    "loitering struct<totalTimeHours: double, averageDistanceFromShoreKm: double>, "
    "gap struct<durationHours: double, intentionalDisabling: boolean>, "
    "eez_ids array<string>, request_region string, run_date date, landing_id bigint, landed_at timestamp")


class LandedInputs:
    """Lazy readers over ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def vessel_events(self) -> DataFrame:
        return self.spark.read.schema(VESSEL_EVENTS).parquet(f"{self.root}/vessel_events.parquet")

    @property
    def event_pages(self) -> DataFrame:
        return self.table("event_pages")

    @property
    def weather_responses(self) -> DataFrame:
        return self.table("weather_responses")

    @property
    def ports(self) -> DataFrame:
        return self.table("ports")

    @property
    def port_aliases(self) -> DataFrame:
        return self.table("port_aliases")

    @cached_property
    def port_rules(self) -> PortRules:
        return PortRules.from_table(self.port_aliases)
