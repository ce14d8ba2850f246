"""What the event feed loses or changes: events without a vessel id, unmapped anchorage names, field types."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions.ports import PortRules
from tidewater.operators import events as ev
from tidewater.operators import landings as ld
from tidewater.plans.sql_fragments import CURRENT_ROWS
from tidewater.sources.tables import LandedInputs

WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean",
              type(None): "null"}


# ---------------------------------------------------------------- events without a vessel id

def _name_key(name: Column) -> Column:
    """A vessel name without case and surrounding white space; null if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def unidentified_event_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events in effect without a vessel id, with the one known vessel of the same name, type and flag.

    An event whose name fits several vessels, or none, stays unmatched.
    """
    rows = ld.current_rows(LandedInputs(spark, tables_dir).vessel_events).select(
        "landing_id", "run_date", F.col("id").alias("event_id"), F.col("type").alias("event_type"),
        F.col("vessel.id").alias("vessel_id"), F.col("vessel.name").alias("vessel_name"),
        _name_key(F.col("vessel.name")).alias("key"), F.col("vessel.type").alias("kind"),
        F.col("vessel.flag").alias("flag"))
    # One row per vessel first, so that a vessel with many events costs no more than another.
    known = (rows.where("vessel_id IS NOT NULL AND key IS NOT NULL")
             .select("key", "kind", "flag", "vessel_id").distinct()
             .groupBy("key", "kind", "flag").agg(F.count("*").alias("found"), F.min("vessel_id").alias("only")))
    lost = rows.where("vessel_id IS NULL").drop("vessel_id").alias("e")
    known = known.alias("k")
    same = ((F.col("e.key") == F.col("k.key")) & F.col("e.kind").eqNullSafe(F.col("k.kind"))
            & F.col("e.flag").eqNullSafe(F.col("k.flag")))
    return lost.join(known, same, "left").select(
        "landing_id", "run_date", "event_id", "event_type", "vessel_name",
        F.coalesce("found", F.lit(0)).alias("candidates"),
        F.when(F.col("found") == 1, F.col("only")).alias("matched_vessel_id"))


# ---------------------------------------------------------------- anchorage names that rules nearly match

def folded(text: str) -> str:
    """A text without accents, case, and differences of Unicode form and white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", plain.casefold()).strip(" ")


@F.pandas_udf(StringType())
def folded_names(names: pd.Series) -> pd.Series:
    return names.map(folded, na_action="ignore")


def near_misses(silver: DataFrame, rules: PortRules) -> DataFrame:
    """Anchorage names that no rule maps, but one would if accents, Unicode form and spacing didn't count.

    Each with the port it suggests, its events and vessels, and the loitering that has no port for that reason.
    """
    unmapped = silver.where(F.col("port_name").isNotNull() & rules.port_of("port_name", unknown=None).isNull())
    # Names are folded after the aggregation, once each.
    names = unmapped.groupBy(F.col("port_name").alias("anchorage_name")).agg(
        F.count("*").alias("events"), F.count_distinct("vessel_id").alias("vessels"),
        F.count_if(F.col("loitering_duration_hrs") > 0).alias("lost_loitering_events"))
    loose = PortRules(tuple((order, folded(pattern), port) for order, pattern, port in rules.rules
                            if folded(pattern)))
    return (names.withColumn("folded", folded_names("anchorage_name"))
            .withColumn("suggested_port", loose.port_of("folded", unknown=None))
            .where("suggested_port IS NOT NULL")
            .select("anchorage_name", "suggested_port", "events", "vessels", "lost_loitering_events"))


def port_alias_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchorage names that the port rules miss only through accents, Unicode form or spacing."""
    t = LandedInputs(spark, tables_dir)
    return near_misses(ev.silver_events(t.vessel_events), t.port_rules)


# ---------------------------------------------------------------- field types

def _entries(body: str) -> list[dict]:
    """The objects in a page's list of entries; none if the page holds no such list."""
    try:
        page = json.loads(body)
    except ValueError:
        return []
    entries = page.get("entries") if isinstance(page, dict) else None
    return [x for x in entries if isinstance(x, dict)] if isinstance(entries, list) else []


def _typed_fields(entry: dict) -> Iterator[tuple[str, str]]:
    """(field, JSON type) of every value inside an entry, at any depth."""
    open_values: list[tuple[str, object]] = [("", entry)]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if value is not entry else key, x) for key, x in value.items()]
        else:
            inner = [(f"{path}[]", x) for x in value]
        for field, x in inner:
            yield field, JSON_TYPES[type(x)]
            if isinstance(x, (dict, list)):
                open_values.append((field, x))


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((day, *found) for day, body in zip(*map(pa.Array.to_pylist, batch.columns))
                         for entry in _entries(body or "") for found in _typed_fields(entry))
        yield pa.RecordBatch.from_arrays(
            [pa.array([day for day, _, _ in counts], pa.date32()),
             # A key may hold half of a surrogate pair, which no column can.
             pa.array([field.encode("utf-8", "replace").decode() for _, field, _ in counts], pa.string()),
             pa.array([kind for _, _, kind in counts], pa.string()),
             pa.array(counts.values(), pa.int64())], ["run_date", "field", "json_type", "n"])


def field_types(pages: DataFrame) -> DataFrame:
    """Every field of the entries in successful pages with each JSON type it was sent as, and when.

    Values can nest to any depth, which no declared schema covers, so bodies are walked in
    Arrow batches; a batch passes on one row per field, type and day.
    """
    counts = pages.where("status = 200").select("run_date", "body").mapInArrow(
        _count_fields, "run_date date, field string, json_type string, n bigint")
    return (counts.groupBy("field", "json_type", "run_date").agg(F.sum("n").alias("n"))
            .groupBy("field", "json_type")
            .agg(F.sum("n").alias("occurrences"), F.count("run_date").alias("run_dates"),
                 F.min("run_date").alias("first_run_date"), F.max("run_date").alias("last_run_date")))


def feed_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the event feed sends, as which JSON type and on which days."""
    return field_types(LandedInputs(spark, tables_dir).event_pages)


# ---------------------------------------------------------------- reference SQL

UNIDENTIFIED_EVENT_MATCHES_SQL = rf"""
WITH {CURRENT_ROWS},
n AS (SELECT landing_id, run_date, id AS event_id, type AS event_type, vessel.id AS vessel_id,
             vessel.name AS vessel_name, vessel.type AS kind, vessel.flag AS flag,
             lower(regexp_replace(vessel.name, '^[\s\x0B\x{{85}}\p{{Z}}]+|[\s\x0B\x{{85}}\p{{Z}}]+$', '', 'g')) AS key
      FROM cur),
k AS (SELECT key, kind, flag, count(DISTINCT vessel_id) AS found, min(vessel_id) AS known_id FROM n
      WHERE vessel_id IS NOT NULL AND key <> '' GROUP BY ALL)
SELECT landing_id, run_date, event_id, event_type, vessel_name, coalesce(found, 0) AS candidates,
       CASE WHEN found = 1 THEN known_id END AS matched_vessel_id
FROM n LEFT JOIN k ON n.key = k.key AND n.kind IS NOT DISTINCT FROM k.kind AND n.flag IS NOT DISTINCT FROM k.flag
WHERE n.vessel_id IS NULL
"""
