"""From fetched responses to the gold tables: failures, retries, empty days and absent columns."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from tidewater.functions.ports import PortRules
from tidewater.plans import lake
from tidewater.sources.feeds import PAGES_SCHEMA
from tidewater.sources.lake import write_days
from tidewater.sources.tables import LandedInputs

DAY = dt.date(2025, 3, 5)


def page(request, hours, status=200, minute=0, tail=""):
    """A made-up response page with one loitering event per entry of ``hours``."""
    entries = [{"id": f"e{k}", "type": "loitering", "start": "2025-03-05T10:20:00Z", "end": "2025-03-05T18:00:00Z",
                "vessel": {"id": "v1", "name": "Made Up", "type": "cargo"}, "loitering": {"totalTimeHours": h},
                "port_visit": {"startAnchorage": {"name": "Santos"}}} for k, h in enumerate(hours)]
    return (request, DAY, "8464", 0, 200, status, dt.datetime(2025, 3, 6, 0, minute), json.dumps({"entries": entries}) + tail)


def test_failed_and_empty_fetches_change_nothing(spark, scratch, tables):
    inputs = LandedInputs(spark, tables("sf0.001"))
    weather = inputs.weather_responses.where(F.col("run_date") == F.lit(DAY))

    def run(*pages):
        lake.run_feed_lake(spark, spark.createDataFrame(list(pages), PAGES_SCHEMA), weather, PortRules.default(), scratch)
        gold = spark.read.parquet(f"{scratch}/{lake.TABLES['vessel_metrics']}")
        impact = spark.read.parquet(f"{scratch}/{lake.TABLES['operational_impact']}")
        return [r.total_loitering_hrs for r in gold.collect()], impact.count()

    assert run(page(1, [2.0, "3.5"])) == ([5.5], 2)
    assert run(page(2, [9.0], status=500)) == ([5.5], 2)
    assert run(page(3, [])) == ([5.5], 2)
    assert run(page(5, [1.0], minute=2), page(4, [7.0], minute=1), page(6, [8.0], status=503, minute=3)) == ([1.0], 1)


def test_each_response_is_fetched_once_and_both_jobs_write_one_silver_schema(spark, scratch, tables):
    inputs = LandedInputs(spark, tables("sf0.001"))

    def noted(responses, log):
        """Stands in for a live service: notes every response that is asked for."""
        def answer(batches):
            for batch in batches:
                with open(log, "a", encoding="utf-8") as out:
                    out.write("one\n" * batch.num_rows)
                yield batch
        return responses.mapInArrow(answer, responses.schema)

    pages, weather = inputs.event_pages, inputs.weather_responses
    logs = f"{scratch}/pages.log", f"{scratch}/weather.log"
    lake.run_feed_lake(spark, noted(pages, logs[0]), noted(weather, logs[1]), inputs.port_rules, f"{scratch}/feed")
    for log, responses in zip(logs, (pages, weather), strict=True):
        with open(log, encoding="utf-8") as lines:
            assert len(lines.readlines()) == responses.count()

    lake.run_silver_events(spark, tables("sf0.001"), f"{scratch}/landed")
    silver = [spark.read.parquet(f"{scratch}/{job}/{lake.TABLES['silver_events']}") for job in ("feed", "landed")]
    assert silver[0].schema == silver[1].schema and silver[0].where("ingested_at is null").isEmpty()

    bronze = spark.read.schema(lake.BRONZE_EVENTS).json(f"{scratch}/feed/{lake.TABLES['bronze_events']}")
    per_page = spark.read.parquet(f"{scratch}/feed/{lake.TABLES['page_events']}")
    assert per_page.count() > 1 and per_page.agg(F.sum("events")).first()[0] == bronze.count()


def test_counts_of_written_days_are_exact(spark, scratch):
    first = dt.date(2025, 1, 1)
    days = [first + dt.timedelta(k) for k in range(400)]
    # Day k has k % 7 rows, dealt over many tasks; every seventh day is written empty.
    rows = (spark.range(400).select(F.expr("date_add(date'2025-01-01', cast(id as int))").alias("run_date"),
                                    F.explode(F.expr("sequence(0, id % 7)")).alias("n"))
            .where("n > 0").repartition(16))
    counts = write_days(rows, f"{scratch}/days", days, empty_days=False)
    assert counts == {day: k % 7 for k, day in enumerate(days)}
    assert write_days(rows.limit(0), f"{scratch}/none", days[:1]) == {first: 0}


def test_feed_queries_equal_written_tables(spark, tables, scratch):
    inputs = LandedInputs(spark, tables("sf0.001"))
    lake.run_feed_lake(spark, inputs.event_pages, inputs.weather_responses, inputs.port_rules, scratch)
    for name, query in (("vessel_metrics", lake.feed_vessel_metrics), ("operational_impact", lake.feed_operational_impact)):
        want = query(spark, tables("sf0.001"))
        assert want.count()
        assert_same_rows(rows_of_spark(spark.read.parquet(f"{scratch}/{lake.TABLES[name]}"), want.columns), rows_of_spark(want))


def test_day_without_results_is_written_empty(spark, tables, scratch):
    source = tables("sf0.001")
    written = lake.run_lake(spark, source, scratch, DAY, DAY)
    impact = lake.operational_impact(spark, source).where(F.col("run_date") == F.lit(DAY)).count()
    assert written["operational_impact"] == {DAY: impact}
    assert lake.run_bronze_events(spark, source, scratch, DAY, DAY)


def test_absent_kind_reads_as_null(spark, tables, scratch):
    LandedInputs(spark, tables("sf0.001")).vessel_events.drop("gap").write.parquet(f"{scratch}/vessel_events.parquet")
    silver = lake.silver_events(spark, scratch)
    assert silver.count() and not silver.where("gap_duration_hrs is not null").count()


def test_many_port_rules(spark):
    aliases = spark.createDataFrame([(k, f"berth {k:04d}", f"port {k}") for k in range(1500)],
                                    "rule_order int, pattern string, port_name string")
    names = spark.createDataFrame([("Berth 1499 north",), ("Berth 0003",), (None,)], "name string")
    rules = PortRules.from_table(aliases)
    assert [r[0] for r in names.select(rules.port_of("name")).collect()] == ["port 1499", "port 3", "Outros"]
