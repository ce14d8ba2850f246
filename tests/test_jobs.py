"""Lake jobs: written tables equal the queries, reruns change nothing, ranges equal single days."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from tidewater.operators.events import event_versions
from tidewater.plans import lake, weather

PINNED = dt.datetime(2025, 1, 1)


def _gold(spark, root, table):
    return spark.read.parquet(f"{root}/{lake.TABLES[table]}")


@pytest.mark.parametrize(("job", "query"), [
    (weather.run_port_arrival_weather, weather.port_arrival_weather),
    ])
def test_rerun_replaces_processed_days(spark, tables, scratch, job, query):
    src = tables("sf0.01")
    rows = query(spark, src)
    want = rows_of_spark(rows)
    written = job(spark, src, scratch)
    assert sum(written.values()) == len(want) > 0
    # Rows left over in a processed day go with the rerun; a day that isn't processed keeps its rows.
    other = dt.date(1999, 1, 1)
    day = next(d for d, n in written.items() if n)
    extra = spark.read.parquet(f"{scratch}/run_date={day}").limit(1)
    extra.write.mode("append").parquet(f"{scratch}/run_date={day}")
    extra.write.parquet(f"{scratch}/run_date={other}")
    assert job(spark, src, scratch) == written
    table = spark.read.parquet(scratch)
    assert_same_rows(rows_of_spark(table.where(table.run_date != other), rows.columns), want)
    assert table.where(table.run_date == other).count() == 1
