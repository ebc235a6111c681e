"""One lasting store through loads and refreshes, and the packages of single customers."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.fixtures import alerts_rows, golden_feeds
from watchfloor import schemas
from watchfloor.plans import jobs
from watchfloor.plans.model import PUBLISHED_TABLES
from watchfloor.plans.warehouse import WAREHOUSE_TABLES, Warehouse, run_warehouse
from watchfloor.sources.raw import read_feeds

RECEIVED = dt.datetime(2026, 7, 3, tzinfo=dt.timezone.utc)


def polls(spark, *alerts):
    """Made-up deliveries of alerts given as (id, tenant, product, payload)."""
    rows = [(i, a, t, p, RECEIVED, RECEIVED, json.dumps(payload)) for i, (a, t, p, payload) in enumerate(alerts)]
    return spark.createDataFrame(rows, schemas.DELIVERY_SCHEMA)


def stamp():
    return F.lit(dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc))


def later_alerts() -> list[tuple]:
    """A later record of one known alert, and a new alert of the same tenant."""
    _, tenant, product, payload = alerts_rows()[1]
    return [("A-2", tenant, product, payload | {"handled": True}), ("A-9", tenant, product, payload | {"severity": "Low"})]


def test_steps_of_a_lasting_store(spark, tmp_path):
    house = Warehouse(spark, str(tmp_path / "store"), database="default")
    counts = {(r.step, r.table_name): r.row_count for r in run_warehouse(house, golden_feeds(spark), stamp(), polls(spark, *later_alerts())).collect()}
    assert set(counts) == {(step, table) for step in ("load", "refresh") for table in WAREHOUSE_TABLES}
    assert [counts[step, "siem_alerts"] for step in ("load", "refresh")] == [3, 4]
    assert [counts[step, "fact_alerts"] for step in ("load", "refresh")] == [3, 4]
    assert spark.table("default.fact_alerts").count() == 4
    assert jobs.scorecard(spark, house.store).first()["total_alert_volume"] == 4

    # The same deliveries again change nothing, not even the version.
    before = house.store.current_version()
    assert not house.refresh(polls(spark, *later_alerts()))
    assert house.store.current_version() == before

    # A refresh that fails on its way leaves all tables as they were.
    broken = ("A-1", "t1", "FortiSIEM", alerts_rows()[0][3] | {"eventSeverity": "not a number"})
    with pytest.raises((PySparkException, Py4JJavaError)):
        house.refresh(polls(spark, broken))
    assert house.store.current_version() == before
    assert {r.table_name: r.row_count for r in house.row_counts().collect()} == {t: counts["refresh", t] for t in WAREHOUSE_TABLES}

    # A new load keeps no row of the one before.
    house.load(golden_feeds(spark, alerts=alerts_rows()[:1]), stamp())
    assert [r.source_alert_id for r in house.store.read("siem_alerts").collect()] == ["A-1"]
    assert spark.table("default.fact_alerts").count() == 1
    for table in PUBLISHED_TABLES:
        spark.sql(f"DROP VIEW default.{table}")
