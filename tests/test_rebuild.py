"""Rebuild and publishing: all tables appear together, failures publish nothing, reruns are identical."""

from __future__ import annotations

import copy
import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from tests.conftest import data_dir
from tests.fixtures import alerts_rows, golden_feeds
from watchfloor.plans import rebuild
from watchfloor.plans.model import DERIVED_TABLES, PUBLISHED_TABLES
from watchfloor.sources.raw import RawContractError, RawSchemaError, read_feeds, read_raw
from watchfloor.sources.store import VersionedStore


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"


def stamp(spark):
    return F.lit(dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc))


def test_rebuild_publishes_twelve_tables(spark, out):
    counts = {r["table_name"]: r["row_count"] for r in rebuild.rebuild_analytics(spark, golden_feeds(spark), out).collect()}
    assert list(counts) == DERIVED_TABLES
    assert counts["fact_alerts"] == 3 and counts["kpi_monthly"] == 6
    store = VersionedStore(spark, out)
    assert store.read("fact_alerts").columns[3] == "system_id"


def test_failed_rebuild_keeps_previous_version(spark, out):
    rebuild.rebuild_analytics(spark, golden_feeds(spark), out)
    store = VersionedStore(spark, out)
    before = store.current_version()
    broken = copy.deepcopy(alerts_rows())
    broken[0][3]["eventSeverity"] = "x"
    with pytest.raises((PySparkException, Py4JJavaError)):
        rebuild.rebuild_analytics(spark, golden_feeds(spark, alerts=broken), out)
    assert store.current_version() == before
    assert store.read("kpi_monthly").count() == 6


def test_rerun_gives_identical_tables(spark, out):
    feeds = read_feeds(spark, data_dir("sf0.001"))
    rebuild.rebuild_analytics(spark, feeds, out)
    store = VersionedStore(spark, out)
    first = store.current_version()
    rebuild.rebuild_analytics(spark, feeds, out)
    second = store.current_version()
    assert first != second
    for table in DERIVED_TABLES:
        a = store.read(table, first)
        b = store.read(table, second)
        if "runtime_interval" in a.columns:
            a, b = a.drop("runtime_interval"), b.drop("runtime_interval")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr), table


def test_ingest_rejects_violations_before_writing(spark, out):
    feeds = golden_feeds(spark, alerts=alerts_rows() + [alerts_rows()[0]])
    with pytest.raises(RawContractError):
        rebuild.ingest_and_rebuild(spark, feeds, stamp(spark), out)
    with pytest.raises(Exception):
        VersionedStore(spark, out).current_version()


def test_ingest_stamps_one_extraction_time(spark, out):
    kpi = rebuild.ingest_and_rebuild(spark, golden_feeds(spark), stamp(spark), out)
    assert kpi.count() == 6
    store = VersionedStore(spark, out)
    tables = [r["table_name"] for r in store.tables().collect()]
    assert tables[:4] == ["dfir_iris_cases", "siem_alerts", "shuffle_runs", "customer_systems"]
    stamps = store.read("siem_alerts").select("extracted_at").distinct().collect()
    assert [r[0] for r in stamps] == [dt.datetime(2026, 7, 2)]


def test_register_views_exposes_only_published_tables(spark, out):
    rebuild.rebuild_analytics(spark, golden_feeds(spark), out)
    names = [r["view_name"] for r in rebuild.register_views(spark, VersionedStore(spark, out)).collect()]
    assert names == PUBLISHED_TABLES
    assert spark.sql("SELECT sum(total_alert_volume) FROM kpi_monthly").first()[0] == 3
    assert not spark.catalog.tableExists("stg_alerts")


def test_read_raw_rejects_changed_shape(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    alerts = read_raw(spark, f"{data_dir('sf0.001')}/siem_alerts.parquet", "siem_alerts")
    alerts.drop("tenant_id").write.parquet(f"{root}/missing")
    alerts.withColumn("extracted_at", F.col("extracted_at").cast("string")).write.parquet(f"{root}/retyped")
    for name in ("missing", "retyped"):
        with pytest.raises(RawSchemaError):
            read_raw(spark, f"{root}/{name}", "siem_alerts")
    alerts.withColumn("extra", F.lit(1)).write.parquet(f"{root}/extra")
    assert read_raw(spark, f"{root}/extra", "siem_alerts").columns == alerts.columns


def test_lookup_raw_by_list_and_by_frame(spark):
    from watchfloor.sources.raw import lookup_raw

    raw = golden_feeds(spark)["siem_alerts"]
    by_list = lookup_raw(raw, ["A-2", "A-2", "a-1", "A-1 ", "missing"])
    assert [r["source_alert_id"] for r in by_list.collect()] == ["A-2"]
    ids = spark.createDataFrame([("A-1",), ("A-1",), ("A-3",)], "id string")
    assert sorted(r["source_alert_id"] for r in lookup_raw(raw, ids).collect()) == ["A-1", "A-3"]
    assert lookup_raw(raw, ids).columns == raw.columns


def test_feeds_read_from_json_lines_give_the_same_kpis(spark):
    from watchfloor.plans.model import SocModel

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parquet = read_feeds(spark, data_dir("sf0.001"))
    for table, rows in parquet.items():
        rows.write.json(f"{root}/{table}.jsonl")
    from_json_lines = SocModel.from_feeds(read_feeds(spark, root, fmt="json")).kpi_monthly
    from_parquet = SocModel.from_feeds(parquet).kpi_monthly
    assert sorted(map(tuple, from_json_lines.collect())) == sorted(map(tuple, from_parquet.collect()))
