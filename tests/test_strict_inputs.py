"""Malformed text, tied times, long chains, hot values and read errors."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from watchfloor.functions import is_well_formed_json
from watchfloor.functions.json import is_json_object
from watchfloor.operators.analytics import host_alert_bursts
from watchfloor.operators.components import connected_components
from watchfloor.operators.normalize import normalize_runs
from watchfloor.operators.percentiles import exact_percentiles
from watchfloor.schemas import RAW_SCHEMAS
from watchfloor.sources.raw import read_raw, table_path
from watchfloor.sources.store import VersionedStore, read_if_present

START = dt.datetime(2026, 1, 5)


def test_only_whole_json_values_pass(spark):
    cases = {
        '{"a":1}': True, ' [1, 2]\n': True, "7": True, "null": True, '{"a":1} x': False, '{"a":1}{"b":2}': False, "1,2": False,
        "1],[2": False, "null],[null,1": False, "": False, " ": False, '{"a":': False, "{'a':1}": False,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select(
        "t", is_well_formed_json(F.col("t")).alias("whole"), is_json_object(F.col("t")).alias("object"))
    found = {r.t: (r.whole, r.object) for r in rows.collect()}
    assert found == {t: (ok, ok and t.startswith("{")) for t, ok in cases.items()}


@pytest.mark.parametrize(("started", "argument", "fails"), [
    (1767225600, '{"alert_id":"A"}', False), ("1767225600", None, False), (1767225600.5, "{}", True),
    (1767225600, '{"alert_id":"A"} junk', True), (1767225600, "", True),
])
def test_runs_need_whole_seconds_and_whole_arguments(spark, started, argument, fails):
    payload = json.dumps({"workflow": {"name": "w"}, "status": "FINISHED", "started_at": started, "execution_argument": argument})
    raw = spark.createDataFrame([("r", "t", START, START, payload)], RAW_SCHEMAS["shuffle_runs"])
    if fails:
        with pytest.raises(Exception, match="(?i)malformed|cast"):
            normalize_runs(raw).collect()
    else:
        assert normalize_runs(raw).first().started_at == dt.datetime(2026, 1, 1)


def test_bursts_that_start_with_tied_alerts(spark):
    rows = [("t", "h", START + dt.timedelta(hours=5 * burst, minutes=max(0, i - 299)), f"d{i % 3}")
            for burst in range(20) for i in range(320)]
    random.Random(1).shuffle(rows)
    alerts = spark.createDataFrame(rows, "tenant_id string, hostname string, event_at timestamp, detection_name string")
    found = host_alert_bursts(alerts.repartition(7)).collect()
    assert sorted((r.burst_start, r.alert_count, r.distinct_detections) for r in found) == [
        (START + dt.timedelta(hours=5 * burst), 320, 3) for burst in range(20)]


def test_long_chains_are_one_component(spark):
    ids = list(range(400))
    random.Random(2).shuffle(ids)
    edges = [(a, b) for a, b in zip(ids, ids[1:], strict=False)] + [(1000, 1001), (1001, 1001), (None, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(400)] + [(1000, 1000), (1001, 1000)]
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_percentiles_of_a_group_with_one_hot_value(spark):
    values = [5.0] * 900 + [float(i) for i in range(100)]
    rows = spark.createDataFrame([("g", v) for v in values] + [("h", None)], "g string, v double").repartition(5)
    found = exact_percentiles(rows, ["g"], "v", {"low": 0.003, "mid": 0.5, "high": 0.95, "top": 1.0}, accuracy=100)
    ordered = sorted(values)
    assert sorted(map(tuple, found.collect())) == [
        ("g", 1000, ordered[2], ordered[499], ordered[949], ordered[999]), ("h", 0, None, None, None, None)]


def test_a_version_keeps_the_tables_it_does_not_replace(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for tables in ({"a": 1, "b": 2}, {"b": 3}, {"c": 4, "a": 5}):
        version = store.new_version()
        for name, value in tables.items():
            store.write(version, name, spark.createDataFrame([(value,)], "v int"))
        assert [r.table_name for r in store.publish(version, tables).collect()] == list(tables)
    assert {t: store.read(t).first().v for t in "abc"} == {"a": 5, "b": 3, "c": 4}


@pytest.mark.parametrize("fmt", ["parquet", "json"])
@pytest.mark.parametrize("column", ["tenant_id", "source_event_time", "payload"])
def test_one_file_without_a_declared_column_fails_the_read(spark, tmp_path, fmt, column):
    path = table_path(str(tmp_path), "siem_alerts", fmt)
    rows = spark.createDataFrame([("a", None, "p", START, START, None), ("b", "t", "q", None, START, "{}")], RAW_SCHEMAS["siem_alerts"])
    writer = rows.coalesce(1).write.option("ignoreNullFields", "false")
    writer.format(fmt).save(path)
    assert {r.source_alert_id: (r.tenant_id, r.payload) for r in read_raw(spark, path, "siem_alerts", fmt).collect()} == {
        "a": (None, None), "b": ("t", "{}")}
    rows.drop(column).coalesce(1).write.option("ignoreNullFields", "false").mode("append").format(fmt).save(path)
    with pytest.raises(Exception, match=f"(?i)column {column}"):
        read_raw(spark, path, "siem_alerts", fmt).collect()


def test_filters_still_reach_the_files(spark, small_dir):
    alerts = read_raw(spark, table_path(small_dir, "siem_alerts"), "siem_alerts").where("source_product = 'FortiEDR'")
    plan = alerts.select("source_alert_id")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source_product,FortiEDR)" in plan and "payload" not in plan


def test_only_a_missing_folder_counts_as_no_table(spark, tmp_path):
    schema = spark.range(1).schema
    assert read_if_present(spark, schema, str(tmp_path / "none")) is None
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        read_if_present(spark, schema, "unknown://store/table")
