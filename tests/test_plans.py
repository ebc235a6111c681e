"""Physical-plan properties: JVM-only evaluation, shuffle-free normalisation, pushdown, partial aggregation."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from watchfloor.operators import analytics, serving
from watchfloor.plans.model import SocModel
from watchfloor.sources.raw import read_raw, table_path


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark):
    return SocModel.from_folder(spark, data_dir("sf0.001"))


@pytest.mark.parametrize("table", ["stg_cases", "stg_alerts", "stg_runs", "stg_systems", "stg_case_alert_links"])
def test_normalisation_is_one_shuffle_free_projection(model, table):
    text = plan(model.table(table))
    assert "Exchange" not in text
    assert "EvalPython" not in text


@pytest.mark.parametrize("table", ["fact_incidents", "fact_alerts", "fact_automation_runs", "kpi_monthly",
                                   "alert_reviews_by_shift"])
def test_no_python_evaluation(model, table):
    text = plan(model.table(table))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_payload_is_parsed_once_per_alert(model):
    text = model.stg_alerts._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 3  # one parse per vendor branch, each evaluated only for its own rows


def test_drill_filters_reach_the_scan(spark):
    raw = read_raw(spark, table_path(data_dir("sf0.001"), "siem_alerts"), "siem_alerts")
    rows = raw.where(raw["tenant_id"].isin(["tenant-orchid", "tenant-fjord"])).select("source_alert_id")
    text = plan(rows)
    assert "PushedFilters: [In(tenant_id, [tenant-fjord,tenant-orchid])]" in text
    # The envelope is always read, to notice a file without one of its columns; the large payload is not.
    assert "payload" not in text


def test_top_k_uses_group_limit_before_shuffle(model):
    text = plan(analytics.noisy_hosts(model.stg_alerts))
    assert "WindowGroupLimit" in text


def test_rollups_aggregate_partially_before_shuffle(model):
    text = plan(model.alert_volume_by_source_monthly)
    assert "partial_count" in text


def test_scorecard_of_filtered_months(model):
    card = serving.scorecard(model.kpi_monthly, dt.date(2026, 1, 1), dt.date(2026, 1, 31), ["nobody"]).first()
    assert card["incidents"] == 0 and card["false_positive_rate"] is None


@pytest.mark.parametrize("table, condition", [("stg_cases", "source_alert_ref IS NOT NULL"),
                                              ("stg_alerts", "hostname IS NOT NULL AND event_at IS NOT NULL")])
def test_filters_on_parsed_fields_do_not_parse_twice(model, table, condition):
    text = plan(model.table(table).where(condition))
    assert text.count("from_json") == (3 if table == "stg_alerts" else 1)


def test_joins_on_parsed_keys_parse_once(model):
    text = plan(model.fact_alerts)
    assert text.count("from_json(") == 5  # three alert vendors, the case and the system payloads


def test_hot_hostname_join_is_split_by_adaptive_execution(spark):
    from tests.fixtures import frame, systems_rows

    # Made-up alerts: a third of them on one firewall host, the rest spread over many hosts.
    rows = []
    for i in range(3000):
        host = "hot-fw" if i % 3 == 0 else f"host-{i % 500}"
        rows.append((f"A-{i}", "t1", "FortiEDR", {"process": "p.exe", "severity": "Low", "firstSeen": "2026-01-20 08:00:00",
                                                  "handled": False, "classification": "Safe", "deviceName": host}))
    systems = systems_rows() + [(f"S-{h}", "t1", "FortiEDR", {"hostname": h, "sensor": "FortiEDR",
                                                              "enrolled_at": "2026-01-01T00:00:00Z", "retired_at": None})
                                for h in ["hot-fw"] + [f"host-{i}" for i in range(500)]]
    model = SocModel(frame(spark, "dfir_iris_cases", []), frame(spark, "siem_alerts", rows),
                     frame(spark, "shuffle_runs", []), frame(spark, "customer_systems", systems))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        resolved = model.fact_alerts.select("source_alert_id", "system_id")
        assert len(resolved.collect()) == 3000
        final = resolved._jdf.queryExecution().executedPlan().toString()
        assert "isSkew=true" in final or "skew=true" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
