"""Analytics operators against brute-force versions and their stated tolerances."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from watchfloor.operators import analytics, fp_model
from watchfloor.operators.percentiles import exact_percentiles
from watchfloor.plans.model import SocModel

BASE = dt.datetime(2026, 3, 1, 23, 0)


def brute_bursts(rows, gap_minutes=30, min_alerts=10):
    by_host: dict[tuple, list] = {}
    for tenant, host, at, name in rows:
        by_host.setdefault((tenant, host), []).append((at, name))
    found = set()
    for (tenant, host), events in by_host.items():
        events.sort(key=lambda e: e[0])
        burst = [events[0]]
        for event in events[1:]:
            if (event[0] - burst[-1][0]).total_seconds() > gap_minutes * 60:
                if len(burst) >= min_alerts:
                    found.add((tenant, host, burst[0][0], burst[-1][0], len(burst),
                               len({n for _, n in burst if n is not None})))
                burst = [event]
            else:
                burst.append(event)
        if len(burst) >= min_alerts:
            found.add((tenant, host, burst[0][0], burst[-1][0], len(burst), len({n for _, n in burst if n is not None})))
    return found


def burst_rows():
    rows = []
    # Host a: a burst of 12 across midnight (two day buckets), with repeated times.
    for i in range(12):
        rows.append(("t1", "a", BASE + dt.timedelta(minutes=10 * i), f"d{i % 3}"))
    rows.append(("t1", "a", BASE + dt.timedelta(minutes=110), "d0"))
    # Gap of exactly 30 minutes keeps the burst going; 30 minutes and one second ends it.
    at = BASE + dt.timedelta(days=2)
    for i in range(10):
        rows.append(("t1", "a", at, None if i == 0 else "x"))
        at += dt.timedelta(minutes=30)
    at += dt.timedelta(seconds=1)
    for i in range(9):
        rows.append(("t1", "a", at + dt.timedelta(minutes=i), "y"))
    # Host b: one burst spanning three day buckets at 25-minute steps.
    for i in range(150):
        rows.append(("t2", "b", BASE + dt.timedelta(minutes=25 * i), "z"))
    random.Random(7).shuffle(rows)
    return rows


def test_bursts_match_brute_force(spark):
    rows = burst_rows()
    alerts = spark.createDataFrame(rows, "tenant_id string, hostname string, event_at timestamp, detection_name string")
    got = {tuple(r) for r in analytics.host_alert_bursts(alerts).collect()}
    assert got == brute_bursts(rows)
    assert len(got) == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bursts_on_test_tables(spark, scale):
    alerts = SocModel.from_folder(spark, data_dir(scale)).stg_alerts
    rows = [tuple(r) for r in alerts.where("hostname is not null and event_at is not null")
            .select("tenant_id", "hostname", "event_at", "detection_name").collect()]
    for gap, minimum in ((30, 10), (24 * 60, 3)):
        got = {tuple(r) for r in analytics.host_alert_bursts(alerts, gap, minimum).collect()}
        assert got == brute_bursts(rows, gap, minimum)


def brute_clusters(model):
    cases = [r["source_case_id"] for r in model.stg_cases.collect()]
    refs = {r["source_case_id"]: r["source_alert_ref"] for r in model.stg_cases.collect()}
    host = {r["source_alert_id"]: r["hostname"] for r in model.stg_alerts.collect()}
    systems: dict[str, set] = {}
    for r in model.stg_systems.collect():
        if r["hostname"] is not None:
            systems.setdefault(r["hostname"], set()).add(r["system_id"])
    parent = {c: c for c in cases}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    owners: dict[str, str] = {}
    for case in cases:
        ref = refs[case]
        if ref is None:
            continue
        entities = {f"alert:{ref}"}
        if ref in host and host[ref] is not None:
            entities |= {f"system:{s}" for s in systems.get(host[ref], ())}
        for entity in entities:
            if entity in owners:
                a, b = find(owners[entity]), find(case)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[entity] = case
    members: dict[str, list] = {}
    for case in cases:
        members.setdefault(find(case), []).append(case)
    result = {}
    for group in members.values():
        for case in group:
            result[case] = (min(group), len(group))
    return result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, scale):
    model = SocModel.from_folder(spark, data_dir(scale))
    got = {r["source_case_id"]: (r["cluster_id"], r["cluster_size"]) for r in
           analytics.incident_clusters(model.stg_cases, model.stg_alerts, model.stg_systems).collect()}
    assert got == brute_clusters(model)
    assert max(size for _, size in got.values()) > 1


def nearest_rank(values, p):
    values = sorted(values)
    return values[math.ceil(round(p * len(values), 9)) - 1]


@pytest.mark.parametrize("accuracy", [50, 10000])
def test_exact_percentiles_with_hot_group(spark, accuracy):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-500, 5000))) for _ in range(20000)]
    rows += [("small", float(v)) for v in (5, 1, 1, 3)] + [("one", 7.0), ("none", None), (None, 2.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, "n", accuracy).collect()}
    groups: dict = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for name, p in (("p50", 0.5), ("p90", 0.9)):
            assert got[g][name] == (nearest_rank(values, p) if values else None), (g, name)


def test_approximate_answers_within_tolerance(spark):
    model = SocModel.from_folder(spark, data_dir("sf0.01"))
    approx = {(r["tenant_id"], r["metric_month"]): r for r in analytics.approx_alerting_hosts(model.stg_alerts).collect()}
    exact = model.stg_alerts.where("event_at is not null").groupBy(
        "tenant_id", F.trunc(F.to_date("event_at"), "month").alias("metric_month")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("hostname").alias("hosts")).collect()
    for r in exact:
        row = approx[(r["tenant_id"], r["metric_month"])]
        assert row["alerts"] == r["alerts"]
        assert abs(row["distinct_hosts"] - r["hosts"]) <= 0.05 * r["hosts"]
    quantiles = {r["tenant_id"]: r for r in analytics.approx_mttr_quantiles(model.fact_incidents).collect()}
    values: dict[str, list] = {}
    for r in model.fact_incidents.select("tenant_id", "mttr_minutes").collect():
        values.setdefault(r[0], [])
        if r[1] is not None:
            values[r[0]].append(r[1])
    for tenant, vs in values.items():
        vs.sort()
        row = quantiles[tenant]
        assert row["mttr_n"] == len(vs)
        for p, column in ((0.5, "p50_mttr_minutes"), (0.9, "p90_mttr_minutes"), (0.99, "p99_mttr_minutes")):
            if not vs:
                assert row[column] is None
                continue
            target = math.ceil(round(p * len(vs), 9))
            positions = [i + 1 for i, v in enumerate(vs) if v == row[column]]
            assert positions and min(abs(q - target) for q in positions) <= max(1, 0.01 * len(vs))


def test_fp_model_beats_majority_on_held_out_alerts(spark):
    model = SocModel.from_folder(spark, data_dir("sf0.01"))
    features = fp_model.alert_features(model.stg_alerts, model.stg_cases, model.stg_systems)
    result = fp_model.holdout_accuracy(features).first()
    assert result["holdout_alerts"] > 100
    assert result["accuracy"] > result["majority_baseline"]
    scored = fp_model.fp_likelihood(model.stg_alerts, model.stg_cases, model.stg_systems)
    undetermined = model.stg_alerts.where(F.col("resolution") == "undetermined").count()
    assert scored.count() == undetermined
    assert scored.where((F.col("fp_probability") < 0) | (F.col("fp_probability") > 1)).count() == 0
