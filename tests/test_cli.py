"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from watchfloor.__main__ import available_jobs, main


def test_lists_every_job():
    jobs = available_jobs()
    assert {"kpi_monthly", "fact_alerts", "land_alert_deliveries", "incident_clusters"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())


def test_runs_a_job_into_a_folder(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/kpi"
    assert main(["kpi_monthly", "--raw", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["metric_month", "tenant_id"] and written.count() > 0
