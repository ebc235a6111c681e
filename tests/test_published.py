"""One table store through landing, rebuild and refreshes, and jobs over its published tables."""

from __future__ import annotations

from tests.compare import normalized
from watchfloor.plans import jobs, rebuild
from watchfloor.plans.model import PUBLISHED_TABLES
from watchfloor.sources import VersionedStore
from watchfloor.sources.raw import read_deliveries


def test_jobs_read_published_tables(spark, small_dir, tmp_path):
    folder = str(tmp_path / "store")
    jobs.rebuild_analytics(spark, small_dir, store=folder)
    store = VersionedStore(spark, folder)
    for job in (jobs.scorecard_by_tenant, jobs.source_mix, jobs.reconcile_shifts):
        assert normalized(map(tuple, job(spark, store).collect())) == normalized(map(tuple, job(spark, small_dir).collect()))
    plan = jobs.scorecard(spark, store)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" not in plan


def test_catalog_views_show_the_published_tables(spark, small_dir, tmp_path):
    folder = str(tmp_path / "store")
    jobs.rebuild_analytics(spark, small_dir, store=folder)
    store = VersionedStore(spark, folder)
    rebuild.register_views(spark, store, database="default")
    for table in PUBLISHED_TABLES:
        view = spark.table(f"default.{table}")
        assert view.columns == store.read(table).columns and view.count() == store.read(table).count()
        spark.sql(f"DROP VIEW default.{table}")
