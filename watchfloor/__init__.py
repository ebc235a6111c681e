"""watchfloor: security-operations analytics on Spark.

Raw JSON feeds of SIEM alerts, incident cases, automation runs and monitored
systems are normalised into typed staging tables, correlated into fact tables
and rolled up into per-tenant monthly KPIs (time to detect and resolve, true
and false positive rates, escalation rate, alert volume, analyst workload and
systems under monitoring).  Every transform is a ``DataFrame -> DataFrame``
function built from Spark's built-in expressions, so Catalyst plans the whole
pipeline and nothing passes through the driver.

Subpackages:

* ``functions`` - column expressions (strict JSON parsing, UTC calendar math).
* ``sources``   - raw feed schemas, scans, validation, landing and the
  versioned table store.
* ``operators`` - normalisation, correlation, facts, KPIs, serving queries,
  data-quality checks and analytics.
* ``plans``     - the whole pipeline wired together: the table model, the
  rebuild/publish job and one runnable job per published query.
* ``streaming`` - Structured Streaming landing of the collector's delivery
  feed and the snapshot merge.
"""

from watchfloor.session import configure

__all__ = ["configure"]
