"""False-positive likelihood of undetermined alerts: a naive Bayes model on Spark.

Alerts with a true- or false-positive verdict train the model; each
undetermined alert gets the probability that it is a false positive.

Features are categorical: tenant, product, detection name, severity,
hostname, UTC hour of the event, whether a case escalated the alert and
whether its hostname resolves to a monitored system.  Training is one
aggregation of (feature, value, verdict) counts; scoring joins the alerts'
(feature, value) pairs to those counts and sums log-likelihood ratios per
alert.  With Laplace smoothing an unseen value contributes nothing either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.functions import utc_hour

FEATURES = ["tenant_id", "source_product", "detection_name", "severity", "hostname", "event_hour",
            "escalated", "resolves_to_system"]
MISSING = "(none)"


def alert_features(stg_alerts: DataFrame, stg_cases: DataFrame, stg_systems: DataFrame) -> DataFrame:
    """One row per alert: id, verdict and the categorical features as text."""
    linked = stg_cases.where(F.col("source_alert_ref").isNotNull()).select(
        F.col("source_alert_ref").alias("source_alert_id")
    ).distinct().withColumn("_escalated", F.lit(True))
    hosts = stg_systems.where(F.col("hostname").isNotNull()).select("hostname").distinct().withColumn(
        "_resolves", F.lit(True)
    )
    rows = stg_alerts.join(linked, "source_alert_id", "left").join(hosts, "hostname", "left")
    return rows.select(
        "source_alert_id",
        "resolution",
        F.col("tenant_id").alias("tenant_id"),
        "source_product",
        "detection_name",
        "severity",
        "hostname",
        utc_hour(F.col("event_at")).cast("string").alias("event_hour"),
        F.coalesce(F.col("_escalated"), F.lit(False)).cast("string").alias("escalated"),
        F.coalesce(F.col("_resolves"), F.lit(False)).cast("string").alias("resolves_to_system"),
    )


def _long(features: DataFrame) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit(MISSING)).alias("value"))
        for f in FEATURES
    ])
    return features.select("source_alert_id", "resolution", F.explode(pairs).alias("_p")).select(
        "source_alert_id", "resolution", "_p.feature", "_p.value"
    )


def train_fp_model(features: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per (feature, value): smoothed log-likelihood ratio of false vs true positive.

    Also carries the class prior as the row ``feature = '(prior)'``.
    """
    labelled = features.where(F.col("resolution").isin("true_positive", "false_positive"))
    pairs = _long(labelled)
    counts = pairs.groupBy("feature", "value").agg(
        F.count_if(F.col("resolution") == "false_positive").alias("fp"),
        F.count_if(F.col("resolution") == "true_positive").alias("tp"),
    )
    totals = labelled.agg(
        F.count_if(F.col("resolution") == "false_positive").alias("fp_total"),
        F.count_if(F.col("resolution") == "true_positive").alias("tp_total"),
    )
    fp_total = totals.select("fp_total").scalar()
    tp_total = totals.select("tp_total").scalar()
    cardinality = counts.groupBy("feature").agg((F.count(F.lit(1)) + 1).alias("_values"))
    s = F.lit(smoothing)
    scored = counts.join(cardinality, "feature").select(
        "feature",
        "value",
        (F.log((F.col("fp") + s) / (fp_total + s * F.col("_values")))
         - F.log((F.col("tp") + s) / (tp_total + s * F.col("_values")))).alias("log_ratio"),
    )
    prior = totals.select(
        F.lit("(prior)").alias("feature"), F.lit("").alias("value"),
        (F.log(F.col("fp_total") + s) - F.log(F.col("tp_total") + s)).alias("log_ratio"),
    )
    return scored.unionByName(prior)


def score_alerts(features: DataFrame, model: DataFrame) -> DataFrame:
    """Probability of being a false positive for every alert in ``features``."""
    prior = model.where(F.col("feature") == "(prior)").select("log_ratio").scalar()
    pairs = _long(features).join(model, ["feature", "value"], "left")
    summed = pairs.groupBy("source_alert_id").agg(F.sum(F.coalesce(F.col("log_ratio"), F.lit(0.0))).alias("_evidence"))
    return summed.select(
        "source_alert_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(prior + F.col("_evidence"))))).alias("fp_probability")
    )


def fp_likelihood(stg_alerts: DataFrame, stg_cases: DataFrame, stg_systems: DataFrame) -> DataFrame:
    """Undetermined alerts scored by their likelihood of being false positives.

    Columns: source_alert_id, tenant_id, source_product, detection_name,
    fp_probability, likely_false_positive (probability at least 0.5).
    """
    features = alert_features(stg_alerts, stg_cases, stg_systems)
    model = train_fp_model(features)
    open_alerts = features.where(F.col("resolution") == "undetermined")
    scores = score_alerts(open_alerts, model)
    return open_alerts.select("source_alert_id", "tenant_id", "source_product", "detection_name").join(
        scores, "source_alert_id"
    ).select(
        "source_alert_id", "tenant_id", "source_product", "detection_name", "fp_probability",
        (F.col("fp_probability") >= 0.5).alias("likely_false_positive"),
    )


def holdout_accuracy(features: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Accuracy on a deterministic hold-out slice of the labelled alerts, next to the majority baseline.

    Alerts are split by a hash of their id; the model trains on the rest.
    """
    labelled = features.where(F.col("resolution").isin("true_positive", "false_positive"))
    slot = F.pmod(F.xxhash64("source_alert_id"), F.lit(100))
    train = labelled.where(slot >= holdout_percent)
    test = labelled.where(slot < holdout_percent)
    model = train_fp_model(train)
    scored = score_alerts(test, model).join(test.select("source_alert_id", "resolution"), "source_alert_id")
    predicted_fp = F.col("fp_probability") >= 0.5
    correct = (predicted_fp & (F.col("resolution") == "false_positive")) | (
        ~predicted_fp & (F.col("resolution") == "true_positive")
    )
    majority_fp = train.agg(
        (F.count_if(F.col("resolution") == "false_positive") * 2 >= F.count(F.lit(1))).alias("m")
    ).scalar()
    baseline = F.when(majority_fp, F.col("resolution") == "false_positive").otherwise(F.col("resolution") == "true_positive")
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_alerts"),
        F.avg(correct.cast("double")).alias("accuracy"),
        F.avg(baseline.cast("double")).alias("majority_baseline"),
    )
