"""The analysts' live queue: open alerts per tenant and severity, kept current from the deliveries.

Landed alerts and deliveries are read as one stream of records.  The stream's
state keeps each alert's latest record, by the rules of the snapshot merge, so an
alert can close, reopen or move to another group, and late or repeated records
change nothing.

The latest records of the alerts in a batch replace those among the open alerts.
The open alerts, the queue made from them and the number of the batch are
published together.  A batch that runs again after a stop is recognised by its
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from watchfloor.operators.normalize import normalize_alerts
from watchfloor.schemas import ALERTS_TABLE, DELIVERIES_TABLE, DELIVERY_SCHEMA, RAW_SCHEMAS
from watchfloor.sources.raw import table_path, with_markers, without_gaps
from watchfloor.sources.store import NoPublishedVersion, VersionedStore
from watchfloor.streaming.deliveries import FILES_PER_TRIGGER, delivery_stream, keep_state_on_disk, rejection_reason

GROUP = ["tenant_id", "severity"]
OPEN_ALERTS = "open_alerts"
QUEUE = "triage_queue"
PROGRESS = "triage_progress"

# Of two records of an alert the greater one holds: a later one, and of equal times a poll.
RECORD = ["at", "polled", "seq", *GROUP, "event_at", "is_open"]


def record_stream(spark: SparkSession, root: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed alerts and valid deliveries under ``root`` as one stream of typed records."""
    schema = RAW_SCHEMAS[ALERTS_TABLE]
    reader = spark.readStream.schema(with_markers(schema)).option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The pattern matches a table that is a single file as well as a folder of files.
    landed = without_gaps(reader.parquet(f"{table_path(root, ALERTS_TABLE)}*"), schema)
    polled = delivery_stream(spark, f"{table_path(root, DELIVERIES_TABLE)}*", max_files_per_trigger=max_files_per_trigger)
    return records(landed, polled)


def records(landed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What the queue needs to know of landed alerts and deliveries; invalid deliveries are left out."""
    raw = ["source_alert_id", "tenant_id", "source_product", "payload", "at", "polled", "seq"]
    landed = landed.withColumns({"at": F.unix_micros("extracted_at"), "polled": F.lit(False), "seq": F.lit(0).cast("long")})
    deliveries = deliveries.select(*DELIVERY_SCHEMA.fieldNames()).where(rejection_reason().isNull()).withColumns(
        {"at": F.unix_micros("received_at"), "polled": F.lit(True), "seq": F.col("delivery_seq")}
    )
    typed = normalize_alerts(landed.select(*raw).unionByName(deliveries.select(*raw)), keep=["at", "polled", "seq"])
    return typed.select("source_alert_id", "at", "polled", "seq", *GROUP, F.unix_micros("event_at").alias("event_at"),
                        (F.col("triage_status") != "closed").alias("is_open"))


def latest_records(typed: DataFrame) -> DataFrame:
    """The latest record of every alert."""
    latest = typed.groupBy("source_alert_id").agg(F.max(F.struct(*RECORD)).alias("latest"))
    return latest.select("source_alert_id", "latest.*")


def _published(store: VersionedStore) -> tuple[int, DataFrame | None]:
    """The last batch that the store holds, and its open alerts."""
    try:
        tables = store.read_all()
    except NoPublishedVersion:
        return -1, None
    return tables[PROGRESS].first()["batch_id"], tables[OPEN_ALERTS]


def run_triage_queue(spark: SparkSession, stream: DataFrame, root: str, available_now: bool = True,
                     processing_time: str | None = None):
    """Start (and, with ``available_now``, finish) the queue's stream; returns the query handle.

    The store and the stream's progress lie under ``root``; starting again
    after a stop goes on from there.
    """
    store = VersionedStore(spark, f"{root}/store")
    keep_state_on_disk(spark)

    def publish(changed: DataFrame, batch_id: int) -> None:
        last, open_alerts = _published(store)
        if batch_id <= last:
            return
        if open_alerts is not None:
            changed = latest_records(changed.unionByName(open_alerts))
        version = store.new_version()
        now = store.write(version, OPEN_ALERTS, changed.where("is_open"))
        store.write(version, QUEUE, now.groupBy(*GROUP).agg(
            F.count(F.lit(1)).alias("open_alerts"), F.timestamp_micros(F.min("event_at")).alias("oldest_event_at")
        ))
        store.write(version, PROGRESS, spark.createDataFrame([(batch_id,)], T.StructType([T.StructField("batch_id", T.LongType())])))
        store.publish(version, [OPEN_ALERTS, QUEUE, PROGRESS])

    writer = latest_records(stream).writeStream.outputMode("update").foreachBatch(publish).option(
        "checkpointLocation", f"{root}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def triage_queue(spark: SparkSession, root: str) -> DataFrame:
    """The queue as last published: open alerts and the earliest event per tenant and severity."""
    return VersionedStore(spark, f"{root}/store").read(QUEUE)
