"""Continuous jobs whose values run on from one micro-batch to the next.

Each micro-batch is a batch job over its own rows plus a small table of what came
before: the rating counts per location, or the greatest event time.  The batch adds
its share to that table and shows it together with its rows, so a repeated batch
finds the table as it was.  Within a batch the work is split by time, so no task
holds all rows of a busy location.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.records import distinct_records
from retailflow.plans import inventory, ratings
from retailflow.sources.published import Outputs, summed
from retailflow.sources.topics import as_distinct
from retailflow.streaming.jobs import WINDOW_KEYS, run_dirs, source
from retailflow.streaming.runner import run_available

RATING_COUNTS = "location string, rating bigint, records bigint"


def _running_ratings(spark: SparkSession, root: str, name: str, run_dir: str | None,
                     max_files: int | None, job: Callable[..., DataFrame]) -> DataFrame:
    run_dir, ckpt = run_dirs(spark, name, run_dir)
    src = source(spark, root, ratings.TABLE, max_files)
    rows = distinct_records(src, F.col("location").isNotNull()).select(
        "src_partition", "src_offset", "key", "location", "record_ts", "rating")
    outputs = Outputs(spark, run_dir, {"totals": summed(["location", "rating"], "records")})
    counts = spark.createDataFrame([], RATING_COUNTS).schema

    def sink(batch: DataFrame, batch_id: int) -> None:
        if outputs.has(batch_id):
            return
        batch = as_distinct(batch).persist()
        outputs.publish(batch_id, {"output": job(batch, earlier=outputs.read("totals", counts)),
                                   "totals": ratings.rating_counts(batch)})
        batch.unpersist()

    run_available(rows, sink, ckpt)
    return outputs.read("output", job(spark.createDataFrame([], rows.schema)).schema)


def rating_running_average_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arriving feedback record, its location's running mean rating."""
    return _running_ratings(spark, root, "rating_running_average_stream", run_dir,
                            max_files_per_trigger, ratings.running_average)


def rating_running_histogram_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per arriving feedback record, its location's running histogram and rounded mean."""
    return _running_ratings(spark, root, "rating_running_histogram_stream", run_dir,
                            max_files_per_trigger, ratings.running_rating_histogram)


LATE = ["src_partition", "src_offset", "key", "event_ts", "window_end", "stream_time"]
TOTALS = "key string, window_start timestamp, window_end timestamp, net_quantity bigint"


def _late_outputs(spark: SparkSession, run_dir: str) -> Outputs:
    return Outputs(spark, run_dir, {
        "totals": summed(WINDOW_KEYS, "net_quantity"),
        "clock": lambda rows: rows.agg(F.max("stream_time").alias("stream_time"))})


def inventory_late_records_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stock movements that arrive after their hourly total has closed, each written once.

    A total closes 23 hours after its hour, measured against the greatest event
    time among all records before the movement.  The output ``totals`` holds the
    hourly totals of all other movements (``punctual_totals`` reads it), so the
    two together account for every movement.
    """
    run_dir, ckpt = run_dirs(spark, "inventory_late_records_stream", run_dir)
    src = source(spark, root, inventory.TABLE, max_files_per_trigger)
    rows = src.where(F.col("key").isNotNull()).select(
        "src_partition", "src_offset", "key", "record_ts", "transactionTime", "type", "quantity")
    outputs = _late_outputs(spark, run_dir)
    clock = spark.createDataFrame([], "stream_time timestamp").schema

    def judged(batch: DataFrame, before=None) -> DataFrame:
        return inventory.with_stream_time(as_distinct(batch), before=before, extra=(
            inventory.signed_quantity().alias("signed"),))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if outputs.has(batch_id):
            return
        before = outputs.read("clock", clock).first()
        batch = judged(batch, F.lit(before[0] if before else None).cast("timestamp")).persist()
        punctual = batch.where(~inventory.is_late()).groupBy(
            "key", (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "window_end").agg(
            F.sum("signed").cast("bigint").alias("net_quantity"))
        outputs.publish(batch_id, {"late": batch.where(inventory.is_late()).select(*LATE), "totals": punctual,
                                   "clock": batch.agg(F.max("event_ts").alias("stream_time"))})
        batch.unpersist()

    run_available(rows, sink, ckpt)
    return outputs.read("late", judged(spark.createDataFrame([], src.schema)).select(*LATE).schema)


def punctual_totals(spark: SparkSession, run_dir: str) -> DataFrame:
    """Hourly totals of a late-records run, without the late movements."""
    return _late_outputs(spark, run_dir).read("totals", spark.createDataFrame([], TOTALS).schema)
