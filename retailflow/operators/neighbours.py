"""Values of neighbouring rows in time, without one task per busy key.

``lag`` and ``lead`` over a key put all its rows into one task.  These operators split
each key's rows by time.  Inside a bucket an ordinary window does the work; at its
edges the value comes from a small table with one row per key and non-empty bucket.
Times must be unique within a key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.time import bucket_index

BUCKET = "_bucket"
BUCKET_SECONDS = 86_400


def _two_levels(rows: DataFrame, key: str, time: str, ahead: bool, inside: Callable[[object], Column],
                edge: Column, before: Callable[[object], Column],
                bucket_seconds: int) -> DataFrame:
    """Add ``_inside``, taken from the row's bucket, and ``_beyond``, taken from the buckets before."""
    order = F.col(time).desc() if ahead else F.col(time)
    buckets = F.col(BUCKET).desc() if ahead else F.col(BUCKET)
    rows = rows.withColumn(BUCKET, bucket_index(time, bucket_seconds))
    edges = rows.groupBy(key, BUCKET).agg(edge.alias("_edge"))
    beyond = edges.select(key, BUCKET, before(Window.partitionBy(key).orderBy(buckets)).alias("_beyond"))
    found = rows.withColumn("_inside", inside(Window.partitionBy(key, BUCKET).orderBy(order)))
    return found.join(beyond, [key, BUCKET], "left").drop(BUCKET)


def with_neighbour(rows: DataFrame, key: str, time: str, value: str, name: str, ahead: bool = False,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add the ``value`` of the key's previous row (or the next one, ``ahead``), null if there is none."""
    held = F.struct(value)
    edge = (F.min_by if ahead else F.max_by)(held, time)
    found = _two_levels(rows, key, time, ahead, lambda w: F.lag(held).over(w), edge,
                        lambda w: F.lag("_edge").over(w), bucket_seconds)
    return found.withColumn(name, F.coalesce("_inside", "_beyond")[value]).drop("_inside", "_beyond")


def with_latest(rows: DataFrame, key: str, time: str, where: Column, name: str,
                bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add the time of the key's latest row so far (itself included) for which ``where`` holds."""
    marked = F.when(where, F.col(time))
    found = _two_levels(
        rows, key, time, False, lambda w: F.max(marked).over(w), F.max(marked),
        lambda w: F.max("_edge").over(w.rowsBetween(Window.unboundedPreceding, -1)), bucket_seconds)
    return found.withColumn(name, F.coalesce("_inside", "_beyond")).drop("_inside", "_beyond")


def value_periods(points: DataFrame, key: str, time: str, value: str,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Unbroken periods of one value: ``valid_from`` (inside) and ``valid_to`` (outside, null if open).

    ``points`` say from when on a key has a value.  Times without one (null) end a period
    and have none of their own.
    """
    compared = with_neighbour(points.select(key, time, value), key, time, value, "_before",
                              bucket_seconds=bucket_seconds)
    changes = compared.where(~F.col(value).eqNullSafe(F.col("_before"))).drop("_before")
    closed = with_neighbour(changes, key, time, time, "valid_to", ahead=True, bucket_seconds=bucket_seconds)
    return closed.where(F.col(value).isNotNull()).select(key, value, F.col(time).alias("valid_from"), "valid_to")
