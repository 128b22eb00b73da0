"""Output tables for batch jobs and micro-batch streams.

Streams write through ``foreachBatch`` into published tables (see
``sources.published``): readers see each micro-batch once and whole, also while
a failed one is repeated.

* Append outputs hold every row once.
* Upsert outputs are changelogs: each batch writes the new value of every
  key it changed (or a delete marker); the current table is the last value
  per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from retailflow.sources.published import DELETED, Outputs, latest

ROWS = "rows"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a batch result as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        Outputs(batch.sparkSession, path).publish(batch_id, {ROWS: batch})
    return sink


def upsert_batches(path: str, keys: Sequence[str],
                   deleted: str | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function recording upserts and deletes per micro-batch.

    ``deleted`` names a boolean column that marks rows deleting their key.
    """
    outputs: list[Outputs] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not outputs:
            outputs.append(Outputs(batch.sparkSession, path, {ROWS: latest(*keys)}))
        flagged = batch if deleted else batch.withColumn(DELETED, F.lit(False))
        if deleted and deleted != DELETED:
            flagged = flagged.withColumnRenamed(deleted, DELETED)
        outputs[0].publish(batch_id, {ROWS: flagged})
    return sink


def read_appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All rows of an append output (empty, with ``schema``, if nothing was written)."""
    return Outputs(spark, path).read(ROWS, schema)


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str],
                 schema: StructType | None = None) -> DataFrame:
    """Current state of an upsert output: last value per key, deletes removed.

    ``schema`` is the schema of the rows written (with the delete flag when
    one was written); it lets an output with no batches yet read as empty.
    """
    if schema is not None and DELETED not in schema.fieldNames():
        schema = StructType(list(schema.fields) + [StructField(DELETED, BooleanType())])
    return Outputs(spark, path, {ROWS: latest(*keys)}).read(ROWS, schema)


def print_labelled(df: DataFrame, label: str) -> None:
    """Print every row after a label, fetching one partition at a time."""
    for row in df.toLocalIterator():
        print(f"[{label}]: {row.asDict(recursive=True)}")


def console_batches(label: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function printing each micro-batch with a label."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        print_labelled(batch.withColumn("batch_id", F.lit(batch_id)), label)
    return sink


def report_rows(df: DataFrame, logger_name: str, message: Callable[[object], str]) -> None:
    """Log one message per row, from the executors (a side effect per record)."""
    def log_partition(rows) -> None:
        import logging
        log = logging.getLogger(logger_name)
        for row in rows:
            log.warning(message(row))
    df.foreachPartition(log_partition)


def tapped(df: DataFrame, name: str):
    """Pass ``df`` through while counting its rows; returns ``(df, observation)``.

    Read ``observation.get["rows"]`` after an action on the returned frame.
    """
    from pyspark.sql import Observation
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
