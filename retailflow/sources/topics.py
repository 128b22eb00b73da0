"""Landed topic tables as batch and streaming DataFrames.

A topic lands either as one Parquet file ``<root>/<table>.parquet`` or as a
folder ``<root>/<table>/`` of Parquet files.  Both readers project the same
schema, so a job does not care which form it gets.  Copies of a record are
removed by the jobs (see ``operators.records``), not here, so that filters
on the record can run below the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailflow.schemas import topic_schema


# Marker file in a topic folder whose rows are known to be one per record id.
DISTINCT_MARKER = "_RECORDS_DISTINCT"
# Column metadata flag set on ``src_offset`` when the rows are one per record id.
DISTINCT_FLAG = "retailflow.records_distinct"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def mark_distinct(spark: SparkSession, folder: str) -> None:
    """Record that the topic folder holds exactly one row per record id."""
    fs, hpath = _fs_path(spark, f"{folder}/{DISTINCT_MARKER}")
    fs.create(hpath, True).close()


def as_distinct(df: DataFrame) -> DataFrame:
    """Flag ``df`` as holding one row per record id, so jobs skip de-duplication."""
    from pyspark.sql import functions as F
    meta = dict(df.schema["src_offset"].metadata, **{DISTINCT_FLAG: True})
    return df.withColumn("src_offset", F.col("src_offset").alias("src_offset", metadata=meta))


def topic_location(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """Return ``(path, file_name_filter)`` for a landed table below ``root``.

    ``<root>/<table>.parquet`` may be a single file (read through a file-name
    filter on ``root``, which streams need) or a folder; otherwise the table
    is the folder ``<root>/<table>``.
    """
    root = root.rstrip("/")
    single = f"{root}/{table}.parquet"
    if _is_file(spark, single):
        return root, f"{table}.parquet"
    if path_exists(spark, single):
        return single, None
    return f"{root}/{table}", None


def read_topic(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Batch read of one landed topic table.

    A folder carrying the distinct-records marker (written by the topic
    merge) is read with its ids flagged as distinct.
    """
    path, name = topic_location(spark, root, table)
    reader = spark.read.schema(topic_schema(table))
    if name:
        return reader.parquet(f"{path}/{name}")
    df = reader.parquet(path)
    if path_exists(spark, f"{path}/{DISTINCT_MARKER}"):
        df = as_distinct(df)
    return df


def stream_topic(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one landed topic table (new files become micro-batches)."""
    path, name = topic_location(spark, root, table)
    reader = spark.readStream.schema(topic_schema(table))
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    merged = not name and path_exists(spark, f"{path}/{DISTINCT_MARKER}")
    return as_distinct(df) if merged else df


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                streaming: bool = True) -> DataFrame:
    """Envelope projection of a Kafka topic (needs the Kafka connector jar).

    Gives ``src_partition, src_offset, record_ts, key, tombstone, value``
    with the value as text; decode it with ``from_json`` and the payload
    schema of ``retailflow.schemas``.
    """
    from pyspark.sql import functions as F
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).load())
    return raw.select(
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("tombstone"),
        F.col("value").cast("string").alias("value"),
    )
