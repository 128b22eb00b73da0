"""Landing quality: records landed more than once, and de-duplicated copies.

Topics land at least once, so a record ``(src_partition, src_offset)`` may
appear in several rows.  The merge keeps one copy per record in a table of
its own: each run adds only records not yet present and never rewrites a
row, so re-running it (or running it after more rows land) is safe.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from retailflow.operators.records import RECORD_ID, keyed
from retailflow.schemas import TOPIC_TABLES, topic_schema
from retailflow.session import work_dir
from retailflow.sources.published import DELETED, Outputs, latest
from retailflow.sources.topics import as_distinct, mark_distinct, path_exists, read_topic


def landed_copies(table: DataFrame, table_name: str) -> DataFrame:
    """Record ids present in more than one row, with the number of rows."""
    return (table.groupBy(*RECORD_ID).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), *RECORD_ID, "copies"))


OFFSETS_PER_FILE = 5_000_000


def merge_distinct(spark: SparkSession, landed: DataFrame, copy_path: str) -> None:
    """Append to the copy at ``copy_path`` the records it does not hold yet.

    The copy is partitioned by ``src_partition``; each run writes its new
    records as new files, one per partition and range of offsets, so existing
    rows are never changed.  Only held records in the range of offsets that
    landed are compared.  The copy is then marked as one row per record, so
    jobs reading it (``root`` set to the copy folder) skip their
    de-duplication shuffle.
    """
    # Copies are equal in every column, so a whole-row hash distinct is exact.
    fresh = landed.distinct()
    if path_exists(spark, copy_path):
        # One row per topic partition.
        landed_range = landed.groupBy("src_partition").agg(
            F.min("src_offset").alias("low"), F.max("src_offset").alias("high"))
        held = read_copy(spark, landed, copy_path).select(*RECORD_ID).join(
            landed_range, "src_partition").where(F.col("src_offset").between(F.col("low"), F.col("high")))
        fresh = fresh.join(held.select(*RECORD_ID), list(RECORD_ID), "left_anti")
    files = F.floor(F.col("src_offset") / OFFSETS_PER_FILE)
    fresh.repartition("src_partition", files).write.mode("append").partitionBy(
        "src_partition").parquet(copy_path)
    mark_distinct(spark, copy_path)


def read_copy(spark: SparkSession, landed: DataFrame, copy_path: str) -> DataFrame:
    """The copy with the topic's own schema, also while it holds no file."""
    return spark.read.schema(landed.schema).parquet(copy_path)


# Topics that jobs read as tables: only the last record per key counts.
TABLE_TOPICS = ("premium_user_log", "color_vote_log", "layout_vote_log")


def _compacted(spark: SparkSession, copy_path: str) -> Outputs:
    return Outputs(spark, copy_path, {"rows": latest("key")})


def _flagged(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(DELETED, BooleanType())])


def compact(spark: SparkSession, landed: DataFrame, copy_path: str) -> None:
    """Bring the compacted copy up to date: per key, the record with the greatest offset.

    Tombstones stay, so later readers learn of the deletion.  Only records newer than the
    copy's are added, all at once; without any, nothing is written.
    """
    copy = _compacted(spark, copy_path)
    newest = landed.where(keyed(landed)).groupBy("key").agg(
        F.max_by(F.struct(*[c for c in landed.columns if c != "key"]), "src_offset").alias("_v")).select("key", "_v.*")
    held = copy.read("rows", _flagged(landed.schema)).select("key", F.col("src_offset").alias("_held"))
    newer = newest.join(held, "key", "left").where("_held is null or _held < src_offset").drop("_held").persist()
    if not newer.isEmpty():
        copy.publish(copy.next_batch(), {"rows": newer.withColumn(DELETED, F.lit(False))})
    newer.unpersist()


def read_compacted(spark: SparkSession, table: str, copy_root: str) -> DataFrame:
    """The compacted copy of a topic, for jobs that take the topic itself."""
    schema = topic_schema(table)
    rows = _compacted(spark, f"{copy_root}/{table}").read("rows", _flagged(schema))
    return as_distinct(rows.select(*schema.fieldNames()))


def _copy_root(spark: SparkSession, root: str, kind: str) -> str:
    """A folder of the work folder named after ``root``, so that later runs find it."""
    source_id = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/{kind}/{source_id}"


def topic_compaction(spark: SparkSession, root: str, copy_root: str | None = None) -> DataFrame:
    """Keep compacted copies of the topics that are read as tables; lists their records.

    Readers see a whole copy, old or new, at any time (``read_compacted``).
    """
    copy_root = copy_root or _copy_root(spark, root, "topic_compacted")
    listed = []
    for table in TABLE_TOPICS:
        compact(spark, read_topic(spark, root, table), f"{copy_root}/{table}")
        listed.append(read_compacted(spark, table, copy_root).select(
            F.lit(table).alias("table_name"), "key", *RECORD_ID, "record_ts", "tombstone"))
    return listed[0].unionByName(listed[1]).unionByName(listed[2])


def topic_replay_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records landed more than once, in every topic table."""
    parts = [landed_copies(read_topic(spark, root, t), t) for t in TOPIC_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def topic_dedup_merge(spark: SparkSession, root: str, copy_root: str | None = None) -> DataFrame:
    """Merge every topic table into its de-duplicated copy; report rows and records.

    Copies go to ``copy_root`` (by default a folder of the work folder named
    after ``root``), one folder per topic; jobs can then read ``copy_root``
    as their root.
    """
    copy_root = copy_root or _copy_root(spark, root, "topic_copies")
    # The merges are independent jobs; a few run at once so that small
    # topics do not leave the cluster idle while one table is written.
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(4, len(TOPIC_TABLES))) as pool:
        list(pool.map(lambda t: merge_distinct(spark, read_topic(spark, root, t),
                                               f"{copy_root}/{t}"), TOPIC_TABLES))
    # Topics that nothing has landed in are reported too.
    reports = [spark.createDataFrame([(t, 0, 0) for t in TOPIC_TABLES],
                                     "table_name string, _r int, _k int")]
    for t in TOPIC_TABLES:
        landed = read_topic(spark, root, t)
        copy = read_copy(spark, landed, f"{copy_root}/{t}")
        reports.append(landed.select(F.lit(t).alias("table_name"), F.lit(1).alias("_r"),
                                     F.lit(0).alias("_k")))
        reports.append(copy.select(F.lit(t).alias("table_name"), F.lit(0).alias("_r"),
                                   F.lit(1).alias("_k")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out.groupBy("table_name").agg(F.sum("_r").cast("bigint").alias("rows_read"),
                                         F.sum("_k").cast("bigint").alias("records_kept"))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

TOPIC_REPLAY_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, src_partition, src_offset, count(*) AS copies "
    f"FROM {t} GROUP BY src_partition, src_offset HAVING count(*) > 1" for t in TOPIC_TABLES)

TOPIC_DEDUP_MERGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    f"count(DISTINCT (src_partition, src_offset)) AS records_kept FROM {t}" for t in TOPIC_TABLES)

TOPIC_COMPACTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, key, src_partition, src_offset, record_ts, tombstone FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY key ORDER BY src_offset DESC) AS place "
    f"FROM {t} WHERE key IS NOT NULL) WHERE place = 1" for t in TABLE_TOPICS)
