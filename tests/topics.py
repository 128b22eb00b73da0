"""Building small landed topic tables for tests.

Rows give payload values (and any envelope values that matter); the rest of
the envelope is filled in: partition 0, offsets 0, 1, 2, ... in list order,
record times one second apart from a base time, no tombstone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from retailflow.schemas import topic_schema

BASE = dt.datetime(2026, 3, 10, 10, 0, 0, tzinfo=dt.timezone.utc)


def ts(hh: int, mm: int = 0, ss: int = 0, ms: int = 0, day: int = 10) -> dt.datetime:
    """A UTC record time on 2026-03-<day>."""
    return dt.datetime(2026, 3, day, hh, mm, ss, ms * 1000, tzinfo=dt.timezone.utc)


def wall(hh: int, mm: int = 0, ss: int = 0, day: int = 10) -> dt.datetime:
    """A wall-clock payload time (no zone) on 2026-03-<day>."""
    return dt.datetime(2026, 3, day, hh, mm, ss)


def write_topic(spark: SparkSession, root: str, table: str, rows: list[dict]) -> None:
    schema = topic_schema(table)
    full = []
    for i, r in enumerate(rows):
        rec = {"src_partition": 0, "src_offset": i, "record_ts": BASE + dt.timedelta(seconds=i),
               "key": None, "tombstone": False}
        rec.update(r)
        full.append(tuple(rec.get(f.name) for f in schema.fields))
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{table}")
