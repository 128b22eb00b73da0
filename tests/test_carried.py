"""Values carried from one micro-batch to the next, against plain Python over the same batches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.plans import inventory, ratings
from retailflow.streaming import carried
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ORDER = ["record_ts", "src_partition", "src_offset"]


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """Four files per topic, with copies of a record in different files: by topic, their rows."""
    root = str(tmp_path_factory.mktemp("arrivals"))
    found = {}
    for table in ("inventory_log", "feedback_log"):
        rows = pd.read_parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
        os.makedirs(f"{root}/{table}")
        found[table] = []
        for i in range(4):
            part = rows[(rows.index * 7919 // 100) % 4 == i]
            part.to_parquet(f"{root}/{table}/part-{i}.parquet", coerce_timestamps="us")
            os.utime(f"{root}/{table}/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
            found[table].append(part)
    return root, found


def _new_records(parts, column):
    """By batch, its records in order, without copies of earlier ones."""
    seen = set()
    for part in parts:
        part = part[part[column].notna()].drop_duplicates(["src_partition", "src_offset"]).sort_values(ORDER)
        ids = list(zip(part["src_partition"], part["src_offset"]))
        yield part[[i not in seen for i in ids]]
        seen.update(ids)


def _run(job, spark, root, run_dir, restarted):
    """All files one by one, or the first two, then, as after a stop, the rest."""
    if restarted:
        times = {}
        for path in (os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files):
            if path.endswith(("part-2.parquet", "part-3.parquet")):
                times[path] = os.stat(path).st_mtime
                os.rename(path, path + ".later")
        try:
            job(spark, root, run_dir=run_dir, max_files_per_trigger=1)
        finally:
            for path in times:
                os.rename(path + ".later", path)
    return job(spark, root, run_dir=run_dir, max_files_per_trigger=1)


@pytest.mark.parametrize("restarted", [False, True])
def test_late_records(spark, arrivals, scratch, restarted):
    root, parts = arrivals
    clock, late = None, set()
    for part in _new_records(parts["inventory_log"], "key"):
        for r in part.itertuples():
            at = (r.record_ts if pd.isna(r.transactionTime) else r.transactionTime.tz_localize("UTC"))
            end = at.floor("h") + dt.timedelta(hours=1)
            if clock is not None and end + dt.timedelta(hours=23) <= clock:
                late.add((r.src_partition, r.src_offset, end, clock))
            clock = at if clock is None else max(clock, at)
    got = _run(carried.inventory_late_records_stream, spark, root, scratch, restarted)
    rows = got.toPandas()
    for column in ("window_end", "stream_time"):
        rows[column] = rows[column].dt.tz_localize("UTC")
    assert len(rows) == len(late) > 0
    assert set(rows[["src_partition", "src_offset", "window_end", "stream_time"]].itertuples(
        index=False, name=None)) == late
    # Late movements and punctual totals account for every movement.
    landed = spark.read.parquet(f"{root}/inventory_log")
    missed = got.join(landed.dropDuplicates(["src_partition", "src_offset"]).drop("key"),
                      ["src_partition", "src_offset"]).select(
        "key", (F.col("window_end") - F.expr("INTERVAL 1 HOUR")).alias("window_start"), "window_end",
        inventory.signed_quantity().alias("net_quantity"))
    both = carried.punctual_totals(spark, scratch).unionByName(missed).groupBy(
        "key", "window_start", "window_end").agg(F.sum("net_quantity").alias("net_quantity"))
    assert_same_rows(both, inventory.hourly_net(landed).toPandas())


@pytest.mark.parametrize("restarted", [False, True])
def test_running_ratings(spark, arrivals, scratch, restarted):
    root, parts = arrivals
    counts, expected = defaultdict(Counter), {}
    for part in _new_records(parts["feedback_log"], "location"):
        for r in part.itertuples():
            counts[r.location][r.rating] += 1
            expected[r.src_partition, r.src_offset] = dict(counts[r.location])
    got = _run(carried.rating_running_histogram_stream, spark, root, scratch + "/h", restarted).collect()
    assert {(r.src_partition, r.src_offset): r.ratingCountMap for r in got} == expected and len(got) == len(expected)
    got = _run(carried.rating_running_average_stream, spark, root, scratch + "/a", restarted).collect()
    assert len(got) == len(expected)
    for r in got:
        seen = expected[r.src_partition, r.src_offset]
        assert r.averageRating == pytest.approx(sum(k * n for k, n in seen.items()) / sum(seen.values()))


def test_earlier_counts_equal_one_run(spark, small_root):
    feedback = spark.read.parquet(f"{small_root}/feedback_log.parquet").dropDuplicates(["src_partition", "src_offset"])
    noon = F.lit("2026-03-14 12:00:00").cast("timestamp")
    earlier = ratings.rating_counts(feedback.where(F.col("record_ts") < noon))
    for job in ratings.running_average, ratings.running_rating_histogram:
        later = job(feedback.where(F.col("record_ts") >= noon), earlier=earlier)
        assert_same_rows(later, job(feedback).join(later.select("src_partition", "src_offset"), [
            "src_partition", "src_offset"]).toPandas())
