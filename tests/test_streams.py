"""Streaming jobs: final state equals the batch job, across micro-batch splits and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retailflow.plans import (design, feedback, flashsale, inventory, orders, payments, premium,
                              promotions, ratings)
from retailflow.schemas import TOPIC_TABLES
from retailflow.streaming import carried, jobs
from tests.compare import assert_same_rows


def _batch_rows(df):
    return df.toPandas()


# (stream job, batch job, columns to compare) for jobs whose final state is exact.
EXACT = {
    "promotion_upper_text_stream": (jobs.promotion_upper_text_stream,
                                    promotions.promotion_upper_text),
    "promotion_upper_code_stream": (jobs.promotion_upper_code_stream,
                                    promotions.promotion_upper_code),
    "order_fanout_stream": (jobs.order_fanout_stream, orders.order_fanout),
    "sentiment_by_location_stream": (jobs.sentiment_by_location_stream,
                                     feedback.sentiment_by_location),
    "flash_vote_tally_stream": (jobs.flash_vote_tally_stream, flashsale.flash_vote_tally),
    "flash_current_vote_stream": (jobs.flash_current_vote_stream, flashsale.flash_current_vote),
    "inventory_net_stream": (jobs.inventory_net_stream, inventory.inventory_net),
    "flash_vote_tally_timed_stream": (jobs.flash_vote_tally_timed_stream,
                                      flashsale.flash_vote_tally_timed),
    "inventory_gross_stream": (jobs.inventory_gross_stream, inventory.inventory_gross),
    "inventory_event_time_stream": (jobs.inventory_event_time_stream,
                                    inventory.inventory_event_time),
    "orders_masked_stream": (jobs.orders_masked_stream, orders.orders_masked),
    "fraud_log_stream": (jobs.fraud_log_stream, orders.fraud_alerts),
    "sentiment_words_stream": (jobs.sentiment_words_stream, feedback.sentiment_words),
    "sentiment_by_word_stream": (jobs.sentiment_by_word_stream, feedback.sentiment_by_word),
    "design_vote_inner_stream": (jobs.design_vote_inner_stream, design.design_vote_inner),
    "design_vote_left_stream": (jobs.design_vote_left_stream, design.design_vote_left),
    "design_vote_outer_stream": (jobs.design_vote_outer_stream, design.design_vote_outer),
    "color_vote_current_stream": (jobs.color_vote_current_stream, design.color_vote_current),
    "layout_vote_current_stream": (jobs.layout_vote_current_stream, design.layout_vote_current),
    "premium_members_current_stream": (jobs.premium_members_current_stream,
                                       premium.premium_members_current),
}

# Jobs equal to their batch job when all input arrives in one micro-batch.
ONE_BATCH = {
    "rating_running_average_stream": (carried.rating_running_average_stream,
                                      ratings.rating_running_average),
    "rating_running_histogram_stream": (carried.rating_running_histogram_stream,
                                        ratings.rating_running_histogram),
    "inventory_late_records_stream": (carried.inventory_late_records_stream,
                                      inventory.inventory_late_records),
    "inventory_tumbling_stream": (jobs.inventory_tumbling_stream, inventory.inventory_tumbling),
    "inventory_hopping_stream": (jobs.inventory_hopping_stream, inventory.inventory_hopping),
    "order_payment_inner_stream": (jobs.order_payment_inner_stream,
                                   payments.order_payment_inner),
    "premium_offer_left_stream": (jobs.premium_offer_left_stream, premium.premium_offer_left),
    "premium_offer_inner_stream": (jobs.premium_offer_inner_stream, premium.premium_offer_inner),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted({**EXACT, **ONE_BATCH}))
def test_stream_equals_batch_in_one_micro_batch(spark, scratch, name, scale):
    from tests.conftest import data_dir
    root = data_dir(scale)
    stream_job, batch_job = {**EXACT, **ONE_BATCH}[name]
    got = stream_job(spark, root, run_dir=scratch)
    assert_same_rows(got, _batch_rows(batch_job(spark, root)))


@pytest.fixture(scope="module")
def split_root(spark, tmp_path_factory):
    """The sf0.01 topics re-landed as four files each, in shuffled arrival order.

    Rows are spread by a hash of the record id, so copies of one record land
    in different files and therefore in different micro-batches.
    """
    from tests.conftest import data_dir
    root = str(tmp_path_factory.mktemp("split"))
    for t in TOPIC_TABLES:
        df = spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet"))
        part = F.pmod(F.xxhash64("src_partition", "src_offset", F.monotonically_increasing_id()),
                      F.lit(4))
        tagged = df.withColumn("_part", part).cache()
        for i in range(4):
            (tagged.where(F.col("_part") == i).drop("_part").coalesce(1)
             .write.mode("append").parquet(f"{root}/{t}"))
        tagged.unpersist()
    return root


@pytest.mark.parametrize("name", sorted(EXACT))
def test_stream_equals_batch_over_many_micro_batches(spark, small_root, split_root, scratch, name):
    stream_job, batch_job = EXACT[name]
    got = stream_job(spark, split_root, run_dir=scratch, max_files_per_trigger=1)
    assert_same_rows(got, _batch_rows(batch_job(spark, small_root)))


def test_design_color_tally_stream_matches_nonzero_counts(spark, small_root, split_root, scratch):
    got = jobs.design_color_tally_stream(spark, split_root, run_dir=scratch, max_files_per_trigger=1)
    nonzero = got.where(F.col("voters") != 0)
    assert_same_rows(nonzero, _batch_rows(design.design_color_tally(spark, small_root)))


def test_restart_neither_loses_nor_repeats(spark, small_root, split_root, scratch):
    first = jobs.inventory_net_stream(spark, split_root, run_dir=scratch, max_files_per_trigger=1)
    first_rows = _batch_rows(first)
    again = jobs.inventory_net_stream(spark, split_root, run_dir=scratch, max_files_per_trigger=1)
    assert_same_rows(again, first_rows)
    assert_same_rows(again, _batch_rows(inventory.inventory_net(spark, small_root)))


def test_append_output_written_once_after_restart(spark, small_root, scratch):
    jobs.promotion_upper_text_stream(spark, small_root, run_dir=scratch)
    again = jobs.promotion_upper_text_stream(spark, small_root, run_dir=scratch)
    assert_same_rows(again, _batch_rows(promotions.promotion_upper_text(spark, small_root)))


def test_left_stream_pads_only_unpaid_orders(spark, small_root, scratch):
    got = jobs.order_payment_left_stream(spark, small_root, run_dir=scratch).toPandas()
    want = payments.order_payment_left(spark, small_root).toPandas()
    ids = ["order_partition", "order_offset", "payment_partition", "payment_offset"]

    def rows(df):
        return set(df[ids].fillna(-1).astype("int64").itertuples(index=False, name=None))

    assert len(got) == len(rows(got)) and rows(got) <= rows(want)
    paid = want["payment_offset"].notna()
    assert rows(want[paid]) <= rows(got)


def test_outer_stream_pads_only_never_matched(spark, small_root, scratch):
    got = jobs.order_payment_outer_stream(spark, small_root, run_dir=scratch)
    full = payments.order_payment_outer(spark, small_root)
    ids = ["order_partition", "order_offset", "payment_partition", "payment_offset"]
    extra = got.select(*ids).exceptAll(full.select(*ids))
    assert extra.count() == 0
    inner = payments.order_payment_inner(spark, small_root)
    assert inner.select(*ids).exceptAll(got.select(*ids)).count() == 0


def _land(spark, root, table, rows, first_offset, mtime=None):
    """Append one file of rows to a landed topic folder (file time ``mtime`` if given)."""
    import glob
    from retailflow.schemas import topic_schema
    before = set(glob.glob(f"{root}/{table}/*.parquet"))
    schema = topic_schema(table)
    full = []
    for i, r in enumerate(rows):
        rec = {"src_partition": 0, "src_offset": first_offset + i, "tombstone": False}
        rec.update(r)
        full.append(tuple(rec.get(f.name) for f in schema.fields))
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{root}/{table}")
    if mtime is not None:
        for path in set(glob.glob(f"{root}/{table}/*.parquet")) - before:
            os.utime(path, (mtime, mtime))


def test_tumbling_stream_lateness(spark, scratch, tmp_path):
    """Records beyond the grace period are dropped once the watermark has moved.

    Spark judges late rows against the watermark of the micro-batch before
    the current one, so the late rows arrive in the third file.
    """
    import datetime as dt
    utc = dt.timezone.utc
    root = str(tmp_path)
    move = {"key": "i", "item": "i", "type": "ADD", "quantity": 1}
    _land(spark, root, "inventory_log", [
        dict(move, record_ts=dt.datetime(2026, 3, 10, 12, 0, tzinfo=utc),
             transactionTime=dt.datetime(2026, 3, 10, 12, 0))], 0, mtime=1_000_000)
    _land(spark, root, "inventory_log", [
        dict(move, record_ts=dt.datetime(2026, 3, 10, 12, 1, tzinfo=utc),
             transactionTime=dt.datetime(2026, 3, 10, 12, 1))], 1, mtime=2_000_000)
    _land(spark, root, "inventory_log", [
        # Window ends 11:00 on the 9th, more than 23 hours before 12:00 on the 10th: dropped.
        dict(move, record_ts=dt.datetime(2026, 3, 10, 12, 5, tzinfo=utc),
             transactionTime=dt.datetime(2026, 3, 9, 10, 0)),
        # Window ends 14:00 on the 9th, inside the grace period: kept.
        dict(move, record_ts=dt.datetime(2026, 3, 10, 12, 6, tzinfo=utc),
             transactionTime=dt.datetime(2026, 3, 9, 13, 30))], 2, mtime=3_000_000)
    got = jobs.inventory_tumbling_stream(spark, root, run_dir=scratch, max_files_per_trigger=1)
    hours = sorted((r.window_start.day, r.window_start.hour, r.net_quantity) for r in got.collect())
    assert hours == [(9, 13, 1), (10, 12, 2)]


def _land_part(split_root, target, table, files):
    """Copy some of a split topic's files into a landing folder, oldest first."""
    import glob
    import shutil
    os.makedirs(f"{target}/{table}", exist_ok=True)
    parts = sorted(glob.glob(f"{split_root}/{table}/*.parquet"))
    for i in files:
        dest = f"{target}/{table}/{os.path.basename(parts[i])}"
        shutil.copyfile(parts[i], dest)
        os.utime(dest, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("name", ["flash_vote_tally_stream", "design_vote_outer_stream",
                                  "inventory_net_stream"])
def test_resume_with_state_after_more_files_land(spark, small_root, split_root, scratch,
                                                 tmp_path, name):
    stream_job, batch_job = EXACT[name]
    tables = {"flash_vote_tally_stream": ["flash_vote_log"],
              "design_vote_outer_stream": ["color_vote_log", "layout_vote_log"],
              "inventory_net_stream": ["inventory_log"]}[name]
    landing = str(tmp_path / "landing")
    for t in tables:
        _land_part(split_root, landing, t, [0, 1])
    stream_job(spark, landing, run_dir=scratch, max_files_per_trigger=1)
    for t in tables:
        _land_part(split_root, landing, t, [2, 3])
    got = stream_job(spark, landing, run_dir=scratch, max_files_per_trigger=1)
    assert_same_rows(got, _batch_rows(batch_job(spark, small_root)))


def test_running_average_stream_resumes_per_location_state(spark, small_root, split_root,
                                                           scratch, tmp_path):
    landing = str(tmp_path / "landing")
    _land_part(split_root, landing, "feedback_log", [0, 1])
    carried.rating_running_average_stream(spark, landing, run_dir=scratch, max_files_per_trigger=1)
    _land_part(split_root, landing, "feedback_log", [2, 3])
    got = carried.rating_running_average_stream(spark, landing, run_dir=scratch,
                                             max_files_per_trigger=1)
    assert got.count() == ratings.rating_running_average(spark, small_root).count()
    # The state carries over: per location, the largest running count seen is all records.
    final = {r.location: r.averageRating
             for r in ratings.rating_final_by_location(spark, small_root).collect()}
    hist = carried.rating_running_histogram_stream(spark, landing, run_dir=scratch + "-h")
    last = (hist.withColumn("_n", F.aggregate(F.map_values("ratingCountMap"), F.lit(0).cast("bigint"),
                                              lambda acc, x: acc + x))
            .groupBy("location").agg(F.max_by("ratingCountMap", "_n").alias("m")).collect())
    for r in last:
        total = sum(r.m.values())
        assert sum(k * v for k, v in r.m.items()) / total == pytest.approx(final[r.location])


@pytest.mark.parametrize("name,table,columns", [
    ("inventory_net_stream", "inventory_log", ["key", "net_quantity"]),
    ("premium_offer_left_stream", None,
     ["src_partition", "src_offset", "username", "level", "purchaseNumber"]),
])
def test_stream_over_empty_topic_folders(spark, scratch, tmp_path, name, table, columns):
    root = tmp_path / "landing"
    for t in ([table] if table else ["premium_purchase_log", "premium_user_log"]):
        (root / t).mkdir(parents=True)
    got = getattr(jobs, name)(spark, str(root), run_dir=scratch)
    assert got.columns == columns and got.count() == 0


def test_stateful_stream_on_rocksdb_state(spark, small_root, split_root, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        got = jobs.flash_vote_tally_stream(spark, split_root, run_dir=scratch, max_files_per_trigger=1)
        assert_same_rows(got, _batch_rows(flashsale.flash_vote_tally(spark, small_root)))
    finally:
        spark.conf.set(key, before)


def test_premium_stream_in_time_order_equals_batch(spark, small_root, scratch, tmp_path):
    """Both topics land in four record-time slices, one file per slice and micro-batch."""
    import datetime as dt
    root = str(tmp_path / "landing")
    cuts = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (9, 16, 23)]
    for t in ("premium_purchase_log", "premium_user_log"):
        df = spark.read.parquet(os.path.join(small_root, f"{t}.parquet"))
        bounds = [None, *cuts, None]
        for i in range(4):
            part = df
            if bounds[i] is not None:
                part = part.where(F.col("record_ts") >= F.lit(bounds[i]))
            if bounds[i + 1] is not None:
                part = part.where(F.col("record_ts") < F.lit(bounds[i + 1]))
            _land(spark, root, t, [r.asDict() for r in part.collect()], 0, mtime=1_000_000 + i)
    got = jobs.premium_offer_left_stream(spark, root, run_dir=scratch, max_files_per_trigger=1)
    assert_same_rows(got, _batch_rows(premium.premium_offer_left(spark, small_root)))


def test_outer_stream_complete_after_the_watermark_passes(spark, small_root, scratch, tmp_path):
    """Unmatched rows appear once a far later record moves the watermark past them."""
    import datetime as dt
    import glob
    import shutil
    root = tmp_path / "landing"
    for i, t in enumerate(("online_order_log", "online_payment_log")):
        (root / t).mkdir(parents=True)
        target = root / t / "part-0.parquet"
        shutil.copyfile(os.path.join(small_root, f"{t}.parquet"), target)
        os.utime(target, (1_000_000, 1_000_000))
    # An order and a payment made up for this test, three days after all others.
    later = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    _land(spark, str(root), "online_order_log", [
        {"src_partition": 99, "src_offset": 0, "key": "LATER", "record_ts": later,
         "onlineOrderNumber": "LATER", "totalAmount": 1}], 0, mtime=2_000_000)
    _land(spark, str(root), "online_payment_log", [
        {"src_partition": 99, "src_offset": 0, "key": "LATER", "record_ts": later,
         "onlineOrderNumber": "LATER"}], 0, mtime=2_000_000)
    got = jobs.order_payment_outer_stream(spark, str(root), run_dir=scratch, max_files_per_trigger=1)
    got = got.where(F.col("key") != "LATER")
    assert_same_rows(got, _batch_rows(payments.order_payment_outer(spark, small_root)))
    assert len(glob.glob(f"{scratch}/output/_published/*")) >= 2


def test_windowed_stream_discards_closed_windows(spark, scratch, tmp_path):
    import datetime as dt
    from retailflow.sources.sinks import upsert_batches
    from retailflow.sources.topics import stream_topic
    from retailflow.streaming.runner import run_available
    utc = dt.timezone.utc
    root = str(tmp_path)
    move = {"key": "i", "item": "i", "type": "ADD", "quantity": 1, "transactionTime": None}
    _land(spark, root, "inventory_log", [
        dict(move, record_ts=dt.datetime(2026, 3, 2, h, tzinfo=utc)) for h in range(10)],
        0, mtime=1_000_000)
    _land(spark, root, "inventory_log", [
        dict(move, record_ts=dt.datetime(2026, 3, 6, 12, tzinfo=utc))], 10, mtime=2_000_000)
    totals = jobs._windowed_inventory(stream_topic(spark, root, "inventory_log", 1), None)
    query = run_available(totals, upsert_batches(f"{scratch}/out", jobs.WINDOW_KEYS), f"{scratch}/ck", "update")
    state_rows = {op["operatorName"]: op["numRowsTotal"]
                  for op in query.recentProgress[-1]["stateOperators"]}
    # Only the window and the record of the 6th remain; the ten windows of the 2nd are gone.
    assert all(n <= 1 for n in state_rows.values()), state_rows


def test_payment_join_state_is_released(spark, small_root, scratch, tmp_path):
    import datetime as dt
    import shutil
    from retailflow.sources.sinks import append_batches
    from retailflow.streaming.runner import run_available
    root = tmp_path / "landing"
    for t in ("online_order_log", "online_payment_log"):
        (root / t).mkdir(parents=True)
        shutil.copyfile(os.path.join(small_root, f"{t}.parquet"), root / t / "part-0.parquet")
        os.utime(root / t / "part-0.parquet", (1_000_000, 1_000_000))
    # An order and a payment made up for this test, three days after all others.
    later = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc)
    for t, extra in (("online_order_log", {"onlineOrderNumber": "LATER", "totalAmount": 1}),
                     ("online_payment_log", {"onlineOrderNumber": "LATER"})):
        _land(spark, str(root), t, [dict({"src_partition": 99, "src_offset": 0, "key": "LATER",
                                          "record_ts": later}, **extra)], 0, mtime=2_000_000)
    o, p, cond = jobs._payment_streams(spark, str(root), 1)
    query = run_available(o.join(p, cond, "inner"), append_batches(f"{scratch}/out"),
                          f"{scratch}/ck")
    join_state = [op["numRowsTotal"] for op in query.recentProgress[-1]["stateOperators"]
                  if op["operatorName"].startswith("symmetricHashJoin")]
    assert join_state and join_state[0] <= 2


def test_jobs_keep_running_on_a_processing_time_trigger(spark, small_root, scratch):
    from retailflow.streaming.runner import PROCESSING_TIME_CONF
    spark.conf.set(PROCESSING_TIME_CONF, "1 second")
    try:
        snapshot = jobs.inventory_net_stream(spark, small_root, run_dir=scratch)
        assert [q for q in spark.streams.active if q.isActive]
        assert_same_rows(snapshot, _batch_rows(inventory.inventory_net(spark, small_root)))
    finally:
        spark.conf.unset(PROCESSING_TIME_CONF)
        for q in spark.streams.active:
            q.stop()
