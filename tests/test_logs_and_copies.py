"""The fraud log and compacted topic copies: over repeated runs and after failures."""

from __future__ import annotations

import os

import pytest

from retailflow.plans import design, landing, orders, premium
from retailflow.sources.sinks import report_rows
from retailflow.streaming import jobs
from tests.compare import assert_same_rows
from tests.topics import write_topic


def test_fraud_log_takes_each_alert_once(spark, small_root, scratch):
    log = f"{scratch}/log"
    expected = orders.fraud_alerts(spark, small_root, log_dir=log).toPandas()
    assert_same_rows(orders.read_fraud_log(spark, log), expected)
    files = sorted(os.listdir(f"{log}/alerts"))
    orders.fraud_alerts(spark, small_root, log_dir=log)
    # A stream without a checkpoint reads everything again.
    got = jobs.fraud_log_stream(spark, small_root, run_dir=f"{scratch}/run", log_dir=log)
    assert_same_rows(got, expected)
    assert sorted(os.listdir(f"{log}/alerts")) == files
    assert orders.read_fraud_log(spark, f"{scratch}/none").count() == 0


def test_every_row_is_reported(spark, scratch):
    def note(row):
        open(f"{scratch}/{row.id}", "w").close()
        return "noted"

    report_rows(spark.range(20).repartition(3), "tests", note)
    assert len(os.listdir(scratch)) == 20


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_tables_from_compacted_topics(spark, scratch, scale):
    from tests.conftest import data_dir
    landing.topic_compaction(spark, data_dir(scale), copy_root=scratch)
    for table, job, whole in [("premium_user_log", premium.current_members, premium.premium_members_current),
                              ("color_vote_log", design.current_colors, design.color_vote_current),
                              ("layout_vote_log", design.current_layouts, design.layout_vote_current)]:
        assert_same_rows(job(landing.read_compacted(spark, table, scratch)), whole(spark, data_dir(scale)).toPandas())


def test_compaction_adds_only_newer_records(spark, scratch):
    root, copies = f"{scratch}/landed", f"{scratch}/copies"
    for table in landing.TABLE_TOPICS:
        write_topic(spark, root, table, [])

    def run(*users):
        if users:
            write_topic(spark, root, "premium_user_log", [
                {"key": k, "username": k, "src_offset": o, "level": v, "tombstone": v is None} for k, o, v in users])
        landing.topic_compaction(spark, root, copy_root=copies)
        return {r.key: (r.src_offset, r.level, r.tombstone) for r in landing.read_compacted(
            spark, "premium_user_log", copies).collect()}

    assert run() == {}
    assert run(("a", 1, "gold"), ("a", 3, "silver"), ("b", 2, "gold"), ("a", 3, "silver")) == {
        "a": (3, "silver", False), "b": (2, "gold", False)}
    before = sorted(os.listdir(f"{copies}/premium_user_log/rows"))
    assert run() == run(("a", 2, "late"))
    assert sorted(os.listdir(f"{copies}/premium_user_log/rows")) == before
    assert run(("b", 9, None)) == {"a": (3, "silver", False), "b": (9, None, True)}
