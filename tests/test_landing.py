"""Merging topics into de-duplicated copies, and streams over those."""

import os

from retailflow.plans import inventory, landing, promotions
from retailflow.schemas import TOPIC_TABLES
from retailflow.sources.sinks import print_labelled
from retailflow.streaming import jobs

from tests.topics import ts, write_topic


def _files(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _report(spark, root, copies):
    return {r.table_name: (r.rows_read, r.records_kept)
            for r in landing.topic_dedup_merge(spark, root, copy_root=copies).collect()}


def test_merge_survives_empty_topics_and_merges_again(spark, scratch):
    root, copies = f"{scratch}/landed", f"{scratch}/copies"
    for table in TOPIC_TABLES:
        write_topic(spark, root, table, [])
    os.makedirs(f"{copies}/inventory_log")  # an earlier run ended before it wrote anything
    assert set(_report(spark, root, copies).values()) == {(0, 0)}

    move = {"key": "i", "item": "i", "type": "ADD", "quantity": 5, "record_ts": ts(10)}
    write_topic(spark, root, "inventory_log", [dict(move, src_offset=1), dict(move, src_offset=1)])
    assert _report(spark, root, copies)["inventory_log"][1] == 1
    before = _files(copies)
    write_topic(spark, root, "inventory_log",
                [dict(move, src_offset=o) for o in (1, 2, 3)])
    assert _report(spark, root, copies)["inventory_log"] == (3, 3)
    assert before.items() <= _files(copies).items()

    net = jobs.inventory_net_stream(spark, copies, run_dir=f"{scratch}/run")
    assert sorted(net.collect()) == sorted(inventory.inventory_net(spark, root).collect())


def test_malformed_promotions_are_told_apart(spark, scratch):
    # Texts made up for the test, each broken in one way.
    broken = ['{"promotionCode":"a"} trailing', '{"promotionCode":"a"}{"promotionCode":"b"}',
              '{"promotionCode":"a"}]', "{'promotionCode':'a'}", '{"promotionCode":"a\nb"}',
              '{"promotionCode":{"a":1,"a":2}}', '{"promotionCode":["a"]}', '"{}"']
    right = ['{"promotionCode":"a"}', ' {"promotionCode" : "a", "promotionCode":"b"}\n', "{}"]
    write_topic(spark, scratch, "promotion_log", [{"value": v} for v in broken + right])
    quarantined = promotions.promotion_quarantine(spark, scratch).collect()
    assert sorted(r.value for r in quarantined) == sorted(broken)
    strict = promotions.promotion_strict_check(spark, scratch).collect()
    assert sorted(r.value for r in strict if r.reason == "malformed") == sorted(broken)


def test_every_row_is_printed(spark, capsys):
    print_labelled(spark.range(50), "ids")
    assert len(capsys.readouterr().out.splitlines()) == 50


def test_fanout_stream_before_anything_has_landed(spark, scratch):
    write_topic(spark, scratch, "order_log", [])
    counts = jobs.order_fanout_stream(spark, scratch, run_dir=f"{scratch}/run").collect()
    assert len(counts) == 5
