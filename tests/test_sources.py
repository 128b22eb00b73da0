"""Topic codecs and sinks: exact round trips, strict decoding and side outputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailflow.plans import orders
from retailflow.sources.codec import decode_payload, encode_payload
from retailflow.sources.sinks import append_batches, read_appended, read_upserts, tapped, upsert_batches
from retailflow.sources.topics import read_topic
from tests.compare import assert_same_rows


@pytest.mark.parametrize("table", ["order_log", "inventory_log", "feedback_log", "color_vote_log"])
def test_encode_then_decode_is_exact(spark, small_root, table):
    landed = read_topic(spark, small_root, table).where(~F.col("tombstone"))
    payload = [c for c in landed.columns
               if c not in ("src_partition", "src_offset", "record_ts", "key", "tombstone")]
    text = encode_payload(landed, payload)
    back = decode_payload(text.withColumn("record_ts", F.lit(None).cast("timestamp"))
                          .withColumn("tombstone", F.lit(False)), table,
                          missing_numbers_as_zero=False)
    assert_same_rows(back.select("src_partition", "src_offset", "key", *payload),
                     landed.select("src_partition", "src_offset", "key", *payload).toPandas())


def test_strict_decoding_rejects_unknown_fields(spark):
    # A stock movement made up for this test, with a field the schema lacks.
    raw = spark.createDataFrame([(0, 1, "k", '{"item":"cup","quantity":3,"colour":"red"}')],
                                "src_partition int, src_offset bigint, key string, value string")
    assert decode_payload(raw, "inventory_log").collect()[0].quantity == 3
    with pytest.raises(Exception, match="unknown field"):
        decode_payload(raw, "inventory_log", strict=True).collect()


def test_missing_numbers_read_as_zero(spark):
    raw = spark.createDataFrame([(0, 1, '{"item":"x"}'), (0, 2, None)],
                                "src_partition int, src_offset bigint, value string")
    rows = {r.src_offset: r.quantity for r in decode_payload(raw, "inventory_log").collect()}
    assert rows == {1: 0, 2: None}


def test_sinks_are_idempotent_per_batch(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    sink = upsert_batches(f"{scratch}/u", ["k"])
    sink(df, 0)
    sink(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    sink(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    assert sorted(tuple(r) for r in read_upserts(spark, f"{scratch}/u", ["k"]).collect()) == [
        ("a", 5), ("b", 2)]
    app = append_batches(f"{scratch}/a")
    app(df, 0)
    app(df, 0)
    assert read_appended(spark, f"{scratch}/a").count() == 2


def test_tap_counts_rows(spark, small_root):
    masked = orders.masked_orders(read_topic(spark, small_root, "order_log"))
    out, seen = tapped(orders.fraud_line_totals(masked), "fraud")
    n = out.count()
    assert seen.get["rows"] == n


def test_routes_land_in_separate_outputs(spark, small_root, scratch):
    masked = orders.masked_orders(read_topic(spark, small_root, "order_log"))
    orders.write_routes(masked, scratch)
    plastic = spark.read.parquet(f"{scratch}/route=plastic").count()
    other = spark.read.parquet(f"{scratch}/route=notplastic").count()
    assert plastic + other == masked.count()


def test_topic_layouts(spark, small_root, scratch):
    landed = read_topic(spark, small_root, "flash_vote_log")
    landed.write.parquet(f"{scratch}/a/flash_vote_log.parquet")
    landed.write.parquet(f"{scratch}/b/flash_vote_log")
    for root in (f"{scratch}/a", f"{scratch}/b"):
        assert read_topic(spark, root, "flash_vote_log").exceptAll(landed).count() == 0


def test_malformed_json_fails_decoding(spark):
    # A truncated record made up for this test.
    raw = spark.createDataFrame([(0, 1, "k", '{"item":"cup","quantity":')],
                                "src_partition int, src_offset bigint, key string, value string")
    with pytest.raises(Exception):
        decode_payload(raw, "inventory_log").collect()
