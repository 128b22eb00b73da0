"""Neighbours in time, periods and pairs against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retailflow.operators.neighbours import value_periods
from retailflow.operators.pairs import pair_counts
from retailflow.plans import premium

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("bucket_seconds", [1, 7, 10_000])
def test_periods_equal_brute_force(spark, bucket_seconds):
    rng = random.Random(bucket_seconds)
    rows, expected = [], set()
    for key in "abcd":
        open_from, now = None, None
        for second in sorted(rng.sample(range(300), 60)):
            value = rng.choice(["x", "y", None])
            rows.append((key, START + dt.timedelta(seconds=second), value))
            if value != now:
                if now is not None:
                    expected.add((key, now, open_from, second))
                open_from, now = second, value
        if now is not None:
            expected.add((key, now, open_from, None))
    points = spark.createDataFrame(rows, "k string, t timestamp, v string").repartition(5)
    seconds = [(F.unix_timestamp(c) - int(START.timestamp())).alias(c) for c in ("valid_from", "valid_to")]
    got = value_periods(points, "k", "t", "v", bucket_seconds).select("k", "v", *seconds).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("block", [1, 3, 100])
def test_pairs_equal_brute_force(spark, block):
    rng = random.Random(block)
    baskets = {f"o{i}": rng.sample("abcdefghij", rng.randint(1, 5)) for i in range(30)} | {"big": list("abcdefghijkl")}
    expected = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(o, i) for o, items in baskets.items() for i in items], "o string, i string")
    assert {(r.item_a, r.item_b): r.group_count for r in pair_counts(rows, "o", "i", block).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_level_history_agrees_with_levels_at_purchase(spark, scale):
    from tests.conftest import data_dir
    offers = premium.premium_offer_left(spark, data_dir(scale)).drop("username").withColumnRenamed("level", "offered")
    history = premium.premium_level_history(spark, data_dir(scale))
    bought = spark.read.parquet(f"{data_dir(scale)}/premium_purchase_log.parquet").dropDuplicates(
        ["src_partition", "src_offset"]).where("username is not null")
    held = bought.join(history, "username", "left").where(
        (F.col("record_ts") >= F.col("valid_from")) & (F.col("record_ts") < F.coalesce(
            "valid_to", F.lit("9999-01-01").cast("timestamp")))).where("lower(level) in ('gold', 'diamond')").select(
        "src_partition", "src_offset", "level")
    joined = offers.join(held, ["src_partition", "src_offset"], "left")
    assert joined.count() == offers.count()
    assert joined.where("not (offered <=> level)").count() == 0
