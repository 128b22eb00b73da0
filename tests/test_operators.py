"""Bucketed operators against their plain single-window or brute-force forms.

Inputs are random rows with a hot group, ties in time and buckets of
uneven size.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.functions.time import bucket_index
from retailflow.operators.joins import interval_pairs
from retailflow.operators.running import running_histogram, running_sums
from retailflow.operators.tally import choice_tally

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _events(spark, n, seed, groups=("hot", "a", "b", None)):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(groups)
        t = T0 + dt.timedelta(minutes=rnd.choice([0, 0, 5, 59, 60, 61, 600, 3000]) + rnd.randint(0, 5))
        rows.append((g, t, i, rnd.randint(-3, 6)))
    return spark.createDataFrame(rows, "g string, ts timestamp, seq long, v long")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_sums_equal_one_window(spark, seed):
    df = _events(spark, 400, seed).where("g is not null")
    got = running_sums(df, ["g"], ["ts", "seq"], bucket_index("ts", 3600),
                       {"total": F.col("v"), "n": F.lit(1)})
    w = Window.partitionBy("g").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("seq", F.sum("v").over(w).alias("total"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(got.select("seq", "total", "n").collect()) == sorted(want.collect())


@pytest.mark.parametrize("seed", [6, 7])
def test_running_histogram_equals_counting(spark, seed):
    df = _events(spark, 300, seed).where("g is not null")
    got = running_histogram(df, ["g"], ["ts", "seq"], bucket_index("ts", 3600), "v", ["seq"])
    rows = sorted(df.collect(), key=lambda r: (r.g, r.ts, r.seq))
    want, counts = {}, {}
    for r in rows:
        c = counts.setdefault(r.g, {})
        c[r.v] = c.get(r.v, 0) + 1
        want[r.seq] = (sorted(c.items()), sum(c.values()), sum(k * n for k, n in c.items()))
    for r in got.collect():
        assert (list(zip(r.hist_keys, r.hist_counts)), r.run_count, r.run_sum) == want[r.seq]


@pytest.mark.parametrize("seed", [8, 9])
def test_interval_pairs_equal_brute_force(spark, seed):
    left = _events(spark, 120, seed).select(F.col("g").alias("lk"), F.col("ts").alias("lt"),
                                            F.col("seq").alias("ls"))
    right = _events(spark, 120, seed + 100).select(F.col("g").alias("rk"), F.col("ts").alias("rt"),
                                                   F.col("seq").alias("rs"))
    got = interval_pairs(left, right, "lk", "rk", "lt", "rt", 3600, 3600)
    lrows, rrows = left.collect(), right.collect()
    want = sorted((a.ls, b.rs) for a in lrows for b in rrows
                  if a.lk is not None and a.lk == b.rk
                  and a.lt - dt.timedelta(hours=1) <= b.rt <= a.lt + dt.timedelta(hours=1))
    assert sorted((r.ls, r.rs) for r in got.collect()) == want


def test_choice_tally_keeps_abandoned_choices(spark):
    votes = spark.createDataFrame(
        [("u1", "A", 1), ("u1", "B", 2), ("u2", "A", 3), ("u2", None, 4), ("u3", "C", 5),
         ("u3", "C", 5)],
        "voter string, choice string, o long")
    got = sorted(choice_tally(votes, "voter", "choice", ["o"]).collect())
    assert [tuple(r) for r in got] == [("A", 0), ("B", 1), ("C", 1)]


@pytest.mark.parametrize("seed", [10, 11])
def test_interval_unmatched_equals_brute_force(spark, seed):
    from retailflow.operators.joins import interval_unmatched
    left = _events(spark, 120, seed).select(F.col("g").alias("lk"), F.col("ts").alias("lt"),
                                            F.col("seq").alias("ls"))
    right = _events(spark, 60, seed + 100).select(F.col("g").alias("rk"), F.col("ts").alias("rt"),
                                                  F.col("seq").alias("rs"))
    got = interval_unmatched(left, right, "lk", "rk", "lt", "rt", 1800, 3600)
    lrows, rrows = left.collect(), right.collect()
    want = sorted(a.ls for a in lrows
                  if not any(a.lk is not None and a.lk == b.rk
                             and a.lt - dt.timedelta(seconds=1800) <= b.rt
                             <= a.lt + dt.timedelta(seconds=3600) for b in rrows))
    assert sorted(r.ls for r in got.collect()) == want


@pytest.mark.parametrize("seed", [12, 13, 14])
def test_asof_lookup_equals_brute_force(spark, seed):
    from retailflow.operators.joins import asof_lookup
    rnd = random.Random(seed)
    minutes = [0, 30, 59, 60, 61, 119, 120, 600, 3000]
    changes = [(rnd.choice(["hot", "a", "b"]), T0 + dt.timedelta(minutes=rnd.choice(minutes)), i,
                rnd.choice(["gold", None, "silver"])) for i in range(40)]
    events = [(rnd.choice(["hot", "hot", "a", "c"]), T0 + dt.timedelta(minutes=rnd.choice(minutes)), i)
              for i in range(150)]
    table = spark.createDataFrame(changes, "k string, ts timestamp, off long, lvl string")
    ev = spark.createDataFrame(events, "ek string, ets timestamp, seq long")
    got = asof_lookup(ev, table, "ek", "k", "ets", "ts", ["ts", "off"], ["lvl"])
    want = {}
    for k, t, seq in events:
        seen = [c for c in changes if c[0] == k and c[1] <= t]
        want[seq] = max(seen, key=lambda c: (c[1], c[2]))[3] if seen else None
    assert {r.seq: r.lvl for r in got.collect()} == want


@pytest.mark.parametrize("seed", [15, 16])
def test_interval_pairs_keeping_unmatched_right(spark, seed):
    left = _events(spark, 100, seed).select(F.col("g").alias("lk"), F.col("ts").alias("lt"),
                                            F.col("seq").alias("ls"))
    right = _events(spark, 80, seed + 100).select(F.col("g").alias("rk"), F.col("ts").alias("rt"),
                                                  F.col("seq").alias("rs"))
    got = interval_pairs(left, right, "lk", "rk", "lt", "rt", 3600, 1800,
                         keep_unmatched_right=True)
    lrows, rrows = left.collect(), right.collect()

    def match(a, b):
        return (a.lk is not None and a.lk == b.rk
                and a.lt - dt.timedelta(seconds=3600) <= b.rt <= a.lt + dt.timedelta(seconds=1800))

    want = [(a.ls, b.rs) for a in lrows for b in rrows if match(a, b)]
    want += [(None, b.rs) for b in rrows if not any(match(a, b) for a in lrows)]
    def key(t):
        return (t[0] is None, t[0] or 0, t[1])
    assert sorted(((r.ls, r.rs) for r in got.collect()), key=key) == sorted(want, key=key)
