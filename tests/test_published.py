"""Published tables: what readers see while batches are written, repeated and merged."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from retailflow.sources import published
from retailflow.sources.published import DELETED, Outputs, latest, summed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _changes(spark, rows):
    return spark.createDataFrame(rows, f"k string, v long, {DELETED} boolean")


def test_a_batch_shows_all_its_tables_or_none(spark, scratch):
    outputs = Outputs(spark, scratch)
    good, bad = spark.range(3), spark.range(2)
    outputs.publish(0, {"good": good, "bad": bad})
    broken = spark.range(5).select(F.raise_error(F.lit("disk full")).cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        outputs.publish(1, {"good": good, "bad": broken})
    assert [outputs.read(t).count() for t in ("good", "bad")] == [3, 2]
    again = Outputs(spark, scratch)  # as after a restart
    again.publish(1, {"good": good, "bad": bad})
    again.publish(1, {"good": broken, "bad": broken})  # shown already: not even computed
    assert [again.read(t).count() for t in ("good", "bad")] == [6, 4]


def test_merges_keep_what_readers_see_and_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(published, "MERGE_AFTER", 3)
    outputs = Outputs(spark, scratch, {"current": latest("k"), "sums": summed(["k"], "v")})
    current, sums = {}, {}
    for batch in range(14):
        rows = [(f"k{batch % 4}", batch, batch % 5 == 4), ("all", 1, False), (None, batch, False)]
        for key, value, gone in rows:
            current.pop(key, None)
            if not gone:
                current[key] = value
            sums[key] = sums.get(key, 0) + value
        opened = outputs.read("current") if batch else None
        before = _rows(opened) if batch else None
        outputs.publish(batch, {"current": _changes(spark, rows), "sums": _changes(spark, rows).drop(DELETED)})
        if batch:  # a reader that opened the table before this batch
            assert _rows(opened) == before
        as_read = {k: v for k, v in map(tuple, outputs.read("current").collect())}
        assert as_read == current
        assert {k: v for k, v in map(tuple, outputs.read("sums").collect())} == sums
    assert len(outputs._folders("current")[0]) <= 4
    assert len(glob.glob(f"{scratch}/current/[0-9]*")) <= 12


def test_a_new_run_removes_nothing_of_an_earlier_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(published, "MERGE_AFTER", 2)
    for batch in range(8):
        Outputs(spark, scratch, {"t": latest("k")}).publish(batch, {"t": _changes(spark, [("a", batch, False)])})
    assert len(glob.glob(f"{scratch}/t/[0-9]*")) > 8
    assert _rows(Outputs(spark, scratch, {"t": latest("k")}).read("t")) == [("a", 7)]


def test_tables_without_batches(spark, scratch):
    schema = _changes(spark, []).schema
    assert Outputs(spark, scratch, {"t": latest("k")}).read("t", schema).columns == ["k", "v"]
    assert Outputs(spark, scratch).read("t", schema).count() == 0
