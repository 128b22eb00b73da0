"""Near duplicates in groups whose members are mostly not linked to the group's centre."""

import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailflow.llm import near_duplicates


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    """A made-up copy with words changed, added and left out; some changes are shared by many copies."""
    copy = list(words)
    for _ in range(edits):
        at = rng.randrange(len(copy))
        new = rng.choice(["shared", f"own{rng.randrange(10**6)}"])
        copy[at:at + rng.choice([0, 1, 1, 1, 2])] = [new]
    return " ".join(copy)


def smallest_reachable(texts: list[str]) -> list[int]:
    def shingles(text: str) -> set:
        words = text.split()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted([root(i), root(j)])
                parent[high] = low
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("seed, most", [(1, 9), (2, 14)])
def test_groups_that_no_centre_joins(spark, seed, most):
    rng = random.Random(seed)
    texts = []
    for group in range(2):
        words = [f"w{group}x{i}" for i in range(120)]
        variants = [edited(words, 5, rng).split() for _ in range(4)]
        texts += [edited(rng.choice([words, *variants]), rng.randint(0, most), rng) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    groups = near_duplicates.NearDuplicates(docs).membership()
    names = groups.groupBy("group").agg(F.min("id").alias("name"))
    found = {r.id: r.name for r in groups.join(names, "group").collect()}
    expected = smallest_reachable(texts)
    assert len(set(expected)) > near_duplicates.CROWD
    assert found == dict(enumerate(expected))


def test_texts_with_a_passage_in_common_are_compared_by_size(spark):
    """Their other shingles, nearly all they have, are not listed one by one."""
    rng = random.Random(3)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [" ".join(f"w{rng.randrange(10**9)}" for _ in range(100 + 10 * i)) + f" {passage}" for i in range(60)]
    texts += [f"{texts[5]} end", f"{texts[50]} end"]
    # Two texts in each task, so that no task sees that the passage is frequent.
    docs = spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts)), 31), "doc_id long, text string")
    found = near_duplicates.NearDuplicates(docs)
    assert spark.read.parquet(f"{found.folder}/members").where(F.col("outside") > near_duplicates.CROWD).count() > 0
    assert spark.read.parquet(f"{found.folder}/beside").count() == 0
    groups = found.membership().groupBy("group").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    assert sorted(r.ids for r in groups.where("size(ids) > 1").collect()) == [[5, 60], [50, 61]]


def test_portions_find_the_same_and_sets_leave_the_disk(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PORTION", 1)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(120)]
    texts = [edited(words, rng.randint(0, 12), rng) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = near_duplicates.NearDuplicates(docs)
    groups = found.membership()
    names = groups.groupBy("group").agg(F.min("id").alias("name"))
    assert {r.id: r.name for r in groups.join(names, "group").collect()} == dict(enumerate(smallest_reachable(texts)))
    left = os.listdir(found.folder.removeprefix("file:"))
    assert "lists" in left and "sets" not in left


def test_long_sets_share_nothing_by_chance():
    rng = np.random.default_rng(1)
    first, second = (np.unique(rng.integers(0, 2**64, 300_000, np.uint64)) for _ in range(2))
    a, b = near_duplicates._unpacked(near_duplicates._packed(first), near_duplicates._packed(second))
    assert len(np.intersect1d(a, b)) == 0
    short = first[:near_duplicates.LONG]
    a, b = near_duplicates._unpacked(near_duplicates._packed(short), near_duplicates._packed(first))
    assert len(np.intersect1d(a, b)) == len(short)


def test_a_shingle_that_each_batch_has_once_counts_as_frequent():
    rng = random.Random(1)
    line = "one line that many texts share"  # two shingles
    batches = [pa.RecordBatch.from_pydict({"id": [0, 1], "row": [0, 1], "text": [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) + end for end in ("", f" {line}")]}) for _ in range(200)]
    told = [t for rows in near_duplicates._survey(iter(batches)) for t in rows["token"].to_pylist() if t is not None]
    often = {t for t in told if told.count(t) > 100}
    assert often == set(near_duplicates.shingles(line).view("int64").tolist())


def test_sketches_tell_long_texts_apart():
    """Whole sets needn't travel to find that two long texts differ; sets that are linked always pass."""
    rng = np.random.default_rng(2)
    for size in (300, 3000, 9000, 20_000, 70_000):
        first, second, more = (np.unique(rng.integers(0, 2**64, n, np.uint64)) for n in (size, size, size // 4))
        near = np.union1d(first, more)
        sketches = [near_duplicates._sketch(s) for s in (first, first, first)], [
            near_duplicates._sketch(s) for s in (first, second, near)]
        same, apart, least = near_duplicates._least_different.func(*map(pd.Series, sketches)).tolist()
        allowed = 2 * size * (100 - near_duplicates.PERCENT) / (100 + near_duplicates.PERCENT)
        assert same == 0 and apart > allowed and 0 < least <= len(more)
