"""Whitening against a direct computation in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailflow.llm.whitening import Whitening, finite, quantised

SCHEMA = "id long, x array<long>, whitening string, pieces int"


def vectors(seed=1, count=60, width=5):
    return np.random.default_rng(seed).integers(-20, 20, (count, width)) * np.arange(1, width + 1) + 10**6


def direct(x, weights):
    n = weights.sum()
    mean = (weights[:, None] * x).sum(0) / n
    values, components = np.linalg.eigh((x - mean).T @ ((x - mean) * weights[:, None]) / n)
    return n, mean, values[::-1], components[:, ::-1]


@pytest.mark.parametrize("by_count", [False, True])
def test_equals_direct_computation(spark, by_count):
    x = vectors()
    rows = [(i, v.tolist(), "old", 3) for i, v in enumerate(x)]
    rows += [(1000 + i, x[0].tolist(), None, None) for i in range(300)] + [(7, None, "no vector", 1), rows[3]]
    model = Whitening(spark.createDataFrame(rows, SCHEMA).repartition(4), "x", 3, by_count)
    distinct, counts = np.unique(np.array([r[1] for r in rows if r[1]]), axis=0, return_counts=True)
    n, mean, values, components = direct(distinct, counts if by_count else np.ones_like(counts))
    assert model.size == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:3] / values.sum())
    got = model.whitened(F.xxhash64("id"))
    assert got.columns == ["id", "x", "pieces", "whitening"]
    got = got.collect()
    assert sorted(r.id for r in got) == sorted(r[0] for r in rows if r[1])
    for r in got:
        expected = (np.array(r.x) - mean) @ components[:, :3] / np.sqrt(values[:3])
        assert np.allclose(np.abs(r.whitening.whitened), np.abs(expected))
        assert r.whitening.deviation == ((n * np.array(r.x) - np.rint(mean * n).astype(int)) ** 2).sum()


def test_flat_short_and_missing_vectors(spark):
    def whiten(*found):
        return Whitening(spark.createDataFrame([(i, x, "", 0) for i, x in enumerate(found)], SCHEMA), "x")

    for model in whiten(), whiten(None), whiten([]), whiten([4, 5], [4, 5]):
        assert model.explained == [] and model.whitened(F.col("id")).count() == 0
    model = whiten([1, 5], [3], [3, 0, 0])
    assert model.size == 3 and model.whitened(F.col("id")).count() == 3


def test_steps_and_unusable_entries(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([None, 1.0],), ([float("inf")],), (None,), ([],)]
    df = spark.createDataFrame(rows, "v array<float>").where(finite(F.col("v"))).select(quantised(F.col("v")))
    assert [r[0] for r in df.collect()] == [[1000032, 999999], []]
