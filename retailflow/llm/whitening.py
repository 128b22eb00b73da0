"""Whitening of embeddings, with every distinct vector counted once or by its copies.

Equal vectors are grouped first.  The covariance is fitted on the distinct ones, each
with weight one, or with the number of its copies.  Tasks centre their vectors before
they multiply them, so a large common offset costs no precision, and send one matrix
each; only the sum of these reaches the driver, which finds the components.  Each
distinct vector is whitened once and joined back to the rows that have it.

Vectors are arrays of whole numbers.  A shorter vector counts as ending in zeros.
Components without variance are left out, so a table with fewer than two different
vectors has none.  Repeated rows each get their result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, ship_package
from .columns import join_spread, read_table, spare_name

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000


def finite(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (
        F.abs(c) < F.lit(float("inf"))))


def quantised(vector: Column) -> Column:
    """Entries as whole numbers, in steps of 1/64."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)


def _matrix(arrays: pa.Array, width: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(values: str, width: int, weight: Column) -> list[Column]:
    return [F.sum(F.get(values, F.lit(i)) * weight).alias(f"s{i}") for i in range(width)]


def covariance(rows: DataFrame, values: str, sums: np.ndarray, total: int) -> np.ndarray:
    """Weighted covariance of the arrays in column ``values``, given their weighted sums."""
    width = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width, width))
        for batch in batches:
            # Whole numbers stay exact up to the division.
            centred = (_matrix(batch[values], width) * total - sums) / total
            found += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(np.arange(width), pa.int32()),
                                          "row": pa.array(list(found), pa.list_(pa.float64()))})

    parts = rows.select(values, "weight").mapInArrow(products, "i int, row array<double>")
    found = np.zeros((width, width))
    for i, *row in parts.groupBy("i").agg(*_sums("row", width, F.lit(1))).collect():
        found[i] = row
    return (found + found.T) / 2 / total


class Whitening:
    """Components fitted on the distinct vectors of ``rows``.

    ``size`` is the weight of the fit list, ``explained`` each component's share of the
    variance, ``identity_error`` how far the whitened covariance is from the identity.
    """

    def __init__(self, rows: DataFrame, vector: str, components: int = COMPONENTS, by_count: bool = False):
        spark = rows.sparkSession
        ship_package(spark)
        folder = run_folder(spark, "whitening")
        self.rows, self.vector = rows, vector
        rows.select(F.col(vector).alias("x")).where("x is not null").groupBy("x").agg(
            F.count("*").alias("uses")).write.parquet(f"{folder}/distinct")
        distinct = spark.read.parquet(f"{folder}/distinct")
        width = distinct.agg(F.max(F.size("x"))).first()[0] or 0
        listed = distinct.select(
            "uses", (F.col("uses") if by_count else F.lit(1).cast("long")).alias("weight"), _key("x").alias("key"),
            F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))).alias("x"))
        self.size, *sums = listed.agg(F.sum("weight"), *_sums("x", width, F.col("weight"))).first()
        self.size = size = self.size or 0
        sums = np.array([s or 0 for s in sums], np.int64)
        values, vectors = np.zeros(0), np.zeros((width, 0))
        if size and width:
            found = covariance(listed, "x", sums, size)
            values, vectors = np.linalg.eigh(found)
            order = np.argsort(-values)[:components]
            order = order[values[order] > width * np.finfo(float).eps * np.trace(found)]
            self.explained = (values[order] / np.trace(found)).tolist()
            values, vectors = values[order], vectors[:, order]
        else:
            self.explained = []

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                gaps = _matrix(batch["x"], width) * size - sums
                squares = (gaps.astype(float) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([
                    batch["key"], batch["uses"], batch["weight"],
                    pa.array((gaps ** 2).sum(1), mask=squares >= 2.0**63),
                    pa.array(list(gaps / size @ vectors / np.sqrt(values)), pa.list_(pa.float64()))],
                    ["key", "uses", "weight", "deviation", "whitened"])

        if self.explained:
            listed.mapInArrow(whiten, "key struct<a:long,b:long>, uses long, weight long, deviation long,"
                                      "whitened array<double>").write.parquet(f"{folder}/whitened")
            self.vectors = spark.read.parquet(f"{folder}/whitened")
            kept = len(self.explained)
            totals = np.array(self.vectors.agg(*_sums("whitened", kept, F.col("weight"))).first())
            self.identity_error = float(np.abs(
                covariance(self.vectors, "whitened", totals, size) - np.eye(kept)).max())
        else:
            self.vectors, self.identity_error = None, 0.0

    def whitened(self, spread: Column, name: str = "whitening") -> DataFrame:
        """The rows with a vector and a struct ``name`` of ``deviation`` and ``whitened``.

        ``spread`` should differ from row to row: it deals out the rows of a frequent
        vector.  A column called ``name`` is replaced.  Without components, no rows.
        """
        if self.vectors is None:
            return self.rows.withColumn(name, F.lit(None).cast(
                "struct<deviation:bigint,whitened:array<double>>")).where(F.lit(False))
        key = spare_name(self.rows, "vector_key")
        known = self.vectors.select(F.col("key").alias(key), "uses", F.struct("deviation", "whitened").alias(name))
        rows = self.rows.drop(name).where(F.col(self.vector).isNotNull()).withColumn(key, _key(self.vector))
        return join_spread(rows, known, key, "uses", spread).drop(key)


def _key(vector: str) -> Column:
    """128 bits that stand for a vector."""
    return F.struct(F.xxhash64(vector).alias("a"), F.xxhash64(F.lit(1), vector).alias("b"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Up to 16 whitened components of every complete embedding, one row each."""
    table = read_table(spark, root, "embeddings")
    rows = table.where(finite(F.col("embedding"))).select("vec_id", quantised(F.col("embedding")).alias("x"))
    model = Whitening(rows, "x")
    shares = F.array(*[F.lit(share) for share in model.explained]).cast("array<double>")
    return model.whitened(F.xxhash64("vec_id")).select(
        "vec_id", "whitening.deviation", F.posexplode("whitening.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.size).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))
