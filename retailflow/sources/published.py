"""Tables of a stream that change together, one micro-batch at a time.

A micro-batch writes each table into a new folder.  One empty file, named after
these folders, then shows all of them to readers at once.  A batch that failed
half-way leaves folders that nobody reads; one that is repeated after it was shown
changes nothing.  So readers never see part of a batch, nor a batch twice.

A table can have a fold: how its rows are brought down to one per key.  Readers see
the folded rows.  After every 16 batches they are written as a new base, which replaces
what came before, so the folders that a reader opens stay few.  Replaced folders are
removed at the next merge after that if this run wrote them; readers that opened them
have until then to finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "_batch"
DELETED = "_deleted"
MERGE_AFTER = 16

Fold = Callable[[DataFrame], DataFrame]


def latest(*keys: str) -> Fold:
    """The last batch's row of each key, unless it is marked as deleted."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, BATCH)]
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_last"))
        return last.where(~F.col(f"_last.{DELETED}")).select(*keys, "_last.*")
    return fold


def summed(keys: Sequence[str], *sums: str) -> Fold:
    """Sums per key over all batches."""
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    return fold


class Outputs:
    """The tables below ``path``; ``folds`` has those that are brought down to one row per key."""

    def __init__(self, spark: SparkSession, path: str, folds: Mapping[str, Fold] | None = None):
        self.spark, self.path, self.folds = spark, path, folds or {}
        self._written: set[str] = set()
        self._replaced: dict[str, list[str]] = {}

    def _file_system(self, path: str):
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _shown(self, folder: str) -> list[tuple[int, str]]:
        """Batch and folder name of every marker file in ``folder``, in batch order."""
        files, place = self._file_system(f"{self.path}/{folder}")
        if not files.exists(place):
            return []
        names = [status.getPath().getName() for status in files.listStatus(place)]
        return sorted((int(name.split("-")[0]), name) for name in names)

    def _show(self, folder: str, name: str) -> None:
        files, place = self._file_system(f"{self.path}/{folder}/{name}")
        files.create(place, False).close()

    def has(self, batch_id: int) -> bool:
        return any(batch == batch_id for batch, _ in self._shown("_published"))

    def next_batch(self) -> int:
        """The batch number for a writer that is no stream."""
        shown = self._shown("_published")
        return shown[-1][0] + 1 if shown else 0

    def add_new(self, table: str, rows: DataFrame, ids: Sequence[str]) -> DataFrame | None:
        """Add the rows whose ``ids`` the table lacks, as a batch of their own; returns them, if any.

        Whoever repeats rows, in the same run or another, adds nothing.  One writer at a time.
        """
        batch_id = self.next_batch()
        if batch_id:
            rows = rows.join(self.read(table).select(*ids), list(ids), "left_anti")
        rows = rows.dropDuplicates(list(ids)).persist()
        try:
            if rows.isEmpty():
                return None
            self.publish(batch_id, {table: rows})
        finally:
            rows.unpersist()
        return self.spark.read.parquet(f"{self.path}/{table}/{self._shown('_published')[-1][1]}").drop(BATCH)

    def publish(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Write the tables of a micro-batch and show them together, unless they are shown already."""
        if self.has(batch_id):
            return
        name = f"{batch_id}-{uuid.uuid4().hex}"
        with ThreadPoolExecutor(len(tables)) as pool:
            list(pool.map(lambda table: self._write(tables[table], table, name, batch_id), tables))
        self._show("_published", name)
        for table in self.folds:
            self._merge(table)

    def _write(self, rows: DataFrame, table: str, name: str, batch_id: int) -> None:
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.parquet(f"{self.path}/{table}/{name}")
        if table in self.folds:
            self._written.add(f"{self.path}/{table}/{name}")

    def _folders(self, table: str) -> tuple[list[str], int]:
        """Folders that hold the table now, the base first, and the last batch among them."""
        # Bases first: a merge in between only repeats what the batches hold.
        base = self._shown(f"{table}/_merged")[-1:]
        shown = base + [b for b in self._shown("_published") if not base or b[0] > base[0][0]]
        return [f"{self.path}/{table}/{name}" for _, name in shown], shown[-1][0] if shown else -1

    def _rows(self, table: str, folders: list[str], schema: StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            fields = [StructField(f.name, f.dataType) for f in schema.fields]
            reader = reader.schema(StructType([*fields, StructField(BATCH, LongType())]))
            if not folders:
                return self._folded(table, self.spark.createDataFrame([], StructType(
                    [*fields, StructField(BATCH, LongType())])))
        return self._folded(table, reader.parquet(*folders))

    def _folded(self, table: str, rows: DataFrame) -> DataFrame:
        return self.folds[table](rows) if table in self.folds else rows

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The rows of a table; with ``schema`` it reads as empty before the first batch."""
        return self._rows(table, self._folders(table)[0], schema).drop(BATCH, DELETED)

    def _merge(self, table: str) -> None:
        folders, last = self._folders(table)
        if len(folders) <= MERGE_AFTER:
            return
        name = f"{last}-{uuid.uuid4().hex}"
        self._write(self._rows(table, folders, None), table, name, last)
        self._show(f"{table}/_merged", name)
        for folder in self._replaced.get(table, []):
            files, place = self._file_system(folder)
            files.delete(place, True)
        self._replaced[table] = [folder for folder in folders if folder in self._written]
