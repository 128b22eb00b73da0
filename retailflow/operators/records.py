"""Record identity: landed copies and null keys.

Topics land at least once, so a record can appear several times.  A record
is identified by ``(src_partition, src_offset)`` and its copies are equal in
every column.  Removing copies is one shuffle hashed on the whole record
(id plus the columns a job needs), which spreads evenly whatever the key
skew, with map-side de-duplication first.  Apply row filters before it:
copies are equal, so filtering first is exact and lets the filter reach the
Parquet scan.  Where a job shuffles on other columns anyway, copies can be
removed inside that shuffle instead (``distinct_within``).

A de-duplicated copy of a topic (see ``plans.landing``) is flagged as such
when read, and de-duplication is then skipped: jobs over the copies run
without this shuffle.

Jobs that only keep the latest row per key (``max_by``) need no
de-duplication at all: a copy ties with its original and yields the same
value, so they skip this shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_ID = ("src_partition", "src_offset")


def distinct_records(df: DataFrame, where: Column | None = None,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per record id, optionally after a row filter.

    With ``columns`` (the columns the caller needs; the record id is always
    kept) a batch input is de-duplicated with a hash aggregation on exactly
    those columns: copies are equal in every column, so this is exact, and
    only the needed columns are read and shuffled.  Without it, or on a
    stream, rows are de-duplicated on the record id alone (for streams the
    state is then keyed by the id only).
    """
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*dict.fromkeys([*RECORD_ID, *columns]))
    if is_distinct(df):
        return df
    if columns is not None and not df.isStreaming:
        return df.distinct()
    return df.dropDuplicates(list(RECORD_ID))


def distinct_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Hash-partition by ``partition_cols`` and drop copies inside each partition.

    Copies of a record are equal in every column, so they meet in the same
    partition: one shuffle serves both the de-duplication and whatever needs
    that partitioning next (a window or aggregation on those columns), and
    the de-duplication adds no exchange of its own.  ``df`` must hold only the
    record id and the columns the caller needs.
    """
    out = df.repartition(*partition_cols)
    return out if is_distinct(df) else out.distinct()


def is_distinct(df: DataFrame) -> bool:
    """True when ``df`` is flagged as one row per record id (a de-duplicated copy)."""
    from retailflow.sources.topics import DISTINCT_FLAG
    return any(f.metadata.get(DISTINCT_FLAG, False) for f in df.schema.fields)


def without_copies_ok(df: DataFrame, where: Column | None = None) -> DataFrame:
    """Row filter only, for operators whose result is the same with copies."""
    return df.where(where) if where is not None else df


def keyed(df: DataFrame, key: str = "key") -> Column:
    """Filter for records with a key; keyless records never join or aggregate."""
    return F.col(key).isNotNull()
