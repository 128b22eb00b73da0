"""Running (cumulative) aggregates that emit one row per input row.

A running total over ``partitionBy(group).orderBy(order)`` puts a whole
group in one task, which breaks when one group holds a large share of the
rows.  These operators split each group into buckets of the order (a time
span or an offset range) and compute in two levels:

1. the running value inside each ``(group, bucket)``, one task per bucket;
2. per group, the totals of all earlier buckets (a small table with one row
   per non-empty bucket), joined back on ``(group, bucket)``.

The bucket must not decrease along the order within a group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.records import distinct_within
from retailflow.session import ship_package

BUCKET = "_bucket"


def running_sums(df: DataFrame, group: Sequence[str], order: Sequence[str],
                 bucket: Column, sums: Mapping[str, Column],
                 drop_copies: bool = False) -> DataFrame:
    """Add one column per entry of ``sums``: its sum over the group's rows so far.

    Rows are ordered by ``order`` (which must identify a row within a group);
    each running value includes the row itself.  With ``drop_copies`` landed
    copies in ``df`` are removed inside the ``(group, bucket)`` shuffle.
    """
    rows = df.withColumn(BUCKET, bucket)
    if drop_copies:
        rows = distinct_within(rows, [*group, BUCKET])
    inside = (Window.partitionBy(*group, BUCKET).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for name, value in sums.items():
        rows = rows.withColumn(f"_in_{name}", F.sum(value).over(inside))

    totals = rows.groupBy(*group, BUCKET).agg(
        *[F.sum(value).alias(f"_tot_{name}") for name, value in sums.items()])
    earlier = (Window.partitionBy(*group).orderBy(BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*group, BUCKET, *[
        F.coalesce(F.sum(f"_tot_{name}").over(earlier), F.lit(0)).alias(f"_carry_{name}")
        for name in sums])

    joined = rows.join(carry, [*group, BUCKET], "left")
    for name in sums:
        joined = joined.withColumn(name, F.col(f"_in_{name}") + F.col(f"_carry_{name}"))
    return joined.drop(BUCKET, *[f"_in_{n}" for n in sums], *[f"_carry_{n}" for n in sums])


# --- running histogram -------------------------------------------------------

def _carry_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(group_fields + [
        T.StructField(BUCKET, T.LongType()),
        T.StructField("_carry_keys", T.ArrayType(T.LongType())),
        T.StructField("_carry_counts", T.ArrayType(T.LongType())),
    ])


def running_histogram(df: DataFrame, group: Sequence[str], order: Sequence[str],
                      bucket: Column, value: str, keep: Sequence[str],
                      drop_copies: bool = False) -> DataFrame:
    """Per row: histogram of ``value`` over the group's rows so far (inclusive).

    Adds ``hist_keys`` (sorted values seen), ``hist_counts`` (their counts),
    ``run_count`` and ``run_sum``.  ``keep`` lists the input columns to carry
    through.  Values must be integers with few distinct values (each Arrow
    batch builds a rows x values matrix).  With ``drop_copies`` landed copies
    are removed inside the ``(group, bucket)`` shuffle.

    Spark has no windowed map-of-counts aggregate, so the in-bucket step is
    one vectorised ``mapInPandas`` pass over rows hash-partitioned by
    ``(group, bucket)`` and sorted by the order: work is linear in the rows
    and no group is ever held whole in memory.  The carry step runs per
    group over the bucket histogram table, which has at most
    (buckets x distinct values) rows per group.
    """
    ship_package(df.sparkSession)
    keep = [c for c in keep if c not in group]
    columns = list(dict.fromkeys([*group, BUCKET, *order, value, *keep]))
    rows = df.withColumn(BUCKET, bucket).select(*columns)
    rows = distinct_within(rows, [*group, BUCKET]) if drop_copies else \
        rows.repartition(*group, BUCKET)
    group_fields = [rows.schema[g] for g in group]

    bucket_hist = rows.groupBy(*group, BUCKET, value).agg(F.count(F.lit(1)).alias("_n"))

    def carry_fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([BUCKET, value])
        out = []
        running: dict[int, int] = {}
        for b, part in pdf.groupby(BUCKET, sort=True):
            ks = np.array(sorted(running), dtype=np.int64)
            out.append((b, ks, np.array([running[k] for k in ks], dtype=np.int64)))
            for k, n in zip(part[value].to_numpy(), part["_n"].to_numpy()):
                running[int(k)] = running.get(int(k), 0) + int(n)
        res = pd.DataFrame(out, columns=[BUCKET, "_carry_keys", "_carry_counts"])
        for g in group:
            res[g] = pdf[g].iloc[0]
        return res[[*group, BUCKET, "_carry_keys", "_carry_counts"]]

    carry = bucket_hist.groupBy(*group).applyInPandas(carry_fn, _carry_schema(group_fields))

    joined = (rows.join(carry, [*group, BUCKET], "left")
              .sortWithinPartitions(*group, BUCKET, *order))
    out_fields = [joined.schema[c] for c in columns]
    out_schema = T.StructType(out_fields + [
        T.StructField("hist_keys", T.ArrayType(T.LongType())),
        T.StructField("hist_counts", T.ArrayType(T.LongType())),
        T.StructField("run_count", T.LongType()),
        T.StructField("run_sum", T.LongType()),
    ])
    segment_cols = [*group, BUCKET]

    def partition_fn(batches):
        previous = None  # (segment key, {value: count}) of the last row seen
        for pdf in batches:
            if pdf.empty:
                continue
            res, previous = _histogram_batch(pdf, segment_cols, value, columns, previous)
            yield res

    return joined.mapInPandas(partition_fn, out_schema).drop(BUCKET)


def _histogram_batch(pdf: pd.DataFrame, segment_cols: list[str], value: str,
                     columns: list[str], previous):
    """Running histograms for one Arrow batch of rows sorted by segment and order.

    A segment is one ``(group, bucket)``; it starts from its carry-in counts,
    or from the previous batch's last counts when it continues that segment.
    """
    m = len(pdf)
    seg = pdf[segment_cols].reset_index(drop=True)
    change = np.ones(m, dtype=bool)
    if m > 1:
        change[1:] = (seg.iloc[1:].to_numpy() != seg.iloc[:-1].to_numpy()).any(axis=1)
    first_key = tuple(seg.iloc[0])
    continues = previous is not None and previous[0] == first_key
    starts = np.flatnonzero(change)
    seg_of_row = np.cumsum(change) - 1

    start_maps = []
    for k, row in enumerate(starts):
        if k == 0 and continues:
            start_maps.append(previous[1])
            continue
        ck, cc = pdf["_carry_keys"].iloc[row], pdf["_carry_counts"].iloc[row]
        if ck is None or (not isinstance(ck, (list, np.ndarray))):
            start_maps.append({})
        else:
            start_maps.append(dict(zip((int(x) for x in ck), (int(x) for x in cc))))

    values = pdf[value].to_numpy().astype(np.int64)
    seen = set(values.tolist())
    for mp in start_maps:
        seen.update(mp)
    keys = np.array(sorted(seen), dtype=np.int64)
    start = np.zeros((len(starts), len(keys)), dtype=np.int64)
    for k, mp in enumerate(start_maps):
        if mp:
            cols = np.searchsorted(keys, np.fromiter(mp.keys(), dtype=np.int64))
            start[k, cols] = list(mp.values())

    onehot = np.zeros((m, len(keys)), dtype=np.int64)
    onehot[np.arange(m), np.searchsorted(keys, values)] = 1
    cs = np.cumsum(onehot, axis=0)
    before = np.zeros((len(starts), len(keys)), dtype=np.int64)
    nonzero = starts > 0
    before[nonzero] = cs[starts[nonzero] - 1]
    counts = cs - before[seg_of_row] + start[seg_of_row]

    present = counts > 0
    cuts = np.cumsum(present.sum(axis=1))[:-1]
    res = pdf[columns].copy()
    res["hist_keys"] = np.split(np.broadcast_to(keys, counts.shape)[present], cuts)
    res["hist_counts"] = np.split(counts[present], cuts)
    res["run_count"] = counts.sum(axis=1)
    res["run_sum"] = counts @ keys
    last = counts[-1]
    previous = (tuple(seg.iloc[-1]), {int(k): int(c) for k, c in zip(keys, last) if c > 0})
    return res, previous
