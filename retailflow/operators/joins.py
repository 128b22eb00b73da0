"""Time-bounded joins on a key: interval joins and as-of lookups.

Interval joins are equi-joins on ``(key, time bucket)`` plus a range
condition, so a hot key is spread over its buckets instead of being compared
pairwise in one task, and no pair outside the time bound is ever formed.
As-of lookups work in two levels over the same kind of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.time import bucket_index
from retailflow.operators.records import distinct_within

_B = "_tbucket"


def _sides(l_b: DataFrame, r_b: DataFrame, left_key: str, right_key: str,
           drop_copies: bool) -> tuple[DataFrame, DataFrame]:
    if not drop_copies:
        return l_b, r_b
    return distinct_within(l_b, [left_key, _B]), distinct_within(r_b, [right_key, _B])


def interval_pairs(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   left_ts: str, right_ts: str, before_seconds: int, after_seconds: int,
                   bucket_seconds: int | None = None, drop_copies: bool = False,
                   keep_unmatched_right: bool = False,
                   keep_unmatched_left: bool = False) -> DataFrame:
    """Pairs with equal keys and ``left_ts - before <= right_ts <= left_ts + after``.

    Each left row is copied into the right-side buckets its range touches
    (two on average with the default bucket of the range's width), and each
    pair is found exactly once, in the bucket of its right row.  With
    ``drop_copies`` landed copies on either side are removed inside the
    join's own ``(key, bucket)`` shuffle (copies fall into the same buckets);
    the inputs must then hold only record ids and needed columns.

    With ``keep_unmatched_right`` right rows matching no left row are kept
    too, with null left columns: the same join runs as an outer join, which is
    exact for right rows because every left row that could match one has a
    copy in its bucket.  With ``keep_unmatched_left`` a left row is kept, with
    null right columns, when as many of its copies found nothing as it has;
    counting them groups the joined rows, so rows must differ (record ids do)
    and have no map columns.
    """
    width = bucket_seconds or max(before_seconds + after_seconds, 1)
    lo = F.col(left_ts) - F.make_dt_interval(secs=F.lit(before_seconds))
    hi = F.col(left_ts) + F.make_dt_interval(secs=F.lit(after_seconds))
    buckets = F.sequence(bucket_index(lo, width), bucket_index(hi, width))
    l_exp = left.withColumn(_B, F.explode(buckets))
    if keep_unmatched_left:
        l_exp = l_exp.withColumn("_left_copies", bucket_index(hi, width) - bucket_index(lo, width) + 1)
    r_b = right.withColumn(_B, bucket_index(right_ts, width))
    l_exp, r_b = _sides(l_exp, r_b, left_key, right_key, drop_copies)
    cond = ((l_exp[left_key] == r_b[right_key]) & (l_exp[_B] == r_b[_B])
            & (r_b[right_ts] >= l_exp[left_ts] - F.make_dt_interval(secs=F.lit(before_seconds)))
            & (r_b[right_ts] <= l_exp[left_ts] + F.make_dt_interval(secs=F.lit(after_seconds))))
    if not keep_unmatched_right and not keep_unmatched_left:
        return l_exp.join(r_b, cond, "inner").drop(l_exp[_B]).drop(r_b[_B])
    marked = r_b.withColumn("_right_row", F.lit(True))
    how = "right" if not keep_unmatched_left else "full" if keep_unmatched_right else "left"
    joined = l_exp.join(marked, cond, how).drop(l_exp[_B]).drop(marked[_B])
    if keep_unmatched_left:
        joined = joined.groupBy(*joined.columns).agg(F.count(F.lit(1)).alias("_alone")).where(
            F.col("_right_row").isNotNull() | (F.col("_alone") == F.col("_left_copies")))
    return joined.drop("_right_row", "_left_copies", "_alone")


def interval_unmatched(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_ts: str, right_ts: str, before_seconds: int, after_seconds: int,
                       bucket_seconds: int | None = None, drop_copies: bool = False) -> DataFrame:
    """Left rows with no right row of equal key within the bound.

    The bound is ``left_ts - before <= right_ts <= left_ts + after``.

    Each left row sits in exactly one bucket; each right row is copied into
    every left bucket it could match, so one anti-join per bucket is exact
    and no pair is ever built.  ``drop_copies`` as for ``interval_pairs``
    (copies on the right side only matter as duplicates, which an anti-join
    ignores, so only the left side is de-duplicated).
    """
    width = bucket_seconds or max(before_seconds + after_seconds, 1)
    lo = F.col(right_ts) - F.make_dt_interval(secs=F.lit(after_seconds))
    hi = F.col(right_ts) + F.make_dt_interval(secs=F.lit(before_seconds))
    r_exp = right.select(F.col(right_key).alias("_rk"), F.col(right_ts).alias("_rt"),
                         F.explode(F.sequence(bucket_index(lo, width),
                                              bucket_index(hi, width))).alias(_B))
    l_b = left.withColumn(_B, bucket_index(left_ts, width))
    if drop_copies:
        l_b = distinct_within(l_b, [left_key, _B])
    cond = ((l_b[left_key] == r_exp["_rk"]) & (l_b[_B] == r_exp[_B])
            & (r_exp["_rt"] >= l_b[left_ts] - F.make_dt_interval(secs=F.lit(before_seconds)))
            & (r_exp["_rt"] <= l_b[left_ts] + F.make_dt_interval(secs=F.lit(after_seconds))))
    return l_b.join(r_exp, cond, "left_anti").drop(_B)


def asof_lookup(events: DataFrame, table: DataFrame, event_key: str, table_key: str,
                event_ts: str, table_ts: str, table_order: Sequence[str],
                values: Sequence[str], bucket_seconds: int = 3600,
                drop_event_copies: bool = False) -> DataFrame:
    """Attach to each event the table row current at the event's time.

    The table is a changelog: per key, ordered by ``table_order`` (which
    starts with ``table_ts``), each row holds until the next.  An event at
    time t sees the last row with ``table_ts <= t``; a change at the same
    instant as the event is seen.  Events before the key's first row get
    nulls.  ``values`` (table columns) must not clash with event columns.

    Two levels over time buckets, so neither a hot key nor a long history
    lands in one task and nothing is copied across buckets:

    1. inside each ``(key, bucket)``, events and changes are ordered together
       and each event takes the last change before it in the bucket;
    2. the state carried into a bucket is the last change of the key's
       earlier buckets, found over a small table with one row per bucket
       that has changes or events;
    3. events join their carry on ``(key, bucket)``.

    Events and changes share one shuffle on ``(key, bucket)``.  With
    ``drop_event_copies`` landed copies of events are removed inside it;
    copies in the table change nothing.
    """
    tiebreak = list(table_order[1:])
    state_type = T.StructType([table.schema[v] for v in values])
    ev = events.select("*", F.col(event_key).alias("_k"), F.col(event_ts).alias("_t"),
                       F.lit(1).alias("_kind"))
    ev = ev.withColumn(_B, bucket_index("_t", bucket_seconds))
    changes = table.select(F.col(table_key).alias("_k"), F.col(table_ts).alias("_t"),
                           F.lit(0).alias("_kind"), F.struct(*tiebreak).alias("_o"),
                           F.struct(*values).alias("_state"))
    changes = changes.withColumn(_B, bucket_index("_t", bucket_seconds))

    # 1. last change before each event inside its bucket
    both = ev.unionByName(changes, allowMissingColumns=True)
    if drop_event_copies:
        both = distinct_within(both, ["_k", _B])
    inside = (Window.partitionBy("_k", _B).orderBy("_t", "_kind", "_o")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ev_in = (both.withColumn("_in", F.last("_state", ignorenulls=True).over(inside))
             .where(F.col("_kind") == 1))

    # 2. state carried into each bucket that has events
    bucket_last = changes.groupBy("_k", _B).agg(
        F.max_by("_state", F.struct("_t", "_o")).alias("_state"), F.lit(1).alias("_kind"))
    markers = ev.select("_k", _B).distinct().select(
        "_k", _B, F.lit(None).cast(state_type).alias("_state"), F.lit(0).alias("_kind"))
    earlier = (Window.partitionBy("_k").orderBy(_B, "_kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (markers.unionByName(bucket_last)
             .withColumn("_carry", F.last("_state", ignorenulls=True).over(earlier))
             .where(F.col("_kind") == 0).select("_k", _B, "_carry"))

    # 3. combine
    out = ev_in.join(carry, ["_k", _B], "left")
    current = F.coalesce(F.col("_in"), F.col("_carry"))
    return out.select(*events.columns, *[current[v].alias(v) for v in values])
