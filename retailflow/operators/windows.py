"""Event-time window totals (tumbling and hopping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_sum(df: DataFrame, keys: Sequence[str], event_ts: str, value: Column,
               duration: str, slide: str | None = None, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and window of ``event_ts``.

    Windows are ``[start, start + duration)`` aligned to the epoch; with a
    ``slide`` each row falls into ``duration / slide`` windows.  Partial sums
    are taken before the shuffle, so a hot key is combined map-side.
    """
    win = F.window(event_ts, duration, slide) if slide else F.window(event_ts, duration)
    return (df.groupBy(*keys, win.alias("_w"))
            .agg(F.sum(value).alias(out))
            .select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), out))
