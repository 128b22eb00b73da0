"""Latest value per key: the current state of a changelog topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   values: Sequence[str | Column]) -> DataFrame:
    """One row per key holding ``values`` of the row with the greatest ``order``.

    Runs as one aggregation with map-side partial results, so a hot key
    costs no more than a cold one in the shuffle.
    """
    order_col = F.struct(*order) if len(order) > 1 else (
        F.col(order[0]) if isinstance(order[0], str) else order[0])
    value_col = F.struct(*values)
    latest = df.groupBy(*keys).agg(F.max_by(value_col, order_col).alias("_latest"))
    return latest.select(*keys, "_latest.*")
