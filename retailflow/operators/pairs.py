"""Which items occur together, counted over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 100


def pair_counts(rows: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """Groups that hold both ``item_a`` and ``item_b`` (``item_a`` sorts first), per pair.

    ``rows`` have each item of a group once.  A group of more than ``block`` items is
    split: each part pairs its own items with all of the group, so that the pairs of a
    very large group are formed by many tasks.  Counts are summed before they are shuffled.
    """
    parts = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_parts"))
    sized = rows.join(parts.where("_parts > 0"), group)
    left = sized.select(group, F.col(item).alias("item_a"),
                        F.pmod(F.xxhash64(item), F.col("_parts")).cast("int").alias("_part"))
    right = sized.select(group, F.col(item).alias("item_b"),
                         F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    return (left.join(right, [group, "_part"]).where("item_a < item_b")
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("group_count")))
