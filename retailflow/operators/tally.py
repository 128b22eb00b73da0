"""Counts that follow changing votes (a grouped table with retraction).

Each voter has one current choice: their latest vote, where a vote with a
null choice withdraws it.  The tally counts voters per current choice and
keeps a zero row for every choice ever named, as a retracting count does
when all its voters move away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.latest import latest_per_key


def current_choice(votes: DataFrame, voter: str, choice: str,
                   order: Sequence[str | Column], extra: Sequence[str | Column] = ()) -> DataFrame:
    """Each voter's latest vote (choice possibly null) with ``extra`` columns."""
    return latest_per_key(votes, [voter], order, [F.col(choice), *extra])


def choice_tally(votes: DataFrame, voter: str, choice: str,
                 order: Sequence[str | Column], count_name: str = "votes") -> DataFrame:
    """Voters per current choice, with 0 for choices named but not held.

    One union and one aggregation: every vote adds 0 to its choice and
    every current choice adds 1, so no join is needed.
    """
    current = current_choice(votes, voter, choice, order)
    named = votes.where(F.col(choice).isNotNull()).select(F.col(choice), F.lit(0).alias("_n"))
    held = current.where(F.col(choice).isNotNull()).select(F.col(choice), F.lit(1).alias("_n"))
    return (named.unionByName(held).groupBy(choice)
            .agg(F.sum("_n").cast("bigint").alias(count_name)))
