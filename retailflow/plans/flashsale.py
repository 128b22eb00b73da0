"""Flash-sale votes: current vote per customer and tallies that follow changes.

A customer's votes are ordered by ``(record_ts, src_partition, src_offset)``;
each replaces the previous one and a vote naming no item withdraws it.
Tombstones and votes without a customer are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.records import without_copies_ok
from retailflow.operators.tally import choice_tally, current_choice
from retailflow.sources.topics import read_topic

TABLE = "flash_vote_log"
ORDER = ["record_ts", "src_partition", "src_offset"]

# Default sale window for the timed tally (record time, both bounds inclusive, UTC).
SALE_START = dt.datetime(2026, 3, 14, 8, 40, 0, tzinfo=dt.timezone.utc)
SALE_END = dt.datetime(2026, 3, 14, 8, 50, 0, tzinfo=dt.timezone.utc)


def counted_votes(votes: DataFrame) -> DataFrame:
    """Votes that count; copies are kept since latest-vote tallies ignore them."""
    return without_copies_ok(votes, ~F.col("tombstone") & F.col("customerId").isNotNull())


def current_votes(votes: DataFrame) -> DataFrame:
    """Each customer's current item and the time of that vote."""
    cur = current_choice(counted_votes(votes), "customerId", "itemName", ORDER,
                         [F.col("record_ts").alias("vote_ts")])
    return cur.where(F.col("itemName").isNotNull()).select("customerId", "itemName", "vote_ts")


def vote_tally(votes: DataFrame) -> DataFrame:
    """Current voters per item, with 0 for items named but not held."""
    return choice_tally(counted_votes(votes), "customerId", "itemName", ORDER)


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _utc_literal(t: dt.datetime):
    """An instant as a literal, exact to the microsecond (naive times are UTC)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    micros = (t - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def in_sale(start: dt.datetime = SALE_START, end: dt.datetime = SALE_END) -> Column:
    """Cast within the sale window, bounds included."""
    return F.col("record_ts").between(_utc_literal(start), _utc_literal(end))


def timed_vote_tally(votes: DataFrame, start: dt.datetime = SALE_START,
                     end: dt.datetime = SALE_END) -> DataFrame:
    """Tally over votes cast in ``[start, end]``; other votes neither count nor replace."""
    return vote_tally(votes.where(in_sale(start, end)))


def distinct_voters_estimate(votes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per item over all votes ever cast."""
    rows = counted_votes(votes).where(F.col("itemName").isNotNull())
    return rows.groupBy("itemName").agg(
        F.approx_count_distinct("customerId", rsd).cast("bigint").alias("voters_estimate"))


# --- queries over landed tables ---------------------------------------------

def flash_current_vote(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's current flash-sale item."""
    return current_votes(read_topic(spark, root, TABLE))


def flash_vote_tally(spark: SparkSession, root: str) -> DataFrame:
    """Current voters per flash-sale item, zero rows kept."""
    return vote_tally(read_topic(spark, root, TABLE))


def flash_vote_tally_timed(spark: SparkSession, root: str) -> DataFrame:
    """Current voters per item over votes cast inside the sale window."""
    return timed_vote_tally(read_topic(spark, root, TABLE))


def flash_vote_distinct_voters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct customers who ever voted for each item."""
    return distinct_voters_estimate(read_topic(spark, root, TABLE))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_CURRENT = """WITH v AS (SELECT DISTINCT * FROM flash_vote_log
                         WHERE NOT tombstone AND customerId IS NOT NULL{extra}),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customerId
                     ORDER BY record_ts DESC, src_partition DESC, src_offset DESC) AS rn FROM v)
      WHERE rn = 1)
"""

FLASH_CURRENT_VOTE_SQL = _CURRENT.format(extra="") + """
SELECT customerId, itemName, record_ts AS vote_ts FROM c WHERE itemName IS NOT NULL"""

_TALLY = """
SELECT i.itemName, count(c.customerId) AS votes
FROM (SELECT DISTINCT itemName FROM v WHERE itemName IS NOT NULL) i
LEFT JOIN c ON c.itemName = i.itemName GROUP BY i.itemName"""

FLASH_VOTE_TALLY_SQL = _CURRENT.format(extra="") + _TALLY

FLASH_VOTE_TALLY_TIMED_SQL = _CURRENT.format(
    extra=" AND record_ts BETWEEN TIMESTAMPTZ '2026-03-14 08:40:00+00' "
          "AND TIMESTAMPTZ '2026-03-14 08:50:00+00'") + _TALLY
