"""Premium offers: purchases by users who were gold or diamond at the time.

The user topic is a changelog of levels keyed by username.  A purchase sees
the user's record current at its record time: the last record with that
key ordered by ``(record_ts, src_offset)`` at or before the purchase (a
change at the same instant comes first).  The user is premium when that
record is not a tombstone and its level, ignoring case but not blanks, is
gold or diamond.  Later changes never alter earlier purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.joins import asof_lookup
from retailflow.operators.latest import latest_per_key
from retailflow.operators.neighbours import value_periods
from retailflow.operators.records import keyed, without_copies_ok
from retailflow.sources.topics import read_topic

PURCHASES = "premium_purchase_log"
USERS = "premium_user_log"

# Levels that earn premium offers (compared lowercased).
PREMIUM_LEVELS = ("gold", "diamond")


def is_premium(level: str = "level", tombstone: str = "tombstone") -> Column:
    """Not a tombstone, and the level is gold or diamond ignoring case."""
    return (~F.col(tombstone)) & F.coalesce(F.lower(F.col(level)).isin(*PREMIUM_LEVELS),
                                            F.lit(False))


def user_changes(users: DataFrame) -> DataFrame:
    # A copy of a change gives an empty validity interval, so copies need no removal.
    """User changelog rows with the level kept only while premium."""
    rows = without_copies_ok(users, keyed(users))
    return rows.select("key", "record_ts", "src_offset",
                       F.when(is_premium(), F.col("level")).alias("premium_level"))


def purchases_with_level(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Every purchase with a username, with the buyer's premium level then (or null)."""
    buys = purchases.where(F.col("username").isNotNull()).select(
        "src_partition", "src_offset", "username", "purchaseNumber",
        F.col("record_ts").alias("purchase_ts"))
    changes = user_changes(users)
    joined = asof_lookup(buys, changes, "username", "key", "purchase_ts", "record_ts",
                         ["record_ts", "src_offset"], ["premium_level"], drop_event_copies=True)
    return joined.select("src_partition", "src_offset", "username",
                         F.col("premium_level").alias("level"), "purchaseNumber")


def premium_offers(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Purchases whose buyer was premium at the time."""
    out = purchases_with_level(purchases, users).where(F.col("level").isNotNull())
    return out.select("src_partition", "src_offset", "username", "level", "purchaseNumber")


def current_members(users: DataFrame) -> DataFrame:
    """Latest level per user (by offset), kept only when premium."""
    rows = without_copies_ok(users, keyed(users))
    latest = latest_per_key(rows, ["key"], ["src_offset"],
                            ["level", "tombstone", F.col("record_ts").alias("updated_ts")])
    return latest.where(is_premium()).select("key", "level", "updated_ts")


def level_periods(users: DataFrame) -> DataFrame:
    """Which level each user had, and from when to when.

    Of several changes at one instant the last counts.  A tombstone or a null level
    ends a period; the same level again, with nothing in between, extends it.
    """
    # Grouping by instant also takes care of copies.
    points = users.where(keyed(users)).groupBy(F.col("key").alias("username"), "record_ts").agg(
        F.max_by(F.struct(F.when(~F.col("tombstone"), F.col("level")).alias("level")), "src_offset").alias("_v"))
    return value_periods(points.select("username", "record_ts", "_v.level"), "username", "record_ts", "level")


def offers_by_level(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Premium offers per lowercased level."""
    offers = premium_offers(purchases, users)
    return (offers.groupBy(F.lower("level").alias("level"))
            .agg(F.count(F.lit(1)).alias("offer_count")))


# --- queries over landed tables ---------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return read_topic(spark, root, PURCHASES), read_topic(spark, root, USERS)


def premium_offer_inner(spark: SparkSession, root: str) -> DataFrame:
    """Purchases by users who were gold or diamond at the time of purchase."""
    return premium_offers(*_inputs(spark, root))


def premium_offer_left(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the buyer's premium level at the time, null when not premium."""
    return purchases_with_level(*_inputs(spark, root))


def premium_members_current(spark: SparkSession, root: str) -> DataFrame:
    """Current premium members: latest level per user, gold or diamond only."""
    return current_members(read_topic(spark, root, USERS))


def premium_offer_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Premium offers per level."""
    return offers_by_level(*_inputs(spark, root))


def premium_level_history(spark: SparkSession, root: str) -> DataFrame:
    """History of user levels: one row per user and unbroken period at a level."""
    return level_periods(read_topic(spark, root, USERS))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_AT_PURCHASE = """WITH ev AS (
  SELECT key AS k, record_ts AS ts, 0 AS kind, src_offset AS off, NULL::INTEGER AS pp,
         NULL::BIGINT AS po, NULL::VARCHAR AS purchaseNumber,
         {'l': CASE WHEN NOT tombstone AND lower(level) IN ('gold', 'diamond') THEN level END} AS u
  FROM (SELECT DISTINCT * FROM premium_user_log WHERE key IS NOT NULL)
  UNION ALL
  SELECT username, record_ts, 1, src_offset, src_partition, src_offset, purchaseNumber, NULL
  FROM (SELECT DISTINCT * FROM premium_purchase_log WHERE username IS NOT NULL)),
lv AS (SELECT pp AS src_partition, po AS src_offset, k AS username, purchaseNumber, kind,
              (last_value(u IGNORE NULLS) OVER (PARTITION BY k ORDER BY ts, kind, off
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).l AS level
       FROM ev)
"""

PREMIUM_OFFER_LEFT_SQL = _AT_PURCHASE + """
SELECT src_partition, src_offset, username, level, purchaseNumber FROM lv WHERE kind = 1"""

PREMIUM_OFFER_INNER_SQL = _AT_PURCHASE + """
SELECT src_partition, src_offset, username, level, purchaseNumber FROM lv
WHERE kind = 1 AND level IS NOT NULL"""

PREMIUM_OFFER_BY_LEVEL_SQL = _AT_PURCHASE + """
SELECT lower(level) AS level, count(*) AS offer_count FROM lv
WHERE kind = 1 AND level IS NOT NULL GROUP BY ALL"""

PREMIUM_MEMBERS_CURRENT_SQL = """
SELECT key, level, record_ts AS updated_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY src_offset DESC) AS rn
  FROM (SELECT DISTINCT * FROM premium_user_log WHERE key IS NOT NULL))
WHERE rn = 1 AND NOT tombstone AND lower(level) IN ('gold', 'diamond')"""

PREMIUM_LEVEL_HISTORY_SQL = """
WITH p AS (
  SELECT key AS username, record_ts, arg_max({'l': CASE WHEN NOT tombstone THEN level END}, src_offset).l AS level
  FROM premium_user_log WHERE key IS NOT NULL GROUP BY key, record_ts),
c AS (SELECT * FROM p QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY username ORDER BY record_ts)),
v AS (SELECT username, level, record_ts AS valid_from,
             lead(record_ts) OVER (PARTITION BY username ORDER BY record_ts) AS valid_to FROM c)
SELECT * FROM v WHERE level IS NOT NULL"""
