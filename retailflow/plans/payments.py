"""Web orders joined with their payments made within an hour.

Orders and payments match on equal record keys when the payment's event
time lies within one hour before or after the order's (bounds inclusive).
Event time is the payload time read as UTC wall-clock time, else the record
time.  ``paymentNumber`` is part of the output message but never filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.time import event_time
from retailflow.operators.joins import interval_pairs
from retailflow.operators.records import keyed
from retailflow.sources.topics import read_topic

ORDERS = "online_order_log"
PAYMENTS = "online_payment_log"
BOUND_SECONDS = 3600

OUTPUT = ["order_partition", "order_offset", "payment_partition", "payment_offset", "key",
          "onlineOrderNumber", "orderDateTime", "paymentDateTime", "paymentMethod",
          "paymentNumber", "totalAmount", "username"]


def order_side(orders: DataFrame) -> DataFrame:
    """Keyed orders with their event time; copies are removed inside the join shuffle."""
    rows = orders.where(keyed(orders))
    return rows.select(F.col("src_partition").alias("order_partition"),
                       F.col("src_offset").alias("order_offset"),
                       F.col("key").alias("o_key"), "onlineOrderNumber", "orderDateTime",
                       "totalAmount", "username",
                       event_time("orderDateTime").alias("o_ts"))


def payment_side(payments: DataFrame) -> DataFrame:
    """Keyed payments with their event time; copies are removed inside the join shuffle."""
    rows = payments.where(keyed(payments))
    return rows.select(F.col("src_partition").alias("payment_partition"),
                       F.col("src_offset").alias("payment_offset"),
                       F.col("key").alias("p_key"), "paymentDateTime", "paymentMethod",
                       event_time("paymentDateTime").alias("p_ts"))


def _shape(df: DataFrame, key_col) -> DataFrame:
    return df.select(
        "order_partition", "order_offset", "payment_partition", "payment_offset",
        key_col.alias("key"), "onlineOrderNumber", "orderDateTime", "paymentDateTime",
        "paymentMethod", F.lit(None).cast("string").alias("paymentNumber"),
        "totalAmount", "username")


def matched_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order-payment pairs with both event times (``o_ts``, ``p_ts``)."""
    return interval_pairs(order_side(orders), payment_side(payments), "o_key", "p_key",
                          "o_ts", "p_ts", BOUND_SECONDS, BOUND_SECONDS, drop_copies=True)


def inner_join(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order-payment pairs within the bound, shaped as the output message."""
    return _shape(matched_pairs(orders, payments), F.col("o_key"))


def left_join(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs plus orders that match no payment (padded once, never provisionally)."""
    found = interval_pairs(order_side(orders), payment_side(payments), "o_key", "p_key", "o_ts", "p_ts",
                           BOUND_SECONDS, BOUND_SECONDS, drop_copies=True, keep_unmatched_left=True)
    return _shape(found, F.col("o_key"))


def outer_join(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Pairs plus unmatched orders and unmatched payments (amount 0, order null)."""
    found = interval_pairs(order_side(orders), payment_side(payments), "o_key", "p_key", "o_ts", "p_ts",
                           BOUND_SECONDS, BOUND_SECONDS, drop_copies=True,
                           keep_unmatched_right=True, keep_unmatched_left=True)
    return _shape(found.withColumn("totalAmount", F.coalesce(F.col("totalAmount"), F.lit(0))),
                  F.coalesce(F.col("o_key"), F.col("p_key")))


def exceptions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order numbers that are unpaid, paid more than once, or paid without an order.

    A payment sent again keeps its payment number and counts once; one without
    a number counts by itself.
    """
    ordered = orders.select("onlineOrderNumber", F.lit(1).alias("ordered"), "src_partition",
                            "src_offset", F.lit(None).cast("string").alias("paymentNumber"))
    unnumbered = F.col("paymentNumber").isNull()
    paid = payments.select("onlineOrderNumber", F.lit(0).alias("ordered"),
                           *[F.when(unnumbered, F.col(c)).alias(c) for c in ("src_partition", "src_offset")],
                           "paymentNumber")
    counts = ordered.unionByName(paid).distinct().groupBy("onlineOrderNumber").agg(
        F.sum("ordered").alias("order_records"), F.sum(1 - F.col("ordered")).alias("payment_count"))
    issue = (F.when(F.col("order_records") == 0, "no_order").when(F.col("payment_count") == 0, "unpaid")
             .when(F.col("payment_count") > 1, "paid_again"))
    return counts.select("onlineOrderNumber", issue.alias("issue"), "order_records",
                         "payment_count").where(F.col("issue").isNotNull())


def delay_by_method(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment delay after the order, in seconds, per payment method."""
    pairs = matched_pairs(orders, payments)
    delay = (F.unix_micros("p_ts") - F.unix_micros("o_ts")) / F.lit(1_000_000)
    return pairs.groupBy("paymentMethod").agg(
        F.count(F.lit(1)).alias("pair_count"), F.min(delay).cast("bigint").alias("min_delay_s"),
        F.max(delay).cast("bigint").alias("max_delay_s"),
        F.avg(delay).cast("double").alias("avg_delay_s"))


# --- queries over landed tables ---------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return read_topic(spark, root, ORDERS), read_topic(spark, root, PAYMENTS)


def order_payment_inner(spark: SparkSession, root: str) -> DataFrame:
    """Web orders with their payments made within one hour."""
    return inner_join(*_inputs(spark, root))


def order_payment_left(spark: SparkSession, root: str) -> DataFrame:
    """Orders with payments within one hour, keeping unpaid orders."""
    return left_join(*_inputs(spark, root))


def order_payment_outer(spark: SparkSession, root: str) -> DataFrame:
    """Orders and payments within one hour, keeping unmatched ones on both sides."""
    return outer_join(*_inputs(spark, root))


def payment_delay_by_method(spark: SparkSession, root: str) -> DataFrame:
    """How long after the order each payment method pays, over matched pairs."""
    return delay_by_method(*_inputs(spark, root))


def payment_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Order numbers whose orders and payments do not add up, with the reason."""
    return exceptions(*_inputs(spark, root))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_SIDES = """WITH o AS (SELECT src_partition AS order_partition, src_offset AS order_offset, key AS o_key,
                   onlineOrderNumber, orderDateTime, totalAmount, username,
                   coalesce(timezone('UTC', orderDateTime), record_ts) AS o_ts
            FROM (SELECT DISTINCT * FROM online_order_log WHERE key IS NOT NULL)),
p AS (SELECT src_partition AS payment_partition, src_offset AS payment_offset, key AS p_key,
             paymentDateTime, paymentMethod,
             coalesce(timezone('UTC', paymentDateTime), record_ts) AS p_ts
      FROM (SELECT DISTINCT * FROM online_payment_log WHERE key IS NOT NULL))
"""

_COLUMNS = """SELECT order_partition, order_offset, payment_partition, payment_offset,
       {key} AS key, onlineOrderNumber, orderDateTime, paymentDateTime, paymentMethod,
       CAST(NULL AS VARCHAR) AS paymentNumber, {amount} AS totalAmount, username
FROM o {join} JOIN p ON o.o_key = p.p_key
  AND p.p_ts BETWEEN o.o_ts - INTERVAL 1 HOUR AND o.o_ts + INTERVAL 1 HOUR"""

ORDER_PAYMENT_INNER_SQL = _SIDES + _COLUMNS.format(key="o_key", amount="totalAmount", join="INNER")
ORDER_PAYMENT_LEFT_SQL = _SIDES + _COLUMNS.format(key="o_key", amount="totalAmount", join="LEFT")
ORDER_PAYMENT_OUTER_SQL = _SIDES + _COLUMNS.format(
    key="coalesce(o_key, p_key)", amount="coalesce(totalAmount, 0)", join="FULL OUTER")

PAYMENT_DELAY_BY_METHOD_SQL = _SIDES + """
SELECT paymentMethod, count(*) AS pair_count, CAST(trunc(min(d)) AS BIGINT) AS min_delay_s,
       CAST(trunc(max(d)) AS BIGINT) AS max_delay_s, avg(d) AS avg_delay_s
FROM (SELECT paymentMethod, (epoch_us(p_ts) - epoch_us(o_ts)) / 1e6 AS d
      FROM o JOIN p ON o.o_key = p.p_key
       AND p.p_ts BETWEEN o.o_ts - INTERVAL 1 HOUR AND o.o_ts + INTERVAL 1 HOUR)
GROUP BY paymentMethod"""


PAYMENT_EXCEPTIONS_SQL = """
WITH o AS (SELECT onlineOrderNumber, count(DISTINCT (src_partition, src_offset)) AS n
           FROM online_order_log GROUP BY ALL),
p AS (SELECT onlineOrderNumber, count(DISTINCT paymentNumber) + count(DISTINCT
             CASE WHEN paymentNumber IS NULL THEN (src_partition, src_offset) END) AS n
      FROM online_payment_log GROUP BY ALL),
b AS (SELECT coalesce(o.onlineOrderNumber, p.onlineOrderNumber) AS onlineOrderNumber,
             coalesce(o.n, 0) AS order_records, coalesce(p.n, 0) AS payment_count
      FROM o FULL JOIN p ON o.onlineOrderNumber = p.onlineOrderNumber)
SELECT onlineOrderNumber, CASE WHEN order_records = 0 THEN 'no_order'
                               WHEN payment_count = 0 THEN 'unpaid' ELSE 'paid_again' END AS issue,
       order_records, payment_count
FROM b WHERE order_records = 0 OR payment_count <> 1"""
