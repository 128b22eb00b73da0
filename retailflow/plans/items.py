"""Items across topics: what is bought together, and stock against sales.

An order is all lines with one order number, whatever their record keys.  Item
names compare exactly, so ``cup`` and ``Cup`` are two items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.time import instant_to_wall_clock
from retailflow.operators.pairs import pair_counts
from retailflow.operators.records import distinct_records, keyed
from retailflow.plans import inventory, orders
from retailflow.sources.topics import read_topic


def bought_together(order_lines: DataFrame) -> DataFrame:
    """Orders that hold each pair of items, and ``lift``: how far that exceeds chance."""
    # An item counts once per order, so copies of a line need no removal of their own.
    baskets = order_lines.where(F.col("itemName").isNotNull()).select("orderNumber", "itemName").distinct()
    per_item = baskets.groupBy("itemName").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("orderNumber").alias("all_orders"))
    pairs = pair_counts(baskets, "orderNumber", "itemName").withColumnRenamed("group_count", "order_count")
    counted = (pairs.join(per_item.toDF("item_a", "orders_a"), "item_a")
               .join(per_item.toDF("item_b", "orders_b"), "item_b")
               .join(F.broadcast(total)))  # one row
    lift = F.col("order_count").cast("double") * F.col("all_orders") / (
        F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("item_a", "item_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def _day(payload_time: str) -> Column:
    return F.coalesce(F.col(payload_time), instant_to_wall_clock("record_ts", "UTC")).cast("date")


def stock_against_sales(movements: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units that left stock, units sold and their difference, per item and day."""
    zero = F.lit(0).cast("bigint")
    leaves = keyed(movements) & ~F.coalesce(F.col("type") == "ADD", F.lit(False))
    removed = distinct_records(movements, leaves, ["key", "transactionTime", "record_ts", "quantity"]).select(
        F.col("key").alias("item"), _day("transactionTime").alias("day"),
        F.col("quantity").alias("removed_units"), zero.alias("sold_units"))
    sold = distinct_records(order_lines, F.col("itemName").isNotNull(),
                            ["itemName", "orderDateTime", "record_ts", "quantity"]).select(
        F.col("itemName").alias("item"), _day("orderDateTime").alias("day"),
        zero.alias("removed_units"), F.col("quantity").cast("bigint").alias("sold_units"))
    sums = removed.unionByName(sold).groupBy("item", "day").agg(
        F.sum("removed_units").alias("removed_units"), F.sum("sold_units").alias("sold_units"))
    return sums.withColumn("gap", F.col("removed_units") - F.col("sold_units"))


# --- queries over landed tables ---------------------------------------------

def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of items that share an order, with their counts and lift."""
    return bought_together(read_topic(spark, root, orders.TABLE))


def stock_sales_gap(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing stock against sales, to find losses and unrecorded movements."""
    return stock_against_sales(read_topic(spark, root, inventory.TABLE), read_topic(spark, root, orders.TABLE))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT orderNumber AS o, itemName AS i FROM order_log WHERE itemName IS NOT NULL),
n AS (SELECT i, count(*) AS c FROM b GROUP BY i)
SELECT x.i AS item_a, y.i AS item_b, count(*) AS order_count, any_value(nx.c) AS orders_a,
       any_value(ny.c) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (any_value(nx.c)::DOUBLE * any_value(ny.c)) AS lift
FROM b x JOIN b y ON x.o = y.o AND x.i < y.i JOIN n nx ON nx.i = x.i JOIN n ny ON ny.i = y.i
GROUP BY x.i, y.i"""

STOCK_SALES_GAP_SQL = """
WITH u AS (
  SELECT key AS item, CAST(coalesce(transactionTime, record_ts AT TIME ZONE 'UTC') AS DATE) AS day,
         quantity AS r, 0 AS s
  FROM (SELECT DISTINCT * FROM inventory_log WHERE key IS NOT NULL AND type IS DISTINCT FROM 'ADD')
  UNION ALL
  SELECT itemName, CAST(coalesce(orderDateTime, record_ts AT TIME ZONE 'UTC') AS DATE), 0, quantity
  FROM (SELECT DISTINCT * FROM order_log WHERE itemName IS NOT NULL))
SELECT item, day, CAST(sum(r) AS BIGINT) AS removed_units, CAST(sum(s) AS BIGINT) AS sold_units,
       CAST(sum(r) - sum(s) AS BIGINT) AS gap
FROM u GROUP BY item, day"""
