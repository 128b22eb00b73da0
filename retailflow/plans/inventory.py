"""Stock movements: totals, event-time windows, running totals and late records.

A movement adds its quantity when its type is exactly ``ADD`` and removes it
for any other type (``add``, ``ADD `` with a blank, ``TRANSFER`` or null).
Totals are keyed by the record key, never by the ``item`` field.  Event
time is the transaction time read as a wall-clock time of a zone (UTC by
default), or the record time when the transaction time is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.time import bucket_index, event_time
from retailflow.operators.neighbours import with_latest, with_neighbour
from retailflow.operators.records import distinct_records, distinct_within, keyed
from retailflow.operators.running import running_sums
from retailflow.operators.windows import window_sum
from retailflow.sources.topics import read_topic

TABLE = "inventory_log"
GRACE_HOURS = 23


def signed_quantity(type_col: str = "type", quantity: str = "quantity") -> Column:
    """+quantity for type exactly 'ADD', -quantity otherwise (null type included)."""
    return F.when(F.col(type_col) == F.lit("ADD"), F.col(quantity)).otherwise(-F.col(quantity))


MOVEMENT_COLUMNS = ("record_ts", "key", "quantity", "type", "transactionTime")


def movements(inventory: DataFrame, zone: str = "UTC", keyed_only: bool = True,
              columns: tuple[str, ...] = MOVEMENT_COLUMNS) -> DataFrame:
    """Distinct movements with ``signed`` quantity and ``event_ts``."""
    rows = distinct_records(inventory, keyed(inventory) if keyed_only else None, columns)
    return (rows.withColumn("signed", signed_quantity())
            .withColumn("event_ts", event_time("transactionTime", "record_ts", zone)))


def gross_stock(inventory: DataFrame) -> DataFrame:
    """Sum of quantities per key, whatever the movement type."""
    rows = distinct_records(inventory, keyed(inventory), ["key", "quantity"])
    return rows.groupBy("key").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def net_stock(inventory: DataFrame) -> DataFrame:
    """Signed sum of quantities per key."""
    rows = distinct_records(inventory, keyed(inventory), ["key", "type", "quantity"])
    return rows.groupBy("key").agg(F.sum(signed_quantity()).cast("bigint").alias("net_quantity"))


def restamped(inventory: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every movement (keyless ones too) with its event time."""
    rows = movements(inventory, zone, keyed_only=False,
                     columns=("record_ts", "key", "item", "location", "quantity", "type",
                              "transactionTime"))
    return rows.select("src_partition", "src_offset", "key", "item", "location", "quantity",
                       "type", "transactionTime", "event_ts")


def hourly_net(inventory: DataFrame, zone: str = "UTC") -> DataFrame:
    """Net movement per key and one-hour event-time window."""
    return window_sum(movements(inventory, zone), ["key"], "event_ts", F.col("signed"),
                      "1 hour", out="net_quantity")


def hopping_net(inventory: DataFrame, zone: str = "UTC", duration: str = "1 hour",
                slide: str = "20 minutes") -> DataFrame:
    """Net movement per key over windows of ``duration`` starting every ``slide``."""
    return window_sum(movements(inventory, zone), ["key"], "event_ts", F.col("signed"),
                      duration, slide, out="net_quantity")


def running_net(inventory: DataFrame, offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Net stock of the key right after each movement, in offset order.

    One key lives in one topic partition, so the offset orders its records;
    buckets are ranges of ``offsets_per_bucket`` offsets.
    """
    rows = inventory.where(keyed(inventory)).select(
        "src_partition", "src_offset", "key", signed_quantity().alias("signed"))
    bucket = F.expr(f"src_offset div {int(offsets_per_bucket)}")
    out = running_sums(rows, ["key"], ["src_offset"], bucket,
                       {"running_net": F.col("signed")}, drop_copies=True)
    return out.select("src_partition", "src_offset", "key",
                      F.col("running_net").cast("bigint").alias("running_net"))


def shortages(inventory: DataFrame, zone: str = "UTC", bucket_seconds: int = 86_400) -> DataFrame:
    """Unbroken periods in which a key's stock is 0 or less, with the lowest stock in each.

    Stock starts at 0 and follows event time; of several movements at one instant only
    the stock after all of them counts.
    """
    instants = movements(inventory, zone).groupBy("key", "event_ts").agg(F.sum("signed").alias("signed"))
    stock = running_sums(instants, ["key"], ["event_ts"], bucket_index("event_ts", bucket_seconds),
                         {"stock": F.col("signed")}).select("key", "event_ts", "stock", (F.col("stock") <= 0).alias("out"))
    compared = with_neighbour(stock, "key", "event_ts", "out", "was_out", bucket_seconds=bucket_seconds)
    placed = with_latest(compared, "key", "event_ts", ~F.col("out").eqNullSafe(F.col("was_out")), "out_from",
                         bucket_seconds)
    periods = placed.groupBy("key", "out_from").agg(F.min("stock").cast("bigint").alias("lowest_stock"),
                                                    F.bool_and("out").alias("out"))
    closed = with_neighbour(periods, "key", "out_from", "out_from", "out_to", ahead=True,
                            bucket_seconds=bucket_seconds)
    return closed.where("out").select("key", "out_from", "out_to", "lowest_stock")


def with_stream_time(inventory: DataFrame, zone: str = "UTC", bucket_seconds: int = 60,
                     before: Column | None = None, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Movements with a key, the end of their hourly window and the stream time before them.

    Stream time before a record is the greatest event time of all records
    earlier in arrival order ``(record_ts, src_partition, src_offset)``, and
    ``before`` if given, which stands for records that arrived earlier still.  It
    is a global running maximum, computed in two levels over buckets of
    record time: within each bucket, and across the per-bucket maxima (one
    row per bucket) for everything earlier.
    """
    rows = inventory.where(keyed(inventory)).select(
        "src_partition", "src_offset", "key", "record_ts",
        event_time("transactionTime", "record_ts", zone).alias("event_ts"), *extra)
    rows = rows.withColumn("_b", bucket_index("record_ts", bucket_seconds))
    # Copies cannot change a maximum, so only partial maxima are shuffled here.
    per_bucket = rows.groupBy("_b").agg(F.max("event_ts").alias("_bmax"))
    rows = distinct_within(rows, ["_b"])
    order = ["record_ts", "src_partition", "src_offset"]
    inside = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_max", F.max("event_ts").over(inside))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("_b", F.max("_bmax").over(earlier).alias("_carry"))
    before = F.lit(None).cast("timestamp") if before is None else before
    return (rows.join(carry, "_b", "left")
            .withColumn("window_end", F.timestamp_seconds((bucket_index("event_ts", 3600) + 1) * 3600))
            .withColumn("stream_time", F.greatest("_in_max", "_carry", before))
            .drop("_b", "_in_max", "_carry", "record_ts"))


def is_late(grace_hours: int = GRACE_HOURS) -> Column:
    """Whether a movement's hourly window had closed when it arrived."""
    closes = F.col("window_end") + F.make_dt_interval(hours=F.lit(grace_hours))
    return F.coalesce(closes <= F.col("stream_time"), F.lit(False))


def late_movements(inventory: DataFrame, zone: str = "UTC", grace_hours: int = GRACE_HOURS,
                   bucket_seconds: int = 60) -> DataFrame:
    """Movements whose hourly window had closed when they arrived."""
    return with_stream_time(inventory, zone, bucket_seconds).where(is_late(grace_hours))


def quantity_quantiles(inventory: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Record count and approximate median and 95th percentile of quantity per key.

    Quantile sketches merge map-side, so a hot key is summarised in parallel;
    ``accuracy`` 10,000 bounds the rank error at 0.01%.
    """
    rows = distinct_records(inventory, keyed(inventory), ["key", "quantity"])
    q = F.percentile_approx("quantity", [0.5, 0.95], accuracy)
    return (rows.groupBy("key").agg(F.count(F.lit(1)).alias("record_count"), q.alias("_q"))
            .select("key", "record_count", F.col("_q")[0].cast("bigint").alias("p50_quantity"),
                    F.col("_q")[1].cast("bigint").alias("p95_quantity")))


# --- queries over landed tables ---------------------------------------------

def inventory_gross(spark: SparkSession, root: str) -> DataFrame:
    """Quantity per item key, whatever the movement type."""
    return gross_stock(read_topic(spark, root, TABLE))


def inventory_net(spark: SparkSession, root: str) -> DataFrame:
    """Net stock per item key: additions minus everything else."""
    return net_stock(read_topic(spark, root, TABLE))


def inventory_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every movement re-stamped with its event time."""
    return restamped(read_topic(spark, root, TABLE))


def inventory_tumbling(spark: SparkSession, root: str) -> DataFrame:
    """Net movement per item key and event-time hour."""
    return hourly_net(read_topic(spark, root, TABLE))


def inventory_hopping(spark: SparkSession, root: str) -> DataFrame:
    """Net movement per item key over 1-hour windows starting every 20 minutes."""
    return hopping_net(read_topic(spark, root, TABLE))


def stock_out_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each item was out of stock, and how deep the shortage went."""
    return shortages(read_topic(spark, root, TABLE))


def inventory_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Net stock of the item key right after every movement."""
    return running_net(read_topic(spark, root, TABLE))


def inventory_tumbling_local_zone(spark: SparkSession, root: str,
                                  zone: str = "Europe/Berlin") -> DataFrame:
    """Hourly net movement when transaction times are wall-clock times of ``zone``."""
    return hourly_net(read_topic(spark, root, TABLE), zone)


def inventory_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Movements arriving after their hour closed under the 23-hour grace period."""
    return late_movements(read_topic(spark, root, TABLE))


def inventory_quantity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of movement quantity per item key."""
    return quantity_quantiles(read_topic(spark, root, TABLE))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_DISTINCT_KEYED = """WITH r AS (SELECT DISTINCT * FROM inventory_log WHERE key IS NOT NULL),
m AS (SELECT *, CASE WHEN type = 'ADD' THEN quantity ELSE -quantity END AS signed,
             coalesce(timezone('UTC', transactionTime), record_ts) AS event_ts FROM r)
"""

INVENTORY_GROSS_SQL = _DISTINCT_KEYED + """
SELECT key, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM m GROUP BY key"""

INVENTORY_NET_SQL = _DISTINCT_KEYED + """
SELECT key, CAST(sum(signed) AS BIGINT) AS net_quantity FROM m GROUP BY key"""

INVENTORY_EVENT_TIME_SQL = """
SELECT src_partition, src_offset, key, item, location, quantity, type, transactionTime,
       coalesce(timezone('UTC', transactionTime), record_ts) AS event_ts
FROM (SELECT DISTINCT * FROM inventory_log)"""

INVENTORY_TUMBLING_SQL = _DISTINCT_KEYED + """
SELECT key, to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(event_ts) // 3600000000 + 1) * 3600) AS window_end,
       CAST(sum(signed) AS BIGINT) AS net_quantity
FROM m GROUP BY ALL"""

INVENTORY_HOPPING_SQL = _DISTINCT_KEYED + """
SELECT key, to_timestamp(((epoch_us(event_ts) // 1200000000) - k) * 1200) AS window_start,
       to_timestamp(((epoch_us(event_ts) // 1200000000) - k) * 1200 + 3600) AS window_end,
       CAST(sum(signed) AS BIGINT) AS net_quantity
FROM m, (SELECT unnest([0, 1, 2]) AS k) GROUP BY ALL"""

INVENTORY_RUNNING_TOTAL_SQL = _DISTINCT_KEYED + """
SELECT src_partition, src_offset, key,
       CAST(sum(signed) OVER (PARTITION BY key ORDER BY src_offset
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_net
FROM m"""

INVENTORY_TUMBLING_LOCAL_ZONE_SQL = """
WITH r AS (SELECT DISTINCT * FROM inventory_log WHERE key IS NOT NULL),
m AS (SELECT *, CASE WHEN type = 'ADD' THEN quantity ELSE -quantity END AS signed,
             coalesce(timezone('Europe/Berlin', transactionTime), record_ts) AS event_ts FROM r)
SELECT key, to_timestamp((epoch_us(event_ts) // 3600000000) * 3600) AS window_start,
       to_timestamp((epoch_us(event_ts) // 3600000000 + 1) * 3600) AS window_end,
       CAST(sum(signed) AS BIGINT) AS net_quantity
FROM m GROUP BY ALL"""

INVENTORY_LATE_RECORDS_SQL = _DISTINCT_KEYED + """
SELECT src_partition, src_offset, key, event_ts, window_end, stream_time FROM (
  SELECT src_partition, src_offset, key, event_ts,
         to_timestamp((epoch_us(event_ts) // 3600000000 + 1) * 3600) AS window_end,
         max(event_ts) OVER (ORDER BY record_ts, src_partition, src_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
  FROM m)
WHERE window_end + INTERVAL 23 HOUR <= stream_time"""

STOCK_OUT_PERIODS_SQL = """
WITH i AS (
  SELECT key, coalesce(transactionTime AT TIME ZONE 'UTC', record_ts) AS t,
         sum(CASE WHEN type = 'ADD' THEN quantity ELSE -quantity END) AS q
  FROM (SELECT DISTINCT * FROM inventory_log WHERE key IS NOT NULL) GROUP BY ALL),
s AS (SELECT key, t, sum(q) OVER (PARTITION BY key ORDER BY t) AS stock FROM i),
c AS (SELECT *, (stock <= 0) IS DISTINCT FROM lag(stock <= 0) OVER (PARTITION BY key ORDER BY t) AS starts FROM s),
g AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY key ORDER BY t) AS period FROM c),
p AS (SELECT key, min(t) AS out_from, CAST(min(stock) AS BIGINT) AS lowest_stock, bool_and(stock <= 0) AS is_out
      FROM g GROUP BY key, period),
n AS (SELECT *, lead(out_from) OVER (PARTITION BY key ORDER BY out_from) AS out_to FROM p)
SELECT key, out_from, out_to, lowest_stock FROM n WHERE is_out"""
