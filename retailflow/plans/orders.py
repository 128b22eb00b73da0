"""Store order lines: card masking, buying patterns, rewards, storage and fraud.

Card numbers are masked before any other output reads an order.  Line
totals are exact 64-bit products of price and quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.text import base64_key, digit_count, mask_card, redact, starts_with_c
from retailflow.functions.time import format_wall_clock, wall_clock_hour
from retailflow.operators.records import RECORD_ID, distinct_records
from retailflow.schemas import topic_schema
from retailflow.sources.published import Outputs
from retailflow.sources.sinks import report_rows
from retailflow.sources.topics import read_topic

TABLE = "order_log"

PAYLOAD = ["orderId", "orderNumber", "orderLocation", "orderDateTime", "creditCardNumber",
           "id", "itemName", "price", "quantity"]
REWARD_PAYLOAD = [c for c in PAYLOAD if c != "creditCardNumber"]
PATTERN_COLUMNS = ["src_partition", "src_offset", "key", "itemName", "totalAmount",
                   "orderDateTime", "orderLocation", "orderNumber"]

# Reward thresholds (strict) and the item prefix of the plastic route.
LARGE_QUANTITY = 5
HIGH_PRICE = 10
PLASTIC_PREFIX = "Plastic"


def line_total() -> Column:
    """price x quantity as an exact 64-bit integer."""
    return F.col("price").cast("bigint") * F.col("quantity").cast("bigint")


ALL_COLUMNS = ("key", "record_ts", *PAYLOAD)


def masked_orders(orders: DataFrame, columns: tuple[str, ...] | None = ALL_COLUMNS) -> DataFrame:
    """Distinct order lines with the card number masked.

    ``columns`` names the columns to keep (all by default); ``None`` keeps
    every column and de-duplicates on the record id alone.
    """
    rows = distinct_records(orders, columns=columns)
    if "creditCardNumber" in rows.columns:
        rows = rows.withColumn("creditCardNumber", mask_card("creditCardNumber"))
    return rows


def masked_view(masked: DataFrame) -> DataFrame:
    """Masked orders with envelope and payload columns."""
    return masked.select("src_partition", "src_offset", "key", "record_ts", *PAYLOAD)


def patterns(masked: DataFrame) -> DataFrame:
    """Buying pattern per order line: item, line total, time, location, order number."""
    return masked.select("src_partition", "src_offset", "key", "itemName",
                         line_total().alias("totalAmount"), "orderDateTime",
                         "orderLocation", "orderNumber")


def routed_patterns(masked: DataFrame) -> DataFrame:
    """Buying patterns with their route by item-name prefix."""
    route = F.when(F.coalesce(F.col("itemName").startswith(PLASTIC_PREFIX), F.lit(False)),
                   F.lit("plastic")).otherwise(F.lit("notplastic"))
    return patterns(masked).withColumn("route", route)


def encoded_patterns(masked: DataFrame) -> DataFrame:
    """Pattern messages as compact JSON with the message's own field names."""
    message = F.struct(
        F.col("itemName"),
        line_total().alias("totalAmoumt"),
        format_wall_clock("orderDateTime").alias("orderDateTime"),
        F.col("orderLocation"),
        F.col("orderNumber"),
    )
    return masked.select("src_partition", "src_offset", "key",
                         F.to_json(message, {"ignoreNullFields": "false"}).alias("value"))


def large_rewards(masked: DataFrame) -> DataFrame:
    """Order lines with a large quantity, without card data."""
    return (masked.where(F.col("quantity") > LARGE_QUANTITY)
            .select("src_partition", "src_offset", "key", *REWARD_PAYLOAD))


def large_expensive_rewards(masked: DataFrame) -> DataFrame:
    """Order lines with a large quantity and a high unit price, without card data."""
    return (masked.where((F.col("quantity") > LARGE_QUANTITY) & (F.col("price") > HIGH_PRICE))
            .select("src_partition", "src_offset", "key", *REWARD_PAYLOAD))


def rewards_by_location(masked: DataFrame) -> DataFrame:
    """Large expensive reward lines keyed by order location."""
    return large_expensive_rewards(masked).withColumn("key", F.col("orderLocation"))


def storage_records(masked: DataFrame) -> DataFrame:
    """Masked order lines keyed by the Base64 form of the order number."""
    return masked.select("src_partition", "src_offset", base64_key("orderNumber").alias("key"),
                         *PAYLOAD)


def fraud_flagged(masked: DataFrame) -> DataFrame:
    """Masked order lines from locations starting with C in either case."""
    return (masked.where(starts_with_c("orderLocation"))
            .select("src_partition", "src_offset", "key", *PAYLOAD))


def fraud_line_totals(masked: DataFrame) -> DataFrame:
    """Redacted location and line total of each fraud-flagged line."""
    return (masked.where(starts_with_c("orderLocation"))
            .select("src_partition", "src_offset",
                    redact("orderLocation").alias("location_redacted"),
                    line_total().alias("total_amount")))


def mask_leaks(masked: DataFrame, exposed_digits: int = 12) -> DataFrame:
    """Masked cards that still show ``exposed_digits`` or more digits."""
    digits = digit_count("creditCardNumber")
    return (masked.where(F.col("creditCardNumber").isNotNull())
            .select("src_partition", "src_offset", "orderNumber",
                    F.col("creditCardNumber").alias("masked_card"),
                    digits.cast("int").alias("digit_count"))
            .where(F.col("digit_count") >= exposed_digits))


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Line count and revenue per order location and wall-clock hour."""
    rows = distinct_records(orders, F.col("orderLocation").isNotNull(),
                            ["orderLocation", "orderDateTime", "record_ts", "price", "quantity"])
    return (rows.groupBy("orderLocation", wall_clock_hour("orderDateTime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_total()).alias("revenue")))


# Outputs of the order fan-out, each a function of the masked orders.
FANOUT_OUTPUTS = {
    "pattern_plastic": lambda m: routed_patterns(m).where(F.col("route") == "plastic")
    .drop("route"),
    "pattern_notplastic": lambda m: routed_patterns(m).where(F.col("route") == "notplastic")
    .drop("route"),
    "reward": rewards_by_location,
    "storage": storage_records,
    "fraud": fraud_line_totals,
}


def write_routes(masked: DataFrame, out_dir: str) -> None:
    """Write routed patterns, one output folder per route (``route=plastic|notplastic``)."""
    routed_patterns(masked).write.mode("overwrite").partitionBy("route").parquet(out_dir)


def log_fraud(masked: DataFrame, log_dir: str, logger_name: str = "retailflow.fraud") -> None:
    """Enter every fraud-flagged order line into the fraud log at ``log_dir``, once.

    Entries go by record id, so a repeated micro-batch, a restart or another run over
    the same orders adds none.  New entries are also reported to the executors' logger;
    after a failure a report can be missing there, an entry in the log never is.
    """
    log = Outputs(masked.sparkSession, log_dir)
    new = log.add_new("alerts", fraud_flagged(masked), RECORD_ID)
    if new is not None:
        report_rows(new, logger_name,
                    lambda r: f"fraud alert: order {r.orderNumber} line {r.id} from {r.orderLocation}")


def read_fraud_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All entries of the fraud log."""
    return Outputs(spark, log_dir).read("alerts", fraud_flagged(masked_orders(
        spark.createDataFrame([], topic_schema(TABLE)))).schema)


def write_fanout(masked: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every fan-out output from one masked input; returns output paths.

    The five writes are independent jobs over the same input and run
    side by side.
    """
    from concurrent.futures import ThreadPoolExecutor
    paths = {name: f"{out_dir}/{name}" for name in FANOUT_OUTPUTS}

    def write(name: str) -> None:
        FANOUT_OUTPUTS[name](masked).write.mode("overwrite").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=len(FANOUT_OUTPUTS)) as pool:
        list(pool.map(write, FANOUT_OUTPUTS))
    return paths


def output_counts(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows written per output."""
    parts = [rows.agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(name).alias("output"), "rows_written") for name, rows in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- queries over landed tables ---------------------------------------------

def _masked(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return masked_orders(read_topic(spark, root, TABLE), columns or ALL_COLUMNS)


_PATTERN_NEEDS = ("key", "itemName", "price", "quantity", "orderDateTime", "orderLocation",
                  "orderNumber")


def orders_masked(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its card number masked."""
    return masked_view(_masked(spark, root))


def order_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Item, line total, time, location and order number per order line."""
    return patterns(_masked(spark, root, *_PATTERN_NEEDS))


def order_pattern_routed(spark: SparkSession, root: str) -> DataFrame:
    """Order patterns with their plastic / not-plastic route."""
    return routed_patterns(_masked(spark, root, *_PATTERN_NEEDS))


def order_pattern_encoded(spark: SparkSession, root: str) -> DataFrame:
    """Order patterns encoded as JSON messages."""
    return encoded_patterns(_masked(spark, root, *_PATTERN_NEEDS))


def reward_large(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with quantity above 5, without card data."""
    return large_rewards(_masked(spark, root, "key", *REWARD_PAYLOAD))


def reward_large_expensive(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with quantity above 5 and unit price above 10."""
    return large_expensive_rewards(_masked(spark, root, "key", *REWARD_PAYLOAD))


def reward_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying reward lines re-keyed by order location."""
    return rewards_by_location(_masked(spark, root, "key", *REWARD_PAYLOAD))


def order_storage_encoded(spark: SparkSession, root: str) -> DataFrame:
    """Masked order lines keyed by the Base64 form of the order number."""
    return storage_records(_masked(spark, root, *PAYLOAD))


def fraud_alerts(spark: SparkSession, root: str, log_dir: str | None = None) -> DataFrame:
    """Masked order lines from locations starting with C, for fraud review.

    With ``log_dir`` they are also entered into the fraud log there.
    """
    masked = _masked(spark, root, "key", *PAYLOAD)
    if log_dir:
        log_fraud(masked, log_dir)
    return fraud_flagged(masked)


def fraud_totals(spark: SparkSession, root: str) -> DataFrame:
    """Redacted location and line total of each fraud-flagged line."""
    return fraud_line_totals(_masked(spark, root, "orderLocation", "price", "quantity"))


def card_mask_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Masked card numbers that still expose twelve or more digits."""
    return mask_leaks(_masked(spark, root, "orderNumber", "creditCardNumber"))


def order_revenue_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and line count per order location and wall-clock hour."""
    return hourly_revenue(read_topic(spark, root, TABLE))


def order_fanout(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mask once, write the five order outputs and report rows per output.

    The masked orders are written once as a stage table in the work folder;
    every output reads that stage, so the landed topic is read and
    de-duplicated a single time.
    """
    from retailflow.session import run_folder
    out_dir = out_dir or run_folder(spark, "order_fanout")
    stage = f"{out_dir}/_masked"
    _masked(spark, root).write.mode("overwrite").parquet(stage)
    paths = write_fanout(spark.read.parquet(stage), out_dir)
    return output_counts({name: spark.read.parquet(path) for name, path in paths.items()})


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_MASKED = """WITH m AS (
  SELECT * REPLACE (regexp_replace(creditCardNumber, '[0-9]{12}', '************') AS creditCardNumber)
  FROM (SELECT DISTINCT * FROM order_log))
"""

ORDERS_MASKED_SQL = _MASKED + """
SELECT src_partition, src_offset, key, record_ts, orderId, orderNumber, orderLocation,
       orderDateTime, creditCardNumber, id, itemName, price, quantity FROM m"""

ORDER_PATTERN_SQL = _MASKED + """
SELECT src_partition, src_offset, key, itemName, CAST(price AS BIGINT) * quantity AS totalAmount,
       orderDateTime, orderLocation, orderNumber FROM m"""

ORDER_PATTERN_ROUTED_SQL = _MASKED + """
SELECT src_partition, src_offset, key, itemName, CAST(price AS BIGINT) * quantity AS totalAmount,
       orderDateTime, orderLocation, orderNumber,
       CASE WHEN starts_with(itemName, 'Plastic') THEN 'plastic' ELSE 'notplastic' END AS route
FROM m"""

REWARD_LARGE_SQL = _MASKED + """
SELECT src_partition, src_offset, key, orderId, orderNumber, orderLocation, orderDateTime, id,
       itemName, price, quantity FROM m WHERE quantity > 5"""

REWARD_LARGE_EXPENSIVE_SQL = _MASKED + """
SELECT src_partition, src_offset, key, orderId, orderNumber, orderLocation, orderDateTime, id,
       itemName, price, quantity FROM m WHERE quantity > 5 AND price > 10"""

REWARD_BY_LOCATION_SQL = _MASKED + """
SELECT src_partition, src_offset, orderLocation AS key, orderId, orderNumber, orderLocation,
       orderDateTime, id, itemName, price, quantity FROM m WHERE quantity > 5 AND price > 10"""

ORDER_STORAGE_ENCODED_SQL = _MASKED + """
SELECT src_partition, src_offset, to_base64(encode(orderNumber)) AS key, orderId, orderNumber,
       orderLocation, orderDateTime, creditCardNumber, id, itemName, price, quantity FROM m"""

FRAUD_ALERTS_SQL = _MASKED + """
SELECT src_partition, src_offset, key, orderId, orderNumber, orderLocation, orderDateTime,
       creditCardNumber, id, itemName, price, quantity FROM m
WHERE starts_with(upper(orderLocation), 'C')"""

FRAUD_TOTALS_SQL = _MASKED + """
SELECT src_partition, src_offset, substring(orderLocation, 1, 1) || '***' AS location_redacted,
       CAST(price AS BIGINT) * quantity AS total_amount FROM m
WHERE starts_with(upper(orderLocation), 'C')"""

CARD_MASK_LEAKS_SQL = _MASKED + """
SELECT * FROM (
  SELECT src_partition, src_offset, orderNumber, creditCardNumber AS masked_card,
         CAST(length(regexp_replace(creditCardNumber, '[^0-9]', '', 'g')) AS INTEGER) AS digit_count
  FROM m WHERE creditCardNumber IS NOT NULL)
WHERE digit_count >= 12"""

ORDER_REVENUE_HOURLY_SQL = """
SELECT orderLocation,
       date_trunc('hour', coalesce(orderDateTime, timezone('UTC', record_ts))) AS hour_start,
       count(*) AS line_count, CAST(sum(CAST(price AS BIGINT) * quantity) AS BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM order_log) WHERE orderLocation IS NOT NULL GROUP BY ALL"""

ORDER_FANOUT_SQL = _MASKED + """
SELECT 'pattern_plastic' AS output, count(*) AS rows_written FROM m WHERE starts_with(itemName, 'Plastic')
UNION ALL SELECT 'pattern_notplastic', count(*) FROM m WHERE NOT coalesce(starts_with(itemName, 'Plastic'), false)
UNION ALL SELECT 'reward', count(*) FROM m WHERE quantity > 5 AND price > 10
UNION ALL SELECT 'storage', count(*) FROM m
UNION ALL SELECT 'fraud', count(*) FROM m WHERE starts_with(upper(orderLocation), 'C')"""
