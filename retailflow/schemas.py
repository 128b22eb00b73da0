"""Schemas of the landed topics.

Every topic table starts with the same five envelope columns (where the
record came from, when it was produced, its key and whether it deletes the
key), followed by the flat payload columns of its message type.  Streams
need these schemas up front; batch reads take them from Parquet.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ENVELOPE_DDL = ("src_partition INT, src_offset BIGINT, record_ts TIMESTAMP, "
                "key STRING, tombstone BOOLEAN")

# Payload columns of each landed topic, in landed order.
PAYLOAD_DDL = {
    "inventory_log": ("item STRING, location STRING, quantity BIGINT, type STRING, "
                      "transactionTime TIMESTAMP_NTZ"),
    "order_log": ("orderId INT, orderNumber STRING, orderLocation STRING, "
                  "orderDateTime TIMESTAMP_NTZ, creditCardNumber STRING, id INT, "
                  "itemName STRING, price INT, quantity INT"),
    "feedback_log": ("feedback STRING, rating INT, location STRING, "
                     "feedbackDateTime TIMESTAMP_NTZ"),
    "flash_vote_log": "customerId STRING, itemName STRING",
    "online_order_log": ("onlineOrderNumber STRING, orderDateTime TIMESTAMP_NTZ, "
                         "totalAmount INT, username STRING"),
    "online_payment_log": ("onlineOrderNumber STRING, paymentMethod STRING, "
                           "paymentNumber STRING, paymentDateTime TIMESTAMP_NTZ"),
    "premium_user_log": "level STRING, username STRING",
    "premium_purchase_log": "item STRING, purchaseNumber STRING, username STRING",
    "color_vote_log": "color STRING, username STRING, voteDateTime TIMESTAMP_NTZ",
    "layout_vote_log": "layout STRING, username STRING, voteDateTime TIMESTAMP_NTZ",
    "promotion_log": "value STRING",
}

TOPIC_TABLES = tuple(PAYLOAD_DDL)


def topic_schema(table: str) -> StructType:
    """Full schema (envelope then payload) of a landed topic table."""
    return StructType.fromDDL(f"{ENVELOPE_DDL}, {PAYLOAD_DDL[table]}")
