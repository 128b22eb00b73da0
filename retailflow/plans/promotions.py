"""Promotion records: raw uppercasing, lenient code decoding and strict checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.json import code_text, decodes, encode_code, strict_failure
from retailflow.operators.records import distinct_records
from retailflow.sources.topics import read_topic

TABLE = "promotion_log"


def uppercased_text(promotions: DataFrame) -> DataFrame:
    """The whole raw value uppercased, without parsing (null stays null)."""
    rows = distinct_records(promotions, columns=["key", "value"])
    return rows.select("src_partition", "src_offset", "key", F.upper("value").alias("value"))


def _live(promotions: DataFrame) -> DataFrame:
    return distinct_records(promotions, ~F.col("tombstone") & F.col("value").isNotNull(),
                            ["key", "value"])


def uppercased_codes(promotions: DataFrame) -> DataFrame:
    """Decoded records with the code uppercased and re-encoded."""
    rows = _live(promotions).where(decodes(F.col("value")))
    code = F.upper(code_text(F.col("value")))
    return rows.select("src_partition", "src_offset", "key", code.alias("promotionCode"),
                       encode_code(code).alias("value"))


def quarantined(promotions: DataFrame) -> DataFrame:
    """Records that do not decode, with their raw value."""
    rows = _live(promotions).where(~decodes(F.col("value")))
    return rows.select("src_partition", "src_offset", "key", "value")


def strict_failures(promotions: DataFrame) -> DataFrame:
    """Records failing the strict schema, with the reason."""
    rows = _live(promotions).withColumn("reason", strict_failure(F.col("value")))
    return (rows.where(F.col("reason").isNotNull())
            .select("src_partition", "src_offset", "key", "value", "reason"))


def assert_strict(promotions: DataFrame) -> None:
    """Fail the run when any record fails strict decoding."""
    bad = strict_failures(promotions).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"promotion record {r.src_partition}/{r.src_offset} fails strict "
                         f"decoding: {r.reason}")


# --- queries over landed tables ---------------------------------------------

def promotion_upper_text(spark: SparkSession, root: str) -> DataFrame:
    """Every promotion record's raw text uppercased."""
    return uppercased_text(read_topic(spark, root, TABLE))


def promotion_upper_code(spark: SparkSession, root: str) -> DataFrame:
    """Decoded promotions with the code uppercased and re-encoded."""
    return uppercased_codes(read_topic(spark, root, TABLE))


def promotion_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Promotion records that do not decode."""
    return quarantined(read_topic(spark, root, TABLE))


def promotion_strict_check(spark: SparkSession, root: str) -> DataFrame:
    """Promotion records failing the strict schema, with the reason."""
    return strict_failures(read_topic(spark, root, TABLE))
