"""Feedback sentiment words: extraction, routing and counts.

A word occurrence is a token of the lowercased feedback, split at ASCII
whitespace, that equals one of the good words (happy, good, helpful) or bad
words (angry, sad, bad).  Every occurrence counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.text import BAD_WORDS, GOOD_WORDS, sentiment_of, word_matches
from retailflow.functions.time import wall_clock_hour
from retailflow.operators.records import distinct_records
from retailflow.sources.topics import read_topic

TABLE = "feedback_log"


def word_occurrences(feedback: DataFrame, words: tuple[str, ...] = GOOD_WORDS + BAD_WORDS,
                     keep: tuple[str, ...] = ("src_partition", "src_offset", "key", "location")
                     ) -> DataFrame:
    """One row per matching token, with ``word`` and ``sentiment``."""
    rows = distinct_records(feedback, F.col("feedback").isNotNull(), [*keep, "feedback"])
    return (rows.select(*keep, F.explode(word_matches("feedback", words)).alias("word"))
            .withColumn("sentiment", sentiment_of("word")))


def good_word_rows(feedback: DataFrame) -> DataFrame:
    """Good-word occurrences under the record key."""
    occ = word_occurrences(feedback, GOOD_WORDS)
    return occ.select("src_partition", "src_offset", "key", "word")


def good_words_located(feedback: DataFrame) -> DataFrame:
    """Good-word occurrences under the feedback location."""
    return word_occurrences(feedback, GOOD_WORDS).select("src_partition", "src_offset",
                                                         "location", "word")


def sentiment_rows(feedback: DataFrame) -> DataFrame:
    """Good and bad word occurrences with location and sentiment."""
    return word_occurrences(feedback).select("src_partition", "src_offset", "location", "word",
                                             "sentiment")


def counts_by_location(feedback: DataFrame) -> DataFrame:
    """Word occurrences per (sentiment, location), null locations dropped."""
    occ = word_occurrences(feedback.where(F.col("location").isNotNull()))
    return occ.groupBy("sentiment", "location").agg(F.count(F.lit(1)).alias("word_count"))


def counts_by_word(feedback: DataFrame) -> DataFrame:
    """Occurrences per (sentiment, word)."""
    occ = word_occurrences(feedback, keep=("src_partition", "src_offset"))
    return occ.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("word_count"))


def hourly_counts_by_location(feedback: DataFrame) -> DataFrame:
    """Occurrences per (location, sentiment, wall-clock hour)."""
    occ = word_occurrences(feedback.where(F.col("location").isNotNull()),
                           keep=("src_partition", "src_offset", "location", "feedbackDateTime",
                                 "record_ts"))
    return (occ.groupBy("location", "sentiment",
                        wall_clock_hour("feedbackDateTime").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("word_count")))


def write_by_sentiment(df: DataFrame, out_dir: str) -> None:
    """Write good and bad rows to separate outputs (``sentiment=good|bad``)."""
    df.write.mode("overwrite").partitionBy("sentiment").parquet(out_dir)


# --- queries over landed tables ---------------------------------------------

def good_words(spark: SparkSession, root: str) -> DataFrame:
    """Every good-word occurrence under the record's original key."""
    return good_word_rows(read_topic(spark, root, TABLE))


def good_words_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Every good-word occurrence keyed by the feedback's location."""
    return good_words_located(read_topic(spark, root, TABLE))


def sentiment_words(spark: SparkSession, root: str) -> DataFrame:
    """Good and bad word occurrences keyed by location, with their route."""
    return sentiment_rows(read_topic(spark, root, TABLE))


def sentiment_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Good and bad word occurrences per location."""
    return counts_by_location(read_topic(spark, root, TABLE))


def sentiment_by_word(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each good and bad word."""
    return counts_by_word(read_topic(spark, root, TABLE))


def sentiment_hourly_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Good and bad word occurrences per location and wall-clock hour."""
    return hourly_counts_by_location(read_topic(spark, root, TABLE))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_OCCURRENCES = """WITH r AS (SELECT DISTINCT * FROM feedback_log WHERE feedback IS NOT NULL),
t AS (SELECT src_partition, src_offset, key, location, feedbackDateTime, record_ts,
             unnest(regexp_split_to_array(lower(feedback), '[ \\t\\n\\r\\v\\f]+')) AS word FROM r),
o AS (SELECT *, CASE WHEN word IN ('happy', 'good', 'helpful') THEN 'good' ELSE 'bad' END AS sentiment
      FROM t WHERE word IN ('happy', 'good', 'helpful', 'angry', 'sad', 'bad'))
"""

GOOD_WORDS_SQL = _OCCURRENCES + """
SELECT src_partition, src_offset, key, word FROM o WHERE sentiment = 'good'"""

GOOD_WORDS_BY_LOCATION_SQL = _OCCURRENCES + """
SELECT src_partition, src_offset, location, word FROM o WHERE sentiment = 'good'"""

SENTIMENT_WORDS_SQL = _OCCURRENCES + """
SELECT src_partition, src_offset, location, word, sentiment FROM o"""

SENTIMENT_BY_LOCATION_SQL = _OCCURRENCES + """
SELECT sentiment, location, count(*) AS word_count FROM o WHERE location IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_WORD_SQL = _OCCURRENCES + """
SELECT sentiment, word, count(*) AS word_count FROM o GROUP BY ALL"""

SENTIMENT_HOURLY_BY_LOCATION_SQL = _OCCURRENCES + """
SELECT location, sentiment,
       date_trunc('hour', coalesce(feedbackDateTime, timezone('UTC', record_ts))) AS hour_start,
       count(*) AS word_count
FROM o WHERE location IS NOT NULL GROUP BY ALL"""
