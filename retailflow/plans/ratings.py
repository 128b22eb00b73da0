"""Running rating statistics per store location.

Within a location, feedback is ordered by ``(record_ts, src_partition,
src_offset)``; every rating counts, including 0, negative and above 5.
Each record gets its location's mean (and histogram) over all records up
to and including it.  Locations are few and one holds a large share of the
feedback, so the running values are computed in buckets of record time
(see ``operators.running``) rather than in one window per location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.time import bucket_index
from retailflow.operators.records import distinct_records
from retailflow.operators.running import running_histogram, running_sums
from retailflow.sources.topics import read_topic

TABLE = "feedback_log"
ORDER = ["record_ts", "src_partition", "src_offset"]
BUCKET_SECONDS = 3600


def half_up_one_decimal(x: Column) -> Column:
    """Round to one decimal, halves toward positive infinity."""
    return F.floor(x * 10 + F.lit(0.5)) / 10


def located(feedback: DataFrame,
            columns: tuple[str, ...] = ("key", "location", "record_ts", "rating")) -> DataFrame:
    """Distinct feedback records with a location, restricted to ``columns``."""
    return distinct_records(feedback, F.col("location").isNotNull(), columns)


def _located_rows(feedback: DataFrame) -> DataFrame:
    """Feedback with a location, copies not yet removed (the running step drops them)."""
    return feedback.where(F.col("location").isNotNull()).select(
        "src_partition", "src_offset", "key", "location", "record_ts",
        F.col("rating").cast("bigint").alias("rating"))


def rating_counts(feedback: DataFrame) -> DataFrame:
    """Records per location and rating: what later records need to know of these."""
    return located(feedback, ("location", "rating")).groupBy(
        "location", F.col("rating").cast("bigint").alias("rating")).agg(F.count(F.lit(1)).alias("records"))


def _with_earlier(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Add ``_before``: the location's earlier ``rating_counts`` as a map, empty if none.

    The map has an entry per distinct rating and the table a row per location.
    """
    empty = F.create_map().cast("map<bigint,bigint>")
    maps = earlier.groupBy("location").agg(F.map_from_entries(
        F.collect_list(F.struct("rating", "records"))).alias("_before"))
    return rows.join(maps, "location", "left").withColumn("_before", F.coalesce("_before", empty))


def _before(of: str) -> Column:
    """Number (``records``) or sum (``ratings``) of all earlier ratings."""
    return F.aggregate(F.map_entries("_before"), F.lit(0).cast("bigint"), lambda total, e: total + (
        e["value"] if of == "records" else e["key"] * e["value"]))


def running_average(feedback: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                    earlier: DataFrame | None = None) -> DataFrame:
    """Per record, the location's mean rating so far (unrounded).

    ``earlier`` has the ``rating_counts`` of records that came before all these.
    """
    rows = _located_rows(feedback)
    out = running_sums(rows, ["location"], ORDER, bucket_index("record_ts", bucket_seconds),
                       {"_n": F.lit(1), "_s": F.col("rating")}, drop_copies=True)
    if earlier is not None:
        out = _with_earlier(out, earlier).withColumns({
            "_n": F.col("_n") + _before("records"), "_s": F.col("_s") + _before("ratings")})
    return out.select("src_partition", "src_offset", "key", "location",
                      (F.col("_s") / F.col("_n")).cast("double").alias("averageRating"))


def running_rating_histogram(feedback: DataFrame, bucket_seconds: int = BUCKET_SECONDS,
                             earlier: DataFrame | None = None) -> DataFrame:
    """Per record, the location's rating histogram so far and its mean to one decimal.

    ``earlier`` has the ``rating_counts`` of records that came before all these.
    """
    rows = _located_rows(feedback)
    out = running_histogram(rows, ["location"], ORDER, bucket_index("record_ts", bucket_seconds),
                            "rating", ["src_partition", "src_offset", "key"], drop_copies=True)
    counts = F.map_from_arrays("hist_keys", "hist_counts")
    if earlier is not None:
        zero = F.lit(0).cast("bigint")
        out = _with_earlier(out, earlier).withColumns({
            "run_count": F.col("run_count") + _before("records"), "run_sum": F.col("run_sum") + _before("ratings")})
        counts = F.map_zip_with(counts, "_before", lambda _, now, before: F.coalesce(now, zero) + F.coalesce(
            before, zero))
    mean = (F.col("run_sum") / F.col("run_count")).cast("double")
    return out.select("src_partition", "src_offset", "key", "location",
                      half_up_one_decimal(mean).alias("averageRating"),
                      counts.cast("map<int,bigint>").alias("ratingCountMap"))


def final_by_location(feedback: DataFrame) -> DataFrame:
    """Count, sum, mean and histogram of all ratings per location."""
    rows = located(feedback, ("location", "rating"))
    per_value = rows.groupBy("location", "rating").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("location").agg(
        F.sum("_n").cast("bigint").alias("rating_count"),
        F.sum(F.col("rating").cast("bigint") * F.col("_n")).cast("bigint").alias("rating_sum"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("rating", "_n"))))
        .alias("ratingCountMap"))
        .select("location", "rating_count", "rating_sum",
                (F.col("rating_sum") / F.col("rating_count")).cast("double").alias("averageRating"),
                "ratingCountMap"))


def histogram_text(m: Column) -> Column:
    """A rating map as text sorted by rating, e.g. ``{4:3, 5:1}``."""
    entries = F.array_sort(F.map_entries(m))
    parts = F.transform(entries, lambda e: F.concat(e["key"].cast("string"), F.lit(":"),
                                                    e["value"].cast("string")))
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


# --- queries over landed tables ---------------------------------------------

def rating_running_average(spark: SparkSession, root: str) -> DataFrame:
    """Running mean rating of the location, per feedback record."""
    return running_average(read_topic(spark, root, TABLE))


def rating_running_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Running rating histogram and rounded mean of the location, per record."""
    return running_rating_histogram(read_topic(spark, root, TABLE))


def rating_final_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Final rating count, sum, mean and histogram per location."""
    return final_by_location(read_topic(spark, root, TABLE))


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

RATING_RUNNING_AVERAGE_SQL = """
SELECT src_partition, src_offset, key, location,
       CAST(sum(rating) OVER w AS DOUBLE) / count(*) OVER w AS averageRating
FROM (SELECT DISTINCT * FROM feedback_log WHERE location IS NOT NULL)
WINDOW w AS (PARTITION BY location ORDER BY record_ts, src_partition, src_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
