"""Design votes: each user's current color and layout, their joins and tallies.

A user's current color is the color of the color-vote record with the
user's key and the greatest offset (one key lives in one partition),
whatever its times; a tombstone or null color leaves the user without one.
Layouts likewise.  The join uses the record key; values pass exactly.

Both current tables come out of one aggregation over the union of the two
topics, so the pairing needs a single shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators.latest import latest_per_key
from retailflow.operators.records import keyed, without_copies_ok
from retailflow.sources.topics import read_topic

COLORS = "color_vote_log"
LAYOUTS = "layout_vote_log"


def _current(df: DataFrame, value: str) -> DataFrame:
    rows = without_copies_ok(df, keyed(df))
    latest = latest_per_key(rows, ["key"], ["src_offset"],
                            [value, "tombstone", F.col("record_ts").alias("updated_ts")])
    return latest.where(~F.col("tombstone") & F.col(value).isNotNull()).select(
        "key", value, "updated_ts")


def current_colors(colors: DataFrame) -> DataFrame:
    """Each user's current color: key, color, updated_ts."""
    return _current(colors, "color")


def current_layouts(layouts: DataFrame) -> DataFrame:
    """Each user's current layout: key, layout, updated_ts."""
    return _current(layouts, "layout")


def current_pairs(colors: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per key: current color and current layout (either may be null)."""
    c = without_copies_ok(colors, keyed(colors)).select(
        "key", F.col("src_offset").alias("_co"), F.lit(None).cast("bigint").alias("_lo"),
        F.when(~F.col("tombstone"), F.col("color")).alias("color"),
        F.lit(None).cast("string").alias("layout"))
    lay = without_copies_ok(layouts, keyed(layouts)).select(
        "key", F.lit(None).cast("bigint").alias("_co"), F.col("src_offset").alias("_lo"),
        F.lit(None).cast("string").alias("color"),
        F.when(~F.col("tombstone"), F.col("layout")).alias("layout"))
    both = c.unionByName(lay)
    return both.groupBy("key").agg(
        F.max_by(F.struct("color"), F.col("_co"))["color"].alias("color"),
        F.max_by(F.struct("layout"), F.col("_lo"))["layout"].alias("layout"))


def votes_inner(colors: DataFrame, layouts: DataFrame) -> DataFrame:
    """Users holding both a current color and a current layout."""
    p = current_pairs(colors, layouts)
    return p.where(F.col("color").isNotNull() & F.col("layout").isNotNull())


def votes_left(colors: DataFrame, layouts: DataFrame) -> DataFrame:
    """Users with a current color, with their layout or null."""
    return current_pairs(colors, layouts).where(F.col("color").isNotNull())


def votes_outer(colors: DataFrame, layouts: DataFrame) -> DataFrame:
    """Users with a current color or layout, the other side null when missing."""
    p = current_pairs(colors, layouts)
    return p.where(F.col("color").isNotNull() | F.col("layout").isNotNull())


def tally(colors: DataFrame, layouts: DataFrame, *by: str) -> DataFrame:
    """Users per value of ``by`` among users holding both votes."""
    return (votes_inner(colors, layouts).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("voters")))


def write_vote_stages(colors: DataFrame, layouts: DataFrame, stage_dir: str) -> dict[str, str]:
    """Write the current-color and current-layout stage tables for later jobs.

    Each run replaces the stage with the current state, which applies every
    upsert and delete since the last run.
    """
    paths = {"colors": f"{stage_dir}/color_vote_current",
             "layouts": f"{stage_dir}/layout_vote_current"}
    current_colors(colors).write.mode("overwrite").parquet(paths["colors"])
    current_layouts(layouts).write.mode("overwrite").parquet(paths["layouts"])
    return paths


def pairs_from_stages(spark: SparkSession, stage_dir: str, how: str = "inner") -> DataFrame:
    """Join the stage tables on key (``inner``, ``left`` or ``full``)."""
    c = spark.read.parquet(f"{stage_dir}/color_vote_current").select("key", "color")
    lay = spark.read.parquet(f"{stage_dir}/layout_vote_current").select("key", "layout")
    return c.join(lay, "key", how).select("key", "color", "layout")


# --- queries over landed tables ---------------------------------------------

def _inputs(spark: SparkSession, root: str):
    return read_topic(spark, root, COLORS), read_topic(spark, root, LAYOUTS)


def color_vote_current(spark: SparkSession, root: str) -> DataFrame:
    """Stage table: each user's current color vote."""
    return current_colors(read_topic(spark, root, COLORS))


def layout_vote_current(spark: SparkSession, root: str) -> DataFrame:
    """Stage table: each user's current layout vote."""
    return current_layouts(read_topic(spark, root, LAYOUTS))


def design_vote_inner(spark: SparkSession, root: str) -> DataFrame:
    """Current color and layout of users who hold both."""
    return votes_inner(*_inputs(spark, root))


def design_vote_left(spark: SparkSession, root: str) -> DataFrame:
    """Current color and layout of users with a current color."""
    return votes_left(*_inputs(spark, root))


def design_vote_outer(spark: SparkSession, root: str) -> DataFrame:
    """Current color and layout of users with either one."""
    return votes_outer(*_inputs(spark, root))


def design_color_tally(spark: SparkSession, root: str) -> DataFrame:
    """Users per current color, among users with both votes."""
    return tally(*_inputs(spark, root), "color")


def design_layout_tally(spark: SparkSession, root: str) -> DataFrame:
    """Users per current layout, among users with both votes."""
    return tally(*_inputs(spark, root), "layout")


def design_pair_tally(spark: SparkSession, root: str) -> DataFrame:
    """Users per (color, layout) pair, among users with both votes."""
    return tally(*_inputs(spark, root), "color", "layout")


# --- SQL stating the expected result (DuckDB, topic tables as views) ----------

_LATEST = """(SELECT key, {v}, record_ts AS updated_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY src_offset DESC) AS rn
    FROM {t} WHERE key IS NOT NULL)
  WHERE rn = 1 AND NOT tombstone AND {v} IS NOT NULL)"""

COLOR_VOTE_CURRENT_SQL = "SELECT * FROM " + _LATEST.format(v="color", t="color_vote_log")
LAYOUT_VOTE_CURRENT_SQL = "SELECT * FROM " + _LATEST.format(v="layout", t="layout_vote_log")

_PAIRS = ("WITH c AS " + _LATEST.format(v="color", t="color_vote_log")
          + ", l AS " + _LATEST.format(v="layout", t="layout_vote_log") + "\n")

DESIGN_VOTE_INNER_SQL = _PAIRS + "SELECT c.key, color, layout FROM c JOIN l ON c.key = l.key"
DESIGN_VOTE_LEFT_SQL = _PAIRS + "SELECT c.key, color, layout FROM c LEFT JOIN l ON c.key = l.key"
DESIGN_VOTE_OUTER_SQL = _PAIRS + ("SELECT coalesce(c.key, l.key) AS key, color, layout "
                                  "FROM c FULL OUTER JOIN l ON c.key = l.key")
DESIGN_COLOR_TALLY_SQL = _PAIRS + ("SELECT color, count(*) AS voters "
                                   "FROM c JOIN l ON c.key = l.key GROUP BY color")
DESIGN_LAYOUT_TALLY_SQL = _PAIRS + ("SELECT layout, count(*) AS voters "
                                    "FROM c JOIN l ON c.key = l.key GROUP BY layout")
DESIGN_PAIR_TALLY_SQL = _PAIRS + ("SELECT color, layout, count(*) AS voters "
                                  "FROM c JOIN l ON c.key = l.key GROUP BY color, layout")
