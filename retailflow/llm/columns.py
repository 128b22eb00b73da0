"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECES = 1000


def spare_name(df: DataFrame, base: str) -> str:
    """A column name that no column of ``df`` has (Spark ignores case in names)."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def join_spread(rows: DataFrame, known: DataFrame, key: str, uses: str, spread: Column) -> DataFrame:
    """Add what is ``known`` of each row's ``key``, without one task for a frequent key.

    ``known`` has each key once and in ``uses`` how many of the rows have it.  A key
    with more than a thousandth of the rows is dealt out by ``spread``, which should
    differ from row to row, and its entry is repeated as often.  There are fewer than
    a thousand such keys, so their list is small enough to broadcast.
    """
    total = known.agg(F.sum(uses)).first()[0] or 1
    pieces = F.ceil(F.col(uses) * PIECES / F.lit(total)).cast("int")
    often, piece = spare_name(rows, "pieces"), spare_name(rows, "piece")
    frequent = known.where(pieces > 1).select(key, pieces.alias(often))
    dealt = rows.withColumn(piece, spread).join(F.broadcast(frequent), key, "left").withColumn(
        piece, F.pmod(F.col(piece), F.coalesce(often, F.lit(1))).cast("int")).drop(often)
    repeated = known.withColumn(piece, F.explode(F.sequence(F.lit(0), F.greatest(pieces, F.lit(1)) - 1)))
    return dealt.join(repeated.drop(uses), [key, piece]).drop(piece)
