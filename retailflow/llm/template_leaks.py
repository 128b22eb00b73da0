"""Benchmark items inside documents, also with their numbers, names or units changed.

Texts are brought to a template: numbers, names in mid-sentence and units after a
number become typed placeholders, letters are lower case, punctuation goes.  Runs
of template words are hashed into windows, and both sides meet in a hash join.  A
document that holds half an item in one piece, or ``RUN`` words of it, always meets
it: where only every n-th window of a document is hashed, windows are n - 1 words
shorter than that piece, so one of them lies inside it wherever it starts.

Each meeting says where in the document the item would lie.  There, word by word,
the item counts as leaked if half of its template is found, but at least ``WINDOW``
words, or ``LONG_RUN`` words.
What stands in the placeholders must be consistent: a re-worded question replaces
the same value by the same other value everywhere, while text that only looks
alike does not.

Documents are joined by a hash of their text, so null, repeated or reused ids do
no harm, and copies are checked once.  Null and empty texts hold no item.
Half an item of fewer than ``SHORTEST`` words, or one with other values, occurs in
any text.  Such items leak only word for word, apart from case and punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from .columns import read_table, spare_name

RUN = 8
WINDOW = 5
SHORTEST = 8
LONG_RUN = 13
NUMBER, NAME, UNIT = "0", "@name", "@unit"
UNITS = ("mm|cm|km|m|inch|inches|ft|feet|miles?|yards?|mg|g|kg|lbs?|pounds?|tons?|ml|l|liters?|litres?"
         "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|kmh|mph")


def template(text: Column) -> Column:
    """Template words of a text; as many as the text has words, in the same order."""
    named = F.regexp_replace(text, r"[A-Z](?<=[a-z,;] [A-Z])[a-z]+", NAME)
    counted = F.regexp_replace(named, r"[0-9][0-9.,:/-]*", NUMBER)
    measured = F.regexp_replace(counted, rf"(?<=0 )(?:{UNITS})\b", UNIT)
    valued = F.when(text.rlike("[0-9]"), measured).otherwise(named)
    return words(_bare(F.lower(valued)))


def words(text: Column) -> Column:
    return F.split(text, r"[ \t\n\x0B\f\r]+")


def text_key(text: Column) -> Column:
    """Identifies a text by two hashes of 64 bits."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def windows(template_words: str, size: Column | int, stride: int) -> Column:
    """Hash and place of a run of ``size`` words at each ``stride``-th word."""
    last = F.size(template_words) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(stride)),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(template_words, i + 1, size)).alias(
            "window"))))


def benchmark_items(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """Each item with its words, its template, the run that must meet and the size of its windows."""
    trimmed = F.regexp_replace(F.col(text), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    items = benchmark.select(F.col(item).alias("item"), words(trimmed).alias("item_words"),
                             template(trimmed).alias("item_template"))
    return items.where(F.size("item_words") >= SHORTEST).withColumn(
        "run", F.least(F.lit(RUN), F.floor(F.size("item_words") / 2).cast("int"))).withColumn(
        "size", F.least(F.lit(WINDOW), "run")).distinct()


def plain_words(text: Column) -> Column:
    """Words in lower case, without the punctuation around them; null if there are none."""
    bare = F.trim(F.regexp_replace(F.regexp_replace(
        F.lower(text), r"(?<![^ \t-\r])[.,;:!?\"'()¿¡]+|[.,;:!?\"'()]+(?![^ \t-\r])", ""), r"[ \t-\r]+", " "))
    return F.when(bare != "", F.split(bare, " "))


def find_short_leaks(docs: DataFrame, benchmark: DataFrame, text: str, item: str,
                     item_text: str, folder: str) -> DataFrame | None:
    """Texts with the short items they hold word for word; None if no item is short."""
    spark = docs.sparkSession
    trimmed = F.regexp_replace(F.col(item_text), r"^[ \t-\r]+|[ \t-\r]+$", "")
    benchmark.where(F.size(words(trimmed)) < SHORTEST).select(
        F.col(item).alias("item"), plain_words(F.col(item_text)).alias("w")).where("w is not null").select(
        "item", F.size("w").alias("size"), F.xxhash64("w").alias("window")).distinct().write.parquet(
        f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    sizes = [row[0] for row in short.select("size").distinct().collect()]  # each below SHORTEST
    if not sizes:
        return None
    runs = F.flatten(F.array_compact(F.array(*[F.transform(windows("w", size, 1), lambda run: F.struct(
        F.lit(size).alias("size"), run["window"].alias("window"))) for size in sizes])))
    return docs.select(text_key(F.col(text)).alias("key"), plain_words(F.col(text)).alias("w")).select(
        "key", F.inline(runs)).join(short, ["size", "window"]).select(
        "key", "item", F.lit(1.0).alias("coverage"), F.lit(False).alias("changed")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """Texts (``key``, as ``text_key`` gives it) with the items leaked into them.

    ``coverage`` is the share of the item's words that the text holds in their
    places, and ``changed`` tells whether numbers, names or units differ.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "template_leaks")
    # As tables, the small sides have a known size, from which Spark picks the join.
    benchmark_items(benchmark, item, item_text).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    items.select("item", F.xxhash64("item_words").alias("item_key"), F.inline(
        windows("item_template", F.col("size"), 1))).write.parquet(f"{folder}/windows")
    item_windows = spark.read.parquet(f"{folder}/windows")
    # At most two sizes, each with the widest stride that leaves a window in every such run.
    strides = {size: run - size + 1 for size, run in items.groupBy("size").agg(F.min("run")).collect()}

    own = docs.select(text_key(F.col(text)).alias("key"), template(F.col(text)).alias("t"))
    found = [windows("t", size, stride) for size, stride in (strides or {WINDOW: 1}).items()]
    runs = F.flatten(F.array_compact(F.array(*found))) if len(found) > 1 else found[0]
    met = own.select("key", F.inline(runs)).join(item_windows.select(
        "window", "item", "item_key", F.col("at").alias("item_at")), "window")
    met.select("key", "item", "item_key", (F.col("at") - F.col("item_at")).alias("offset")).distinct(
        ).write.parquet(f"{folder}/met")
    places = spark.read.parquet(f"{folder}/met").join(items.withColumn(
        "item_key", F.xxhash64("item_words")).drop("item", "run", "size").distinct(), "item_key")

    placed = docs.select(text_key(F.col(text)).alias("key"), F.col(text).alias("t")).join(
        places, "key").select(
        "key", "item", "item_words", "item_template", "offset", words(F.col("t")).alias("doc_words"),
        template(F.col("t")).alias("doc_template"))
    # The stretch of the document where the item would lie, cut where either one ends.
    skipped = F.greatest(F.lit(0), -F.col("offset"))
    length = F.size("item_words") - skipped
    at_item = lambda name: F.slice(name, skipped + 1, length)
    at_doc = lambda name: F.slice(name, F.col("offset") + skipped + 1, length)
    same = F.filter(F.arrays_zip(
        at_item("item_template").alias("slot"), at_item("item_words").alias("old"),
        at_doc("doc_template").alias("found"), at_doc("doc_words").alias("new")),
        lambda w: w["slot"] == w["found"])
    compared = placed.select("key", "item", F.size("item_words").alias("length"), same.alias("same"))
    slots = F.array_distinct(F.transform(F.filter("same", lambda w: w["slot"].isin(
        NUMBER, NAME, UNIT)), lambda w: F.struct(w["slot"], _bare(w["old"]).alias("old"),
                                                 _bare(w["new"]).alias("new"))))
    leaks = compared.withColumn("slots", slots).where(
        (F.size("same") >= F.greatest(F.lit(WINDOW), F.col("length") / 2))
        | (F.size("same") >= LONG_RUN)).where(
        F.size("slots") == F.size(F.array_distinct(F.transform(
            "slots", lambda s: F.struct(s["slot"], s["old"]))))).groupBy("key", "item").agg(
        F.max(F.size("same") / F.col("length")).alias("coverage"),
        F.min(F.exists("slots", lambda s: s["old"] != s["new"])).alias("changed"))
    short = find_short_leaks(docs, benchmark, text, item, item_text, folder)
    return leaks if short is None else leaks.union(short).groupBy("key", "item").agg(
        F.max("coverage").alias("coverage"), F.min("changed").alias("changed"))


def _bare(word: Column) -> Column:
    return F.translate(word, ".,;:!?\"'()", "")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item."""
    key = spare_name(docs, "leak_key")
    leaked = find_leaks(docs, benchmark, text).select(F.col("key").alias(key)).distinct()
    return docs.withColumn(key, text_key(F.col(text))).join(leaked, key, "left_anti").drop(key)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, root, "benchmark"))
    return docs.select("doc_id", text_key(F.col("text")).alias("key")).join(leaks, "key").select(
        "doc_id", F.col("item").alias("item_id"), "coverage", "changed")
