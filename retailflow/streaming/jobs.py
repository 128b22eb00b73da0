"""The continuous jobs.

Every job has the form ``job(spark, root, run_dir=None, max_files_per_trigger=None)``:
it streams the landed topic files below ``root`` into outputs below
``run_dir`` (checkpoints in ``run_dir/checkpoint``), processes all input
available now, and returns the job's output table as a DataFrame.  Calling
it again with the same ``run_dir`` resumes from the checkpoint and only
processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from retailflow.functions.time import event_time
from retailflow.operators.windows import window_sum
from retailflow.operators.records import RECORD_ID, distinct_records, is_distinct, keyed
from retailflow.plans import design, feedback, inventory, orders, payments, premium, promotions
from retailflow.session import run_folder, ship_package
from retailflow.sources.published import DELETED, Outputs, latest
from retailflow.sources.sinks import (append_batches, read_appended, read_upserts,
                                      upsert_batches)
from retailflow.sources.topics import as_distinct, stream_topic
from retailflow.streaming import state as st
from retailflow.streaming.runner import run_available

# Lateness: windows accept records up to 23 hours behind the greatest event
# time (watermark delay = grace + window length); joins accept 22 hours.
WINDOW_WATERMARK_DELAY = "24 hours"
PAYMENT_GRACE = "22 hours"

WINDOW_KEYS = ["key", "window_start", "window_end"]


def run_dirs(spark: SparkSession, name: str, run_dir: str | None) -> tuple[str, str]:
    ship_package(spark)
    run_dir = run_dir or run_folder(spark, name)
    return run_dir, f"{run_dir}/checkpoint"


def source(spark, root, table, max_files):
    """The topic's records, each once, flagged distinct for the transformations.

    Copies are removed with checkpointed state keyed by the record id.  That
    state never expires, so the result is exact however late a copy arrives.
    A stream over merged copies (``landing.topic_dedup_merge``) needs none.
    """
    src = stream_topic(spark, root, table, max_files)
    return src if is_distinct(src) else as_distinct(src.dropDuplicates(list(RECORD_ID)))


def _source_with_copies(spark, root, table, max_files):
    """The topic's rows for jobs that keep the latest value per key.

    A copy ties with its original there and changes nothing, so the rows pass
    for distinct and no state is spent on removing copies.
    """
    return as_distinct(stream_topic(spark, root, table, max_files))


def _raw_source(spark, root, table, max_files):
    return stream_topic(spark, root, table, max_files)


# --- stateless outputs: one row per record ---------------------------------

def promotion_upper_text_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw promotion text uppercased as records arrive; each record written once."""
    run_dir, ckpt = run_dirs(spark, "promotion_upper_text_stream", run_dir)
    rows = promotions.uppercased_text(source(spark, root, promotions.TABLE, max_files_per_trigger))
    run_available(rows, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", rows.schema)


def promotion_upper_code_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Promotion codes decoded, uppercased and re-encoded as records arrive.

    Records that do not decode go to the output ``quarantine`` with their raw
    value and never stop the stream.
    """
    run_dir, ckpt = run_dirs(spark, "promotion_upper_code_stream", run_dir)
    src = source(spark, root, promotions.TABLE, max_files_per_trigger)
    live = distinct_records(src, ~F.col("tombstone") & F.col("value").isNotNull())
    outputs = Outputs(spark, run_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Copies were dropped upstream with checkpointed state.
        batch = as_distinct(batch).persist()
        outputs.publish(batch_id, {"output": promotions.uppercased_codes(batch),
                                   "quarantine": promotions.quarantined(batch)})
        batch.unpersist()

    run_available(live, sink, ckpt)
    return outputs.read("output", promotions.uppercased_codes(as_distinct(live)).schema)


def order_fanout_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders read once per micro-batch, masked, and fed to the five outputs.

    Returns the row count of each output after all input is processed.
    """
    run_dir, ckpt = run_dirs(spark, "order_fanout_stream", run_dir)
    masked = orders.masked_orders(source(spark, root, orders.TABLE, max_files_per_trigger))
    outputs = Outputs(spark, run_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.count()  # compute the micro-batch once; the writes below read the cache
        outputs.publish(batch_id, {name: view(batch) for name, view in orders.FANOUT_OUTPUTS.items()})
        batch.unpersist()

    run_available(masked, sink, ckpt)
    return orders.output_counts({name: outputs.read(name, view(masked).schema)
                                 for name, view in orders.FANOUT_OUTPUTS.items()})


def orders_masked_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines passed on as they arrive, with the card number masked first."""
    run_dir, ckpt = run_dirs(spark, "orders_masked_stream", run_dir)
    masked = orders.masked_view(orders.masked_orders(source(spark, root, orders.TABLE, max_files_per_trigger)))
    run_available(masked, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", masked.schema)


def fraud_log_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                     max_files_per_trigger: int | None = None, log_dir: str | None = None) -> DataFrame:
    """Suspicious order lines entered into the fraud log as they arrive, each once.

    The log itself tells which records it has, so the stream keeps no state, and runs
    that share a ``log_dir`` share its entries.
    """
    run_dir, ckpt = run_dirs(spark, "fraud_log_stream", run_dir)
    log_dir = log_dir or f"{run_dir}/fraud_log"

    def sink(batch: DataFrame, batch_id: int) -> None:
        orders.log_fraud(orders.masked_orders(as_distinct(batch)), log_dir)

    run_available(_raw_source(spark, root, orders.TABLE, max_files_per_trigger), sink, ckpt)
    return orders.read_fraud_log(spark, log_dir)


def sentiment_words_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Good and bad words of arriving feedback, in the separate outputs ``good`` and ``bad``."""
    run_dir, ckpt = run_dirs(spark, "sentiment_words_stream", run_dir)
    words = feedback.sentiment_rows(source(spark, root, feedback.TABLE, max_files_per_trigger))
    outputs, kinds = Outputs(spark, run_dir), ("good", "bad")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        outputs.publish(batch_id, {kind: batch.where(F.col("sentiment") == kind) for kind in kinds})
        batch.unpersist()

    run_available(words, sink, ckpt)
    good, bad = (outputs.read(kind, words.schema) for kind in kinds)
    return good.unionByName(bad)


# --- running aggregates and totals -----------------------------------------

def sentiment_by_location_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Good and bad word counts per location, updated each micro-batch."""
    run_dir, ckpt = run_dirs(spark, "sentiment_by_location_stream", run_dir)
    src = source(spark, root, feedback.TABLE, max_files_per_trigger)
    counts = feedback.counts_by_location(src)
    run_available(counts, upsert_batches(f"{run_dir}/output", ["sentiment", "location"]), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["sentiment", "location"], counts.schema)


def sentiment_by_word_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Count of each good and bad word, kept in the separate outputs ``good`` and ``bad``."""
    run_dir, ckpt = run_dirs(spark, "sentiment_by_word_stream", run_dir)
    counts = feedback.counts_by_word(source(spark, root, feedback.TABLE, max_files_per_trigger))
    keys, kinds = ["sentiment", "word"], ("good", "bad")
    outputs = Outputs(spark, run_dir, {kind: latest(*keys) for kind in kinds})
    marked = counts.withColumn(DELETED, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        outputs.publish(batch_id, {kind: batch.where(F.col("sentiment") == kind) for kind in kinds})
        batch.unpersist()

    run_available(marked, sink, ckpt, "update")
    good, bad = (outputs.read(kind, marked.schema) for kind in kinds)
    return good.unionByName(bad)


def inventory_gross_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Quantity moved per item key, whatever the movement type; state never expires."""
    run_dir, ckpt = run_dirs(spark, "inventory_gross_stream", run_dir)
    totals = inventory.gross_stock(source(spark, root, inventory.TABLE, max_files_per_trigger))
    run_available(totals, upsert_batches(f"{run_dir}/output", ["key"]), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["key"], totals.schema)


def inventory_event_time_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                max_files_per_trigger: int | None = None,
                                zone: str = "UTC") -> DataFrame:
    """Every arriving stock movement re-stamped with its event time, written once."""
    run_dir, ckpt = run_dirs(spark, "inventory_event_time_stream", run_dir)
    rows = inventory.restamped(source(spark, root, inventory.TABLE, max_files_per_trigger), zone)
    run_available(rows, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", rows.schema)


def inventory_net_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Net stock per item key, updated each micro-batch; state never expires."""
    run_dir, ckpt = run_dirs(spark, "inventory_net_stream", run_dir)
    totals = inventory.net_stock(source(spark, root, inventory.TABLE, max_files_per_trigger))
    run_available(totals, upsert_batches(f"{run_dir}/output", ["key"]), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["key"], totals.schema)


def _windowed_inventory(src: DataFrame, slide: str | None) -> DataFrame:
    """Windowed net stock with 23 hours of lateness and bounded state.

    The watermark runs on event time with a 24-hour delay: the grace period
    plus the one-hour window, so a record is dropped only when its event
    time is more than 24 hours behind the greatest one seen, which puts its
    window end more than 23 hours behind.  Copies are removed per record
    under the same watermark, then native event-time windows are summed;
    both kinds of state are discarded once the watermark passes them.
    """
    rows = (src.where(keyed(src))
            .select(*RECORD_ID, "key", inventory.signed_quantity().alias("signed"),
                    event_time("transactionTime").alias("event_ts"))
            .withWatermark("event_ts", WINDOW_WATERMARK_DELAY)
            .dropDuplicatesWithinWatermark(list(RECORD_ID)))
    return window_sum(rows, ["key"], "event_ts", F.col("signed"), "1 hour", slide,
                      out="net_quantity").withColumn("net_quantity",
                                                     F.col("net_quantity").cast("bigint"))


def inventory_tumbling_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly net stock per item key, tolerating 23 hours of lateness."""
    run_dir, ckpt = run_dirs(spark, "inventory_tumbling_stream", run_dir)
    totals = _windowed_inventory(_raw_source(spark, root, inventory.TABLE, max_files_per_trigger),
                                 None)
    run_available(totals, upsert_batches(f"{run_dir}/output", WINDOW_KEYS), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", WINDOW_KEYS, totals.schema)


def inventory_hopping_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Net stock per item key over 1-hour windows every 20 minutes, 23 hours of lateness."""
    run_dir, ckpt = run_dirs(spark, "inventory_hopping_stream", run_dir)
    totals = _windowed_inventory(_raw_source(spark, root, inventory.TABLE, max_files_per_trigger),
                                 "20 minutes")
    run_available(totals, upsert_batches(f"{run_dir}/output", WINDOW_KEYS), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", WINDOW_KEYS, totals.schema)


# --- retracting tallies and current tables ----------------------------------

def _flash_tally(spark, root, name, run_dir, max_files, where: Column | None = None) -> DataFrame:
    from retailflow.plans import flashsale
    run_dir, ckpt = run_dirs(spark, name, run_dir)
    src = _source_with_copies(spark, root, flashsale.TABLE, max_files)
    votes = flashsale.counted_votes(src if where is None else src.where(where))
    votes = votes.select("customerId", "itemName", "src_partition", "src_offset",
                         F.unix_micros("record_ts").alias("ts_us"))
    deltas = votes.groupBy("customerId").applyInPandasWithState(
        st.vote_delta_fn, st.VOTE_DELTA_OUT, st.VOTE_STATE, "append", GroupStateTimeout.NoTimeout)
    tally = deltas.groupBy("itemName").agg(F.sum("delta").cast("bigint").alias("votes"))
    run_available(tally, upsert_batches(f"{run_dir}/output", ["itemName"]), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["itemName"], tally.schema)


def flash_vote_tally_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current voters per flash-sale item, retracting a customer's old vote."""
    return _flash_tally(spark, root, "flash_vote_tally_stream", run_dir, max_files_per_trigger)


def flash_vote_tally_timed_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Current voters per item over votes cast inside the sale window."""
    from retailflow.plans import flashsale
    return _flash_tally(spark, root, "flash_vote_tally_timed_stream", run_dir, max_files_per_trigger,
                        flashsale.in_sale())


def _design_sides(spark, root, max_files) -> DataFrame:
    colors = _source_with_copies(spark, root, design.COLORS, max_files)
    layouts = _source_with_copies(spark, root, design.LAYOUTS, max_files)
    c = distinct_records(colors, keyed(colors)).select(
        "key", F.lit("color").alias("side"), "src_offset",
        F.when(~F.col("tombstone"), F.col("color")).alias("value"))
    lay = distinct_records(layouts, keyed(layouts)).select(
        "key", F.lit("layout").alias("side"), "src_offset",
        F.when(~F.col("tombstone"), F.col("layout")).alias("value"))
    return c.unionByName(lay)


def _design_pairs(spark, root, name, run_dir, max_files, gone: Column) -> DataFrame:
    """Current color and layout per key, upserted, and deleted where ``gone`` holds."""
    run_dir, ckpt = run_dirs(spark, name, run_dir)
    sides = _design_sides(spark, root, max_files)

    def current(side: str) -> Column:
        offset = F.when(F.col("side") == side, F.col("src_offset"))
        return F.max_by(F.struct("value"), offset)["value"].alias(side)

    pairs = sides.groupBy("key").agg(current("color"), current("layout")).withColumn("_gone", gone)
    run_available(pairs, upsert_batches(f"{run_dir}/output", ["key"], deleted="_gone"), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["key"],
                        pairs.withColumnRenamed("_gone", "_deleted").schema)


def design_vote_inner_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Current color and layout of users who hold both, upserted and deleted per micro-batch."""
    return _design_pairs(spark, root, "design_vote_inner_stream", run_dir, max_files_per_trigger,
                         F.col("color").isNull() | F.col("layout").isNull())


def design_vote_left_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current color and layout of users with a current color."""
    return _design_pairs(spark, root, "design_vote_left_stream", run_dir, max_files_per_trigger,
                         F.col("color").isNull())


def design_vote_outer_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's current color and layout, upserted and deleted per micro-batch."""
    return _design_pairs(spark, root, "design_vote_outer_stream", run_dir, max_files_per_trigger,
                         F.col("color").isNull() & F.col("layout").isNull())


def _current_value_stream(spark, root, table, value, name, run_dir, max_files, keep=None):
    """Latest ``value`` per key by offset, upserted, and deleted when the latest
    record is a tombstone, has no value, or fails ``keep`` (a function of the
    value column)."""
    run_dir, ckpt = run_dirs(spark, name, run_dir)
    src = _source_with_copies(spark, root, table, max_files)
    rows = distinct_records(src, keyed(src))
    latest = rows.groupBy("key").agg(F.max_by(
        F.struct(value, "tombstone", F.col("record_ts").alias("updated_ts")),
        F.col("src_offset")).alias("_v"))
    gone = F.col("_v.tombstone") | F.col(f"_v.{value}").isNull()
    if keep is not None:
        gone = gone | ~F.coalesce(keep(F.col(f"_v.{value}")), F.lit(False))
    current = latest.select(
        "key", F.col(f"_v.{value}").alias(value), F.col("_v.updated_ts").alias("updated_ts"),
        gone.alias("_gone"))
    run_available(current, upsert_batches(f"{run_dir}/output", ["key"], deleted="_gone"), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["key"],
                        current.withColumnRenamed("_gone", "_deleted").schema)


def color_vote_current_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage table of each user's current color, upserted and deleted per micro-batch."""
    return _current_value_stream(spark, root, design.COLORS, "color", "color_vote_current_stream",
                                 run_dir, max_files_per_trigger)


def layout_vote_current_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stage table of each user's current layout, upserted and deleted per micro-batch."""
    return _current_value_stream(spark, root, design.LAYOUTS, "layout",
                                 "layout_vote_current_stream", run_dir, max_files_per_trigger)


def premium_members_current_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Current premium members, upserted per micro-batch; a tombstone or a
    level other than gold or diamond deletes the user."""
    return _current_value_stream(
        spark, root, premium.USERS, "level", "premium_members_current_stream", run_dir,
        max_files_per_trigger,
        keep=lambda level: F.lower(level).isin(*premium.PREMIUM_LEVELS))


def flash_current_vote_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each customer's current flash-sale item, upserted per micro-batch.

    The latest vote by (record time, partition, offset) wins whatever the
    arrival order; a vote with no item deletes the customer's row.
    """
    from retailflow.plans import flashsale
    run_dir, ckpt = run_dirs(spark, "flash_current_vote_stream", run_dir)
    src = _source_with_copies(spark, root, flashsale.TABLE, max_files_per_trigger)
    votes = distinct_records(src, ~F.col("tombstone") & F.col("customerId").isNotNull())
    latest = votes.groupBy("customerId").agg(F.max_by(
        F.struct("itemName", F.col("record_ts").alias("vote_ts")),
        F.struct(*flashsale.ORDER)).alias("_v"))
    current = latest.select("customerId", "_v.itemName", "_v.vote_ts",
                            F.col("_v.itemName").isNull().alias("_gone"))
    run_available(current, upsert_batches(f"{run_dir}/output", ["customerId"], deleted="_gone"), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["customerId"],
                        current.withColumnRenamed("_gone", "_deleted").schema)


def design_color_tally_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Users per current color among users with both votes, with retraction."""
    run_dir, ckpt = run_dirs(spark, "design_color_tally_stream", run_dir)
    sides = _design_sides(spark, root, max_files_per_trigger)
    deltas = sides.groupBy("key").applyInPandasWithState(
        st.pair_delta_fn, st.PAIR_DELTA_OUT, st.PAIR_STATE, "append", GroupStateTimeout.NoTimeout)
    tally = deltas.groupBy("color").agg(F.sum("delta").cast("bigint").alias("voters"))
    run_available(tally, upsert_batches(f"{run_dir}/output", ["color"]), ckpt, "update")
    return read_upserts(spark, f"{run_dir}/output", ["color"], tally.schema)


def _premium_offers(spark, root, max_files) -> DataFrame:
    """Arriving purchases with the buyer's premium level at that time."""
    buys = source(spark, root, premium.PURCHASES, max_files)
    users = source(spark, root, premium.USERS, max_files)
    b = distinct_records(buys, F.col("username").isNotNull()).select(
        F.col("username").alias("k"), F.lit(1).alias("kind"), "src_partition", "src_offset",
        F.unix_micros("record_ts").alias("ts_us"), "username", "purchaseNumber",
        F.lit(None).cast("string").alias("level"))
    u = distinct_records(users, keyed(users)).select(
        F.col("key").alias("k"), F.lit(0).alias("kind"), "src_partition", "src_offset",
        F.unix_micros("record_ts").alias("ts_us"), F.lit(None).cast("string").alias("username"),
        F.lit(None).cast("string").alias("purchaseNumber"),
        F.when(premium.is_premium(), F.col("level")).alias("level"))
    return b.unionByName(u).groupBy("k").applyInPandasWithState(
        st.premium_level_fn, st.OFFER_OUT, st.LEVEL_STATE, "append", GroupStateTimeout.NoTimeout)


def premium_offer_left_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arriving purchase with the buyer's premium level at that time."""
    run_dir, ckpt = run_dirs(spark, "premium_offer_left_stream", run_dir)
    offers = _premium_offers(spark, root, max_files_per_trigger)
    run_available(offers, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", offers.schema)


def premium_offer_inner_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving purchases whose buyer is gold or diamond at that time; only these are written."""
    run_dir, ckpt = run_dirs(spark, "premium_offer_inner_stream", run_dir)
    offers = _premium_offers(spark, root, max_files_per_trigger).where(F.col("level").isNotNull())
    run_available(offers, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", offers.schema)


# --- stream-stream interval joins -------------------------------------------

def _payment_streams(spark, root, max_files):
    o = _raw_source(spark, root, payments.ORDERS, max_files)
    p = _raw_source(spark, root, payments.PAYMENTS, max_files)
    o = (o.where(keyed(o)).withColumn("o_ts", event_time("orderDateTime"))
         .withWatermark("o_ts", PAYMENT_GRACE)
         .dropDuplicatesWithinWatermark(list(RECORD_ID))
         .select(F.col("src_partition").alias("order_partition"),
                 F.col("src_offset").alias("order_offset"), F.col("key").alias("o_key"),
                 "onlineOrderNumber", "orderDateTime", "totalAmount", "username", "o_ts"))
    p = (p.where(keyed(p)).withColumn("p_ts", event_time("paymentDateTime"))
         .withWatermark("p_ts", PAYMENT_GRACE)
         .dropDuplicatesWithinWatermark(list(RECORD_ID))
         .select(F.col("src_partition").alias("payment_partition"),
                 F.col("src_offset").alias("payment_offset"), F.col("key").alias("p_key"),
                 "paymentDateTime", "paymentMethod", "p_ts"))
    bound = F.expr(f"INTERVAL {payments.BOUND_SECONDS} SECONDS")
    cond = ((o["o_key"] == p["p_key"]) & (p["p_ts"] >= o["o_ts"] - bound)
            & (p["p_ts"] <= o["o_ts"] + bound))
    return o, p, cond


def _payment_output(joined: DataFrame, key: Column, amount: Column) -> DataFrame:
    return joined.select(
        "order_partition", "order_offset", "payment_partition", "payment_offset",
        key.alias("key"), "onlineOrderNumber", "orderDateTime", "paymentDateTime",
        "paymentMethod", F.lit(None).cast("string").alias("paymentNumber"),
        amount.cast("int").alias("totalAmount"), "username")


def order_payment_inner_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-payment pairs within one hour, each emitted once as both sides arrive."""
    run_dir, ckpt = run_dirs(spark, "order_payment_inner_stream", run_dir)
    o, p, cond = _payment_streams(spark, root, max_files_per_trigger)
    out = _payment_output(o.join(p, cond, "inner"), F.col("o_key"), F.col("totalAmount"))
    run_available(out, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", out.schema)


def order_payment_left_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs as they match; unpaid orders once no payment can match them any more."""
    run_dir, ckpt = run_dirs(spark, "order_payment_left_stream", run_dir)
    o, p, cond = _payment_streams(spark, root, max_files_per_trigger)
    out = _payment_output(o.join(p, cond, "left_outer"), F.col("o_key"), F.col("totalAmount"))
    run_available(out, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", out.schema)


def order_payment_outer_stream(spark: SparkSession, root: str, run_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs as they match; unmatched orders and payments once they can no longer match."""
    run_dir, ckpt = run_dirs(spark, "order_payment_outer_stream", run_dir)
    o, p, cond = _payment_streams(spark, root, max_files_per_trigger)
    out = _payment_output(o.join(p, cond, "full_outer"), F.coalesce("o_key", "p_key"),
                          F.coalesce(F.col("totalAmount"), F.lit(0)))
    run_available(out, append_batches(f"{run_dir}/output"), ckpt)
    return read_appended(spark, f"{run_dir}/output", out.schema)
