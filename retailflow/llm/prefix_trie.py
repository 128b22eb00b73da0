"""The trie of conversation prefixes, with totals of every subtree.

A node is a distinct sequence of first turns; conversations that start with it are its
members.  Prompts that share a long beginning can share its computation: a node's
``saved_bytes`` is the text that its members have in common beyond one copy.

Nodes are told apart by running 128-bit hashes of turns and their places, so only
hashes and lengths are shuffled, never texts.  Subtree totals go up in bands of eight
levels.  A node sends its values to its ancestors in its own band only.  The nodes
where bands begin form a trie that is eight times less deep, which is summed the same
way; their finished totals then go to their ancestors in the band above.  So a node is
repeated eight times at most, and very deep tries take few steps.

Turns are ordered by number, null first; those with the same number go by a hash of
role and text, so their order is arbitrary but fixed.  Null roles and texts count as empty,
rows without a conversation id are left out.  Repeated rows are turns of their own.
A conversation's hashes are read in order by one task, which need not hold them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .columns import join_spread

BAND = 8
CHUNK_BITS = 12  # ids that differ only in these bits are joined before they are hashed


class PrefixTrie:
    """``prefixes``: every conversation's prefixes; ``nodes()``: one row per distinct prefix.

    ``conversations`` has the ids of all conversations in its first column; those without turns
    are members of the root alone.  By default these are the ids among the turns.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text"):
        self.spark = turns.sparkSession
        self.folder = run_folder(self.spark, "prefix_trie")
        said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
        rows = turns.select(
            F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("a"),
            F.xxhash64(F.lit(1), *said).alias("b"), F.octet_length(said[1]).cast("long").alias("bytes"),
            F.lit(1).alias("kind")).where("conversation is not null")
        ids = rows.select("conversation") if conversations is None else conversations.select(
            F.col(conversations.columns[0]).alias("conversation")).where("conversation is not null")
        roots = ids.distinct().withColumns({"a": F.lit(0), "b": F.lit(0), "bytes": F.lit(0), "kind": F.lit(0)})
        longest = rows.groupBy("conversation").count().agg(F.max("count")).first()[0] or 0
        self.levels = 1
        while BAND ** self.levels <= longest:
            self.levels += 1
        in_order = Window.partitionBy("conversation").orderBy("kind", "turn", "a", "b")
        placed = rows.unionByName(roots, allowMissingColumns=True).select(
            "*", (F.row_number().over(in_order) - 1).alias("depth"),
            F.lead(F.lit(True), 1, False).over(in_order).alias("continues"))
        by_depth = Window.partitionBy("conversation").orderBy("depth")

        def running(*values: Column) -> Column:
            own = F.when(F.col("kind") == 1, F.xxhash64("depth", *values)).otherwise(0)
            return F.bit_xor(own).over(by_depth.rowsBetween(Window.unboundedPreceding, 0))

        named = placed.select("conversation", "depth", "bytes", "continues", F.struct(
            running(F.col("a"), F.col("b")).alias("a"), running(F.col("b"), F.col("a")).alias("b")).alias("node"))
        for level in range(self.levels):
            named = named.withColumn(f"above{level}", _ancestors(BAND ** level))
        self.prefixes = self._stored(named, "prefixes")

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def nodes(self) -> DataFrame:
        """``node``, its smallest member and that of its parent, depth, members, children and subtree totals."""
        above = [f"above{level}" for level in range(self.levels)]
        nodes = self._stored(self.prefixes.groupBy("node").agg(
            F.min("conversation").alias("conversation"), F.max("depth").alias("depth"),
            F.count("*").alias("members"), F.max("bytes").alias("bytes"),
            # A node has children unless all its members end there.
            F.when(F.bool_or("continues"), 0).otherwise(1).cast("long").alias("leaves"),
            *[F.first(name).alias(name) for name in above]).withColumn(
            "saved_bytes", (F.col("members") - 1) * F.col("bytes")), "nodes")
        totals = self._subtrees(nodes.select("node", "depth", "leaves", "saved_bytes", *above), 0)
        parent = F.try_element_at("above0", F.lit(-1))
        children = nodes.where("depth > 0").groupBy(parent.alias("node")).agg(F.count("*").alias("children"))
        whole = nodes.select("node", "conversation", "depth", "members", parent.alias("parent")).join(
            totals, "node").join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0)))
        parents = nodes.join(children, "node").select(
            F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"), "children")
        with_parent = join_spread(whole.where("depth > 0").withColumnRenamed("children", "below"), parents,
                                  "parent", "children", F.xxhash64("node")).withColumnRenamed("below", "children")
        return with_parent.unionByName(whole.where("depth = 0"), allowMissingColumns=True).drop("parent")

    def _subtrees(self, nodes: DataFrame, level: int) -> DataFrame:
        """``leaves`` and ``saved_bytes`` summed over each node's subtree, for every ``BAND ** level``-th depth."""
        above, step = f"above{level}", BAND ** level
        begins = F.col("depth") % (step * BAND) == 0  # a band
        itself = F.array("node")
        within = self._stored(_summed(_sent(
            nodes, F.when(begins, itself).otherwise(F.concat(above, itself)))), f"within{level}")
        if level == self.levels - 1:
            return within
        first = nodes.where(begins).drop("leaves", "saved_bytes")
        done = self._subtrees(first.join(within, "node"), level + 1)
        # The farthest of these ancestors begins a band too and has its total already.
        passed = _sent(first.join(done, "node"), F.slice(above, 2, BAND))
        rest = within.join(done.select("node"), "node", "left_anti")
        return self._stored(_summed(rest.unionByName(passed)).unionByName(done), f"subtrees{level}")

    def end_digests(self) -> DataFrame:
        """SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node."""
        chunk = F.shiftright("conversation", CHUNK_BITS)
        chunks = self.prefixes.where("not continues").groupBy("node", chunk.alias("chunk")).agg(
            F.array_join(F.sort_array(F.collect_list("conversation")).cast("array<string>"), ",").alias("ids"))
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return chunks.repartition(parts, "node").sortWithinPartitions("node", "chunk").select(
            "node.a", "node.b", "ids").mapInArrow(_digests, "a long, b long, ends_sha256 string").select(
            F.struct("a", "b").alias("node"), "ends_sha256")


def _ancestors(step: int) -> Column:
    """By nodes at every ``step``-th depth, those above them in their band, the nearest last.

    Where a band begins, these are all of the band above.
    """
    place = F.floor(F.col("depth") / step)
    before = F.collect_list("node").over(Window.partitionBy(
        "conversation", F.col("depth") % step == 0).orderBy("depth").rowsBetween(-BAND, -1))
    count = (F.pmod(place - 1, F.lit(BAND)) + 1).cast("int")
    return F.when(F.col("depth") % step == 0, F.slice(before, -count, count))


def _sent(nodes: DataFrame, to: Column) -> DataFrame:
    return nodes.select(F.explode(to).alias("node"), "leaves", "saved_bytes")


def _summed(values: DataFrame) -> DataFrame:
    return values.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved_bytes").alias("saved_bytes"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash per run of rows with the same node; a run may span batches."""
    open_node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if (a, b) == open_node:
                digest.update(b"," + ids.encode())
            else:
                if open_node:
                    done.append((*open_node, digest.hexdigest()))
                open_node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _batch(done)
    if open_node:
        yield _batch([(*open_node, digest.hexdigest())])


def _batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                       pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def prefix_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node with its totals and a digest of the conversations that end there."""
    trie = PrefixTrie(turns, conversations)
    return trie.nodes().join(trie.end_digests(), "node", "left").select(
        F.col("conversation").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_conversation").alias("parent_conv_id"), F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
