"""Removal of passages that an earlier document has word for word.

A window of 50 consecutive words is a repeat if it also occurs in a document with a
smaller id.  All words covered by repeats are removed.

Texts are cut where windows agree on an anchor, the run of ten words with the least
hash inside them.  Equal windows have equal anchors, so the pieces of text around one
anchor hold all windows that could be equal.  Pieces whose anchor only one document has
are done.  The others go to shards by anchor, equal pieces once.  A shard keeps a
compressed full-text index of its pieces; backward search over it finds, for every
window of every piece, the first document that has it.

An anchor that recurs 256 times and more often than one in ten thousand gives way to
whole windows, each a piece of its own, so that no shard gets much more than others.

Words are runs of characters other than ASCII white space and are compared through
64-bit hashes.  Null texts have no words.  Rows without an id stay whole and remove
nothing from others, and so do rows with equal ids among each other.  Ids are whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StringType, StructType

from ..session import run_folder, ship_package
from .columns import join_spread, read_table, spare_name
from .fm_index import FmIndex
from .near_duplicates import BYTES, CHUNK_BYTES, mix, powers, word_hashes

WINDOW = 50
ANCHOR = 10
FREQUENT, FREQUENT_FROM = 10_000, 256
SHARD_WORDS = 2**19


def _hashes(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return word_hashes(data, np.array([len(data)]), BYTES)[0] if len(data) else np.zeros(0, np.uint64)


def pieces(words: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, hash, first word and number of windows of each piece of a text.

    ``frequent`` are the anchors, sorted, that give way to whole windows.
    """
    windows = len(words) - WINDOW + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 4
    power, inverse = powers(1 << max(len(words), CHUNK_BYTES).bit_length())
    sums = np.r_[np.uint64(0), np.cumsum(words * power[:len(words)])]

    def spans(start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((sums[start + length] - sums[start]) * inverse[start] + np.asarray(length, np.uint64))

    runs = spans(np.arange(len(words) - ANCHOR + 1), ANCHOR)
    place = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(runs, WINDOW - ANCHOR + 1).argmin(1)
    anchor = runs[place]
    if len(frequent):
        alone = frequent[np.minimum(np.searchsorted(frequent, anchor), len(frequent) - 1)] == anchor
        at = np.flatnonzero(alone)
        anchor[at], place[at] = spans(at, WINDOW), -1 - at
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    count = np.diff(np.r_[start, windows])
    return anchor[start].view(np.int64), spans(start, count + WINDOW - 1).view(np.int64), start, count


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By batch, how often each anchor occurs and the least and greatest document with it."""
    for batch in batches:
        found = [pieces(_hashes(text), np.zeros(0, np.uint64))[0] for text in batch["text"].to_pylist()]
        ids = np.repeat(batch["id"].to_numpy(), [len(f) for f in found])
        anchors = np.concatenate([np.zeros(0, np.int64), *found])
        order = np.lexsort((ids, anchors))
        anchors, ids = anchors[order], ids[order]
        start = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]]) if len(anchors) else np.zeros(0, int)
        end = np.r_[start[1:], len(anchors)][:len(start)]
        yield pa.RecordBatch.from_pydict({"anchor": anchors[start], "count": end - start,
                                          "low": ids[start], "high": ids[end - 1]})


def _words_of_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words of the pieces that are ``wanted`` from each document."""
    for batch in batches:
        wanted = batch["wanted"]
        fields = wanted.flatten()
        start, count = (fields.field(name).to_numpy() for name in ("start", "count"))
        sizes, at, found = wanted.value_lengths().to_numpy(), 0, []
        for text, size in zip(batch["text"].to_pylist(), sizes.tolist()):
            words = _hashes(text)
            found += [words[s:s + c + WINDOW - 1].tobytes() for s, c in zip(
                start[at:at + size].tolist(), count[at:at + size].tolist())]
            at += size
        yield pa.RecordBatch.from_arrays([*[fields.field(name) for name in ("anchor", "piece", "first", "uses")],
                                          pa.array(found, pa.binary())], ["anchor", "piece", "first", "uses", "words"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First document with each window, from rows sorted by anchor; an anchor is never split."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch["words"].nbytes // 8
        if size > SHARD_WORDS:
            table = pa.Table.from_batches(waiting).combine_chunks()
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield _searched(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
            size = sum(b["words"].nbytes for b in waiting) // 8
    if waiting:
        yield _searched(pa.Table.from_batches(waiting))


def _searched(shard: pa.Table) -> pa.RecordBatch:
    # Repeated rows of a document all gave their pieces.
    names = [shard[name].to_numpy() for name in ("anchor", "piece")]
    shard = shard.filter(pa.array(np.r_[True, (names[0][1:] != names[0][:-1]) | (names[1][1:] != names[1][:-1])][:len(shard)]))
    words = [np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()]
    lengths = np.array([len(w) for w in words], np.int64)
    first = np.zeros(0, np.int64)
    if len(words):
        joined = np.concatenate(words)
        first = FmIndex(joined, lengths, shard["first"].to_numpy(), WINDOW).least_labels(joined, lengths)
    offsets = np.r_[0, np.cumsum(lengths - WINDOW + 1)]
    return pa.RecordBatch.from_arrays([
        *[shard[name].combine_chunks() for name in ("anchor", "piece", "uses")],
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(first))],
        ["anchor", "piece", "uses", "first"])


@pandas_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("text", StringType()))
def _without(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    """Texts without the words covered by windows that begin at the given words."""
    found = []
    for text, starts in zip(texts, repeats):
        words = (text or "").encode().split()
        if starts is None or not len(starts):
            found.append((len(words), 0, b" ".join(words).decode()))
            continue
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        found.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()))
    return pd.DataFrame(found, columns=["n_words", "n_removed", "text"])


class RepeatedPassages:
    """Finds the repeats among ``docs``; ``removed()`` gives the texts without them."""

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text"):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        self.folder = run_folder(self.spark, "repeated_passages")
        self.docs, self.key, self.text = docs, key, text
        self.texts = docs.where(F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
        anchors = self._stored(self.texts.mapInArrow(
            _anchors, "anchor long, count long, low long, high long").groupBy("anchor").agg(
            F.sum("count").alias("count"), F.min("low").alias("low"), F.max("high").alias("high")).where(
            "low < high").select("anchor", "count"), "anchors")
        places = self._places(anchors)
        self.repeats = self._repeats(places, self._first_documents(places))

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _places(self, anchors: DataFrame) -> DataFrame:
        """The pieces of all documents whose anchor several documents have."""
        total = anchors.agg(F.sum("count")).first()[0] or 0
        # At most ten thousand: each has more than that share of the total.
        frequent = anchors.where((F.col("count") >= FREQUENT_FROM) & (F.col("count") * FREQUENT > total)).select(
            "anchor").collect()
        shared = self.spark.sparkContext.broadcast(
            np.sort(np.array([row[0] for row in frequent], np.int64).view(np.uint64)))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [pieces(_hashes(text), shared.value) for text in batch["text"].to_pylist()]
                sizes = [len(f[0]) for f in found]
                columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found)] or [
                    np.zeros(0, np.int64)] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(batch[name].to_numpy(), sizes)) for name in ("id", "row")]
                    + [pa.array(column) for column in columns], ["id", "row", "anchor", "piece", "start", "count"])

        found = self.texts.mapInArrow(cut, "id long, row long, anchor long, piece long, start long, count long")
        known = anchors.select("anchor", F.lit(True).alias("several"))
        # A whole window is its own anchor and not among those counted.
        return self._stored(found.join(known, "anchor", "left").where("several or anchor = piece").drop("several"),
                            "places")

    def _first_documents(self, places: DataFrame) -> DataFrame:
        """For the pieces that could repeat something, the first document with each of their windows."""
        # The columns from id on take their values from one row, whichever comes first.
        distinct = self._stored(places.groupBy("anchor", "piece").agg(
            F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("uses"),
            *[F.first(name).alias(name) for name in ("id", "row", "start", "count")]), "distinct")
        several = distinct.groupBy("anchor").agg(F.min("first").alias("low"), F.max("last").alias("high")).where(
            "low < high").select("anchor")
        wanted = distinct.join(several, "anchor").groupBy("id", "row").agg(F.collect_list(F.struct(
            "anchor", "piece", "first", "uses", "start", "count")).alias("wanted"))
        words = self.texts.join(wanted, ["id", "row"]).select("text", "wanted").mapInArrow(
            _words_of_pieces, "anchor long, piece long, first long, uses long, words binary")
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._stored(words.repartition(parts, "anchor").sortWithinPartitions("anchor", "piece").mapInArrow(
            _search, "anchor long, piece long, uses long, first array<long>"), "first")

    def _repeats(self, places: DataFrame, first: DataFrame) -> DataFrame:
        """By document, the words at which a repeat begins."""
        name = F.struct("anchor", "piece").alias("name")
        met = join_spread(places.select(name, "id", "row", "start"), first.select(name, "uses", "first"),
                          "name", "uses", F.xxhash64("id", "start"))
        begins = F.filter(F.transform("first", lambda doc, i: F.when(doc < F.col("id"), F.col("start") + i)),
                          lambda at: at.isNotNull())
        return met.where(F.array_min("first") < F.col("id")).groupBy("id", "row").agg(
            F.flatten(F.collect_list(begins)).alias("starts"))

    def removed(self, name: str = "passages") -> DataFrame:
        """All documents with a struct ``name`` of ``n_words``, ``n_removed`` and the remaining ``text``.

        A column called ``name`` is replaced.
        """
        docs = self.docs.drop(name)
        row, id_ = spare_name(docs, "row"), spare_name(docs, "id")
        starts = spare_name(docs, "starts")
        found = self.repeats.select(F.col("id").alias(id_), F.col("row").alias(row), F.col("starts").alias(starts))
        joined = docs.join(found, (docs[self.key] == found[id_]) & (F.xxhash64(docs[self.text]) == found[row]), "left")
        return joined.select(*[docs[c] for c in docs.columns], _without(docs[self.text], found[starts]).alias(name))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words, removed words and a digest of the rest of every document."""
    found = RepeatedPassages(read_table(spark, root, "documents").select("doc_id", "text")).removed()
    return found.select("doc_id", "passages.n_words", "passages.n_removed",
                        F.sha2(F.col("passages.text").cast("binary"), 256).alias("kept_sha256"))
