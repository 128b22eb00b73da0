"""Exact near-duplicate groups: a size-aware Jaccard join on sets of 5-word shingles.

Two texts are linked when 100 times the shingles they share is at least 75 times
the shingles that either has.  Every such link counts, however large the groups.

All sets order their shingles alike, those known to be frequent last.  Linked
sets then share a shingle among their first quarter, and two shingles if one more
is taken.  Small sets enumerate all subsets of two from there, which few unrelated
sets have in common; large sets, for which the subsets would be too many, enter
the inverted lists of single shingles.  ``boundary`` picks the size up to which
subsets cost less.  Sets near it do both, so that small and large ones meet.

Lists of sets with a common signature are not expanded into pairs.  Each set is
first compared with the centre of a list, which joins most of a group, then with all
centres of lists that many are still outside of.  Then only sets outside the component of their list's centre are compared
with the others, so no link between different groups is missed and none inside a group
is repeated.
Two sets have none of the shingles before their first shared one in common, so the
place of a signature bounds the size of a partner that it can lead to.  The last
comparison meets only partners within these bounds.  Where many sets of a list are
outside and of similar sizes, they look for partners with the shingles that the centre
lacks: sets that have none of these in common share at most what they share with the
centre, and that is enough only for small partners, which are compared by size as in
other lists.  Texts that merely have a passage or a few words in common form long lists
too; comparing them by size costs less than all the shingles that they don't share.

Sets are compared through hashes of 64 bits; overlaps of sets of up to 2048 shingles
through 32 bits, which such sets hardly ever share by chance.  Equal sets form one class and count as one.  Null texts and texts
without words have an empty set and no links.  Repeated rows are linked to each
other like any copies; null ids take part but never name a component unless
there is no other.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from ..session import run_folder, ship_package, small_batches
from .columns import read_table, spare_name
from .components import connected_components

WORDS = 5
PERCENT = 75
FREQUENT = 2**18
FREQUENT_FROM = 6
HOT = 32
SKETCH_BITS = 4096  # at least
FILTER_BITS = 2**24
TOLD = 2**18
CROWD = 32  # sets outside a list's centre from which shingles that it lacks may cost less than comparisons
COMPARED = 8  # shingles that take as much room as a comparison
PIECE = 256  # members of a list that one task compares
LONG = 2**11
SIZE_STEPS = 20  # steps of size by which sets are dealt out, for each factor e
LINKED_STEPS = 6  # most steps between the sizes of linked sets
PORTION = 2**28  # bytes of sets that may travel to their partners at once, or a quarter of all sets if that is more

CHUNK_BYTES = 2**18
ROWS = 2**10  # texts whose sets or signatures a task holds at once
RANGES = 16  # parts of all hashes that are counted one after another

_RANDOM = np.random.default_rng(5)
_FACTORS = _RANDOM.integers(1, 2**63, 2 * WORDS, dtype=np.uint64) | np.uint64(1)
# A random number for each byte; in the second table the same for a capital and a small ASCII letter.
BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTES = np.r_[BYTES[:65], BYTES[97:123], BYTES[91:]]
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2 to the 64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
                 for base in (np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))))


def word_hashes(data: np.ndarray, ends: np.ndarray, numbers: np.ndarray = _BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in several texts laid end to end, and where each text's words end.

    A word's hash is its part of a running sum, moved back to position 0.  ``numbers``
    has a random number for each byte, by default the same for a capital and a small letter.
    """
    power, inverse = powers(1 << max(len(data), CHUNK_BYTES).bit_length())
    blank = _BLANK[data]
    first, last = np.r_[True, blank[:-1]], np.r_[blank[1:], True]
    inner = ends[(ends > 0) & (ends < len(data))]
    first[inner], last[inner - 1] = True, True
    start, end = np.flatnonzero(first & ~blank), np.flatnonzero(last & ~blank) + 1
    sums = np.r_[np.uint64(0), np.cumsum(numbers[data] * power[:len(data)])]
    return mix((sums[end] - sums[start]) * inverse[start]), np.searchsorted(start, ends)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """By text, the sorted distinct hashes of its 5-word shingles; of all words if it has fewer."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        until = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        chunk = data[offsets[at]:offsets[until]]
        if not len(chunk):
            yield from [np.zeros(0, np.uint64)] * (until - at)
        else:
            words, ends = word_hashes(chunk, offsets[at + 1:until + 1] - offsets[at])
            windows = _folded(words, WORDS)
            begin = 0
            for end in ends.tolist():
                if end - begin >= WORDS:
                    yield np.unique(windows[begin:end - WORDS + 1])
                else:
                    yield _folded(words[begin:end], end - begin)
                begin = end
        at = until


def _folded(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    starts = len(words) - size + 1
    if size == 0 or starts < 1:
        return np.zeros(0, np.uint64)
    total = np.full(starts, size, np.uint64)
    for k in range(size):
        total += words[k:k + starts] * _FACTORS[k]
    return mix(total)


def shingles(text: str | None) -> np.ndarray:
    return next(shingle_sets(pa.array([text], pa.string())))


def set_class(tokens: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mix(np.array([mix(tokens + np.uint64(len(tokens))).sum()], np.uint64))[0].view(np.int64))


def least_shared(size: int) -> int:
    """Shingles that a set of this size shares with any set linked to it, at least."""
    return -(-PERCENT * size // 100)


def boundary(list_length: float) -> int:
    """Largest set that does better with subsets, if an entry of a list meets so many others."""
    size = 0
    for n in range(1, 400):
        prefix = n - least_shared(n) + 1
        if (prefix + 1) * prefix / 2 <= prefix * (1 + list_length):
            size = n
    return size


def reach(size: int, place: np.ndarray) -> np.ndarray:
    """Size of the largest set linked to one of this size, if their first shared shingle has this place."""
    return (size - place) * (100 + PERCENT) // PERCENT - size


def signatures(tokens: np.ndarray, frequent: np.ndarray, rank: np.ndarray,
               small: int) -> tuple[np.ndarray, np.ndarray]:
    """What a set looks for partners with, and the reach of each; odd numbers are frequent shingles.

    ``frequent`` is sorted, ``rank`` says how frequent each one is.
    """
    n = len(tokens)
    if n == 0:
        return tokens, np.zeros(0, np.int64)
    common = np.zeros(n, bool)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        common = frequent[at] == tokens
        tokens = np.concatenate([tokens[~common], tokens[common][np.argsort(
            rank[at[common]], kind="stable")]])
        common = np.sort(common)
    prefix = n - least_shared(n) + 1
    flagged = (tokens >> np.uint64(1) << np.uint64(1)) | common.astype(np.uint64)
    found, places = [], []
    if n <= small:
        i, j = np.triu_indices(min(prefix + 1, n), 1)
        both = mix(tokens[i] * _FACTORS[5] + tokens[j] * _FACTORS[6])
        found.append((both >> np.uint64(1) << np.uint64(1)) | (common[i] & common[j]).astype(np.uint64))
        places.append(i)
    if n > small or 100 * n >= PERCENT * (small + 1):
        found.append(flagged[:prefix])
        places.append(np.arange(prefix))
    return np.concatenate(found), reach(n, np.concatenate(places))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``ROWS`` at a time, so that what is made of them takes little memory."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def _place(tokens: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (tokens % np.uint64(len(counters))).astype(np.int64)


def _counted(sets: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All shingles of sorted sets and how many sets have each, by ranges of hashes.

    Sorting them all at once would take several times the memory of the sets.
    """
    cuts = np.arange(1, RANGES, dtype=np.uint64) * np.uint64(2**64 // RANGES)
    ends = [np.r_[0, np.searchsorted(tokens, cuts), len(tokens)] for tokens in sets]
    for k in range(RANGES if sets else 0):
        yield np.unique(np.concatenate([tokens[end[k]:end[k + 1]] for tokens, end in zip(sets, ends)]),
                        return_counts=True)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's class and size, and shingles that several sets of the task have.

    Those are seen at once in a batch.  Over all batches, counters that shingles share find
    the ones in more than ``HOT`` sets, so the list of no other one is longer than that
    times the number of tasks.
    """
    told: set[int | None] = {None}
    counters, added = np.zeros(2**20, np.int64), 0
    for batch in batches:
        classes, sizes, sets = [], [], []
        before = added / len(counters)  # what the others in a counter come to, on average
        for tokens in shingle_sets(batch["text"]):
            classes.append(set_class(tokens) if len(tokens) else None)
            sizes.append(len(tokens))
            if classes[-1] not in told:
                told.add(classes[-1])
                sets.append(tokens)
                np.add.at(counters, _place(tokens, counters), 1)
                added += len(tokens)
        found, seen = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for values, counts in _counted(sets):
            often = (counts > 2) | (counters[_place(values, counters)] > HOT + 4 * before)
            found.append(values[often])
            seen.append(counts[often])
        tokens, counts = np.concatenate(found), np.concatenate(seen)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "row": batch["row"], "class": pa.array(classes, pa.int64()),
            "size": pa.array(sizes, pa.int64()), "token": pa.nulls(len(batch), pa.int64()),
            "seen": pa.nulls(len(batch), pa.int64())})
        rest = pa.nulls(len(tokens), pa.int64())
        yield pa.RecordBatch.from_pydict({
            "id": rest.cast(batch["id"].type), "row": rest, "class": rest, "size": rest,
            "token": pa.array(tokens.view(np.int64)), "seen": pa.array(counts)})


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists of at least two classes from rows sorted by signature.

    A list is named by its members, so equal lists become one; they are told
    again only where a member reaches farther.  Frequent shingles are dealt out
    by class, so they keep their own name and are passed on.
    """
    told: dict[int, np.ndarray] = {}
    rows = [np.zeros(0, np.int64)] * 3

    def lists(sig: np.ndarray, cls: np.ndarray, far: np.ndarray) -> pa.RecordBatch:
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (cls[1:] != cls[:-1])
        sig, cls, far = sig[new], cls[new], far[new]
        common = (sig & 1).astype(bool)
        names, members, reaches = [sig[common]], [cls[common]], [far[common]]
        sig, cls, far = sig[~common], cls[~common], far[~common]
        starts = np.flatnonzero(np.r_[True, sig[1:] != sig[:-1]]) if len(sig) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(sig)])
        if len(starts):
            totals = mix(np.add.reduceat(mix(cls.view(np.uint64)), starts)).view(np.int64)
            for start, size, name in zip(starts[sizes > 1], sizes[sizes > 1], totals[sizes > 1].tolist()):
                farthest, before = far[start:start + size], told.get(name)
                if before is not None:
                    if (farthest <= before).all():
                        continue
                    farthest = np.maximum(farthest, before)
                if before is not None or len(told) < TOLD:
                    told[name] = farthest.copy()
                names.append(np.full(size, name & ~1))
                members.append(cls[start:start + size])
                reaches.append(farthest)
        return pa.RecordBatch.from_pydict({"list": np.concatenate(names), "class": np.concatenate(members),
                                           "reach": np.concatenate(reaches)})

    for batch in batches:
        rows = [np.concatenate([old, batch[name].to_numpy(zero_copy_only=False)])
                for old, name in zip(rows, ("sig", "class", "reach"))]
        if len(rows[0]):
            whole = int(np.searchsorted(rows[0], rows[0][-1]))  # the last list may go on
            if whole:
                yield lists(*[column[:whole] for column in rows])
                rows = [column[whole:] for column in rows]
    if len(rows[0]):
        yield lists(*rows)


def _packed(tokens: np.ndarray) -> bytes:
    """A set's hashes, shortened to 32 bits if it has up to ``LONG`` shingles."""
    return (tokens if len(tokens) > LONG else (tokens >> np.uint64(32)).astype(np.uint32)).tobytes()


def _unpacked(*sets: bytes) -> list[np.ndarray]:
    """The hashes of sets to be compared, in the longest form that all have."""
    found = [np.frombuffer(s, np.uint64 if len(s) > 4 * LONG else np.uint32) for s in sets]
    if len({tokens.dtype for tokens in found}) > 1:
        found = [(t >> np.uint64(32)).astype(np.uint32) if t.dtype == np.uint64 else t for t in found]
    return found


@pandas_udf(StructType().add("shared", LongType()).add("rest", ArrayType(LongType())))
def _beside(members: pd.Series, centres: pd.Series) -> pd.DataFrame:
    """How many shingles a set shares with a centre, and 32 bits of each of its others."""
    shared, rest = [], []
    for member, centre in zip(members, centres):
        tokens, others = _unpacked(member, centre)
        known = np.isin(tokens, others)
        shared.append(int(known.sum()))
        left = tokens[~known]
        rest.append(np.unique(left >> np.uint64(32) if left.dtype == np.uint64 else left).astype(np.int64))
    return pd.DataFrame({"shared": shared, "rest": rest})


@pandas_udf(BooleanType())
def _linked(first: pd.Series, second: pd.Series) -> pd.Series:
    found = []
    for a, b in zip(first, second):
        a, b = _unpacked(a, b)
        both = np.sort(np.concatenate([a, b]), kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        found.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
    return pd.Series(found, dtype=bool)


def _sketch(tokens: np.ndarray) -> bytes:
    """A bitmap with the bit of every shingle.

    It has at least as many bits as the set has shingles: in a full one all long texts look alike.
    """
    bits = np.zeros(max(SKETCH_BITS, 1 << (len(tokens) - 1).bit_length()), bool)
    bits[(tokens % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


@pandas_udf(LongType())
def _least_different(first: pd.Series, second: pd.Series) -> pd.Series:
    """Shingles that only one of two sets has, at least: each differing bit stands for one.

    The longer bitmap is folded to the length of the other, which gives the one that it would have had.
    """
    found = []
    for pair in zip(first, second):
        words = min(map(len, pair)) // 8
        a, b = (np.bitwise_or.reduce(np.frombuffer(s, np.uint64).reshape(-1, words)) for s in pair)
        found.append(int(np.bitwise_count(a ^ b).sum(dtype=np.int64)))
    return pd.Series(found, dtype=np.int64)


def _filter_of(classes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for every class given, and few others."""
    words = classes.select((F.pmod("class", F.lit(FILTER_BITS))).alias("bit")).groupBy(
        F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).collect()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    for word, bits in words:
        found[word] = bits
    return found


def _has_bit(bits: np.ndarray, names: np.ndarray) -> np.ndarray:
    places = names % FILTER_BITS
    return (bits[places >> 6] >> (places & 63) & 1).astype(bool)


def _size_step(size: Column) -> Column:
    return F.floor(F.log(size) * SIZE_STEPS)


def _crowded(members: DataFrame) -> DataFrame:
    """Lists in which comparisons by size would take more room than the shingles of all members."""
    around = Window.partitionBy("list").orderBy("step").rangeBetween(-LINKED_STEPS, LINKED_STEPS)
    return members.where(F.col("outside") > CROWD).groupBy("list", _size_step(F.col("size")).alias("step")).agg(
        F.count("*").alias("n"), F.count_if(F.col("component") != F.col("main")).alias("apart"),
        F.sum("size").alias("shingles")).withColumn("met", F.col("apart") * F.sum("n").over(around)).groupBy(
        "list").agg(F.sum("met").alias("met"), F.sum("shingles").alias("shingles")).where(
        F.col("met") * COMPARED > F.col("shingles")).select("list", F.lit(True).alias("crowded"))


def _largest_partner(shared: Column) -> Column:
    """Size of the largest set linked to one of ``size``, if they share this many shingles."""
    return F.floor(shared * (100 + PERCENT) / PERCENT) - F.col("size")


def _with_both(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Add what is known ``of`` both classes of a pair."""
    a, b = pairs.columns
    return pairs.join(known.toDF(a, "first"), a).join(known.toDF(b, "second"), b)


def _centred(placed: DataFrame) -> DataFrame:
    """Add each list's centre, the centre's component and how many members are outside it.

    The set with the fewest rare shingles is close to most others of its list.  Lists
    of one component are left out.
    """
    found = placed.groupBy("list", "component").agg(
        F.count("*").alias("n"), F.min(F.struct(-F.col("reach"), "class")).alias("first")).groupBy("list").agg(
        F.min_by(F.struct(F.col("first.class").alias("centre"), F.col("component").alias("main"), "n"),
                 "first").alias("inner"), F.sum("n").alias("members")).select(
        "list", "inner.centre", "inner.main", (F.col("members") - F.col("inner.n")).alias("outside"),
        F.ceil(F.col("members") / PIECE).alias("pieces")).where("outside > 0")
    return placed.join(found, "list")


def _ordered(first: str, second: str) -> tuple[Column, Column]:
    return F.greatest(first, second).alias("a"), F.least(first, second).alias("b")


class NearDuplicates:
    """Groups of near-duplicate texts: ``documents`` has their classes, ``groups`` the components."""

    def __init__(self, docs: DataFrame, key: str = "doc_id", text: str = "text"):
        self.spark = docs.sparkSession
        ship_package(self.spark)
        self.folder = run_folder(self.spark, "near_duplicates")
        self.texts = docs.select(F.col(text).alias("text"))
        kind = dict(docs.dtypes)[key]
        survey = docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("row"), F.col(text).alias(
            "text")).mapInArrow(_survey, f"id {kind}, row long, class long, size long, token long, seen long")
        stored = self._stored(survey, "survey")  # finds frequent shingles within a batch, so it needs large ones
        self.documents = stored.where("token is null").select("id", "row", "class", "size")
        with small_batches(self.spark):
            lists = self._lists(stored)
            self._release()
            self.groups = connected_components(self._links(lists))
        self._delete("sets", "sketches")
        self._release()

    def _release(self) -> None:
        """Let Spark delete shuffle files of finished steps; it does so when their plans are collected."""
        self.spark.sparkContext._jvm.System.gc()

    def _delete(self, *names: str) -> None:
        """Delete tables that this object stored and needs no more."""
        for name in names:
            place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)

    def _stored(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _compared(self, pairs: DataFrame, known: DataFrame, width: float, compare: Callable[[DataFrame], DataFrame],
                  name: str) -> DataFrame:
        """Store what ``compare`` finds in pairs with all that is known of both.

        Of each pair, ``width`` bytes travel.  Many pairs are compared in portions, with the
        files of one deleted before the next, so that disk use doesn't grow with their number.
        """
        portions = max(1, math.ceil(pairs.count() * width / self.portion))
        for k in range(portions):
            part = pairs if portions == 1 else pairs.where(F.pmod(F.xxhash64(*pairs.columns), F.lit(portions)) == k)
            compare(_with_both(part, known)).write.mode("append").parquet(f"{self.folder}/{name}")
            self._release()
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _compared_sets(self, pairs: DataFrame, compare: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
        """The same with whole sets; only those of the given pairs leave the place where they are stored."""
        a, b = pairs.columns
        bits = self.spark.sparkContext.broadcast(_filter_of(
            pairs.select(F.col(a).alias("class")).unionByName(pairs.select(F.col(b).alias("class")))))

        @pandas_udf(BooleanType())
        def needed(names: pd.Series) -> pd.Series:
            return pd.Series(_has_bit(bits.value, names.to_numpy()))

        known = self.sets.where(needed("class")).select("class", F.col("set").alias("of")).dropDuplicates(["class"])
        return self._compared(pairs, known, self.width, compare, name)

    def _lists(self, survey: DataFrame) -> DataFrame:
        seen = survey.where("token is not null").groupBy("token").agg(F.sum("seen").alias("seen"))
        # The order of the shingles needs no complete list of frequent ones, only the same for all.
        top = np.array(seen.where(F.col("seen") >= FREQUENT_FROM).orderBy(
            F.desc("seen"), "token").limit(FREQUENT).collect(), np.int64).reshape(-1, 2)
        tokens = top[:, 0].view(np.uint64) if len(top) else np.zeros(0, np.uint64)
        order = np.argsort(tokens)
        # Frequent shingles come last, so lists are as long as those of the others.
        met = seen.where(F.col("seen") < FREQUENT_FROM).agg(
            F.sum(F.col("seen").cast("double") * F.col("seen"))).first()[0] or 0
        small = boundary(met / (survey.agg(F.sum("size")).first()[0] or 1))
        shared = self.spark.sparkContext.broadcast((tokens[order], top[order, 1], small))

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent, rank, small = shared.value
            told: set[int] = set()  # copies in one task are told once
            for batch in _pieces(batches):
                found, classes, reaches = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for tokens in shingle_sets(batch["text"]):
                    name = set_class(tokens)
                    if len(tokens) and name not in told:
                        told.add(name)
                        signs, farthest = signatures(tokens, frequent, rank, small)
                        found.append(signs)
                        reaches.append(farthest)
                        classes.append(np.full(len(signs), name))
                yield pa.RecordBatch.from_pydict({"sig": np.concatenate(found).view(np.int64),
                                                  "class": np.concatenate(classes),
                                                  "reach": np.concatenate(reaches)})

        rows = self.texts.mapInArrow(emit, "sig long, class long, reach long")
        spread = F.when(F.col("sig") % 2 == 0, F.col("sig")).otherwise(F.xxhash64("sig", "class"))
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        met = rows.repartition(parts, spread).sortWithinPartitions("sig", "class").mapInArrow(
            _grouped, "list long, class long, reach long")
        return self._stored(met.groupBy("list", "class").agg(F.max("reach").alias("reach")), "lists")

    def _links(self, lists: DataFrame) -> DataFrame:
        """Verified links that connect every group."""
        needed = self.spark.sparkContext.broadcast(_filter_of(lists))

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            told: set[int] = set()
            for batch in _pieces(batches):
                classes, sizes, values, sketches = [], [], [], []
                for tokens in shingle_sets(batch["text"]):
                    name = set_class(tokens)
                    if len(tokens) and name not in told and _has_bit(needed.value, np.array([name]))[0]:
                        told.add(name)
                        classes.append(name)
                        sizes.append(len(tokens))
                        sketches.append(_sketch(tokens))
                        values.append(_packed(tokens))
                yield pa.RecordBatch.from_pydict({
                    "class": pa.array(classes, pa.int64()), "size": pa.array(sizes, pa.int64()),
                    "sketch": pa.array(sketches, pa.binary()), "set": pa.array(values, pa.binary())})

        # Sets stay as each task found them.  Few of them are compared as a whole, and only those are shuffled.
        self.sets = self._stored(self.texts.mapInArrow(sets, "class long, size long, sketch binary, set binary"), "sets")
        known = self._stored(self.sets.select("class", "size", "sketch").dropDuplicates(["class"]), "sketches")
        self._release()
        total, sketched, count = known.agg(F.sum(F.col("size") * F.when(F.col("size") > LONG, 8).otherwise(4)),
                                           F.sum(F.length("sketch")), F.count("*")).first()
        self.width, self.portion = (total or 0) / max(1, count), max(PORTION, (total or 0) / 4)
        component = lists.select("class", F.col("class").alias("component")).distinct()
        links, tried = None, None
        for step in range(3):
            placed = _centred(lists.join(component, "class"))
            if step == 0:  # one centre for each set
                pairs = placed.where("component != main").groupBy("class").agg(
                    F.min("centre").alias("centre")).select(*_ordered("class", "centre"))
            elif step == 1:  # all centres of crowded lists
                pairs = placed.where((F.col("outside") > CROWD) & (F.col("component") != F.col("main"))).select(
                    *_ordered("class", "centre"))
            else:
                pairs = self._with_outsiders(placed, known.select("class", "size"))
            pairs = pairs.distinct()
            if tried is not None:
                pairs = pairs.join(tried, ["a", "b"], "left_anti")
            # Pairs are stored before anything joins them: where they are few, Spark sees it
            # from the files and need not shuffle the sets.
            pairs = self._stored(pairs, f"pairs{step}")
            # Sketches are small and rule out most pairs; only the others meet with whole sets.
            both = F.col("first.size") + F.col("second.size")
            close = ((100 * F.least("first.size", "second.size") >= PERCENT * F.greatest("first.size", "second.size"))
                     & (_least_different("first.sketch", "second.sketch") * (100 + PERCENT) <= both * (100 - PERCENT)))
            near = self._compared(pairs, known.select("class", F.struct("size", "sketch").alias("of")),
                                  (sketched or 0) / max(1, count),
                                  lambda sketched: sketched.where(close).select("a", "b"), f"near{step}")
            result = self._compared_sets(near, lambda whole: whole.select(
                "a", "b", _linked("first", "second").alias("linked")), f"judged{step}")
            met, new = result.select("a", "b"), result.where("linked").select("a", "b")
            tried = met if tried is None else tried.unionByName(met)
            links = new if links is None else links.unionByName(new)
            if step < 2:
                found = connected_components(links).withColumnRenamed("node", "class")
                component = lists.select("class").distinct().join(found, "class", "left").select(
                    "class", F.coalesce("component", "class").alias("component")).checkpoint()
        return links

    def _with_outsiders(self, placed: DataFrame, sizes: DataFrame) -> DataFrame:
        """All pairs of different components that may be linked.

        At least one of the two is outside the component of their list's centre.
        """
        members = self._stored(placed.join(sizes, "class"), "members")
        lists = self._stored(_crowded(members), "crowded")
        members = members.join(lists, "list", "left")

        crowded = members.where("crowded").select("class", "centre", "component", "main", "size").distinct()
        beside = self._compared_sets(crowded.select("class", "centre"), lambda whole: whole.select(
            "class", "centre", _beside("first", "second").alias("beside")).select("class", "centre", "beside.*"), "shared")
        beside = self._stored(crowded.join(beside, ["class", "centre"]), "beside")
        # Rare ones first, so that the place of the first shared one bounds the partner's size.
        rest = beside.select("centre", "class", "component", "main", "size", F.explode("rest").alias("token"))
        often = rest.groupBy("centre", "token").agg(F.count("*").alias("often")).where("often > 1")
        place = F.size("rest") - F.col("left")
        rest = rest.join(often, ["centre", "token"]).withColumn("left", F.row_number().over(
            Window.partitionBy("centre", "class").orderBy(F.desc("often"), "token")))
        rest = self._stored(rest.join(beside.select("centre", "class", "rest"), ["centre", "class"]).withColumn(
            "reach", _largest_partner(F.col("size") - place)).where(F.col("reach") * 100 >= F.col("size") * PERCENT).drop(
            "rest", "left", "often"), "rest")
        one, two = rest, rest.where("component != main").select(
            "centre", "token", F.col("class").alias("other"), F.col("component").alias("apart"),
            F.col("size").alias("other_size"), F.col("reach").alias("farthest"))
        by_rest = one.join(two, ["centre", "token"]).where(
            "component != apart and size <= farthest and other_size <= reach")

        # In a crowded list, partners larger than this share a shingle that the centre lacks.
        covered = beside.select("class", "centre", F.lit(True).alias("crowded"),
                                _largest_partner(F.col("shared")).alias("covered"))
        least = F.col("size") * PERCENT / 100
        outside = members.where("component != main").join(covered, ["class", "centre", "crowded"], "left").withColumn(
            "farthest", F.least("reach", "covered")).where(F.col("farthest") >= least).select(
            "list", F.col("class").alias("other"), F.col("component").alias("apart"),
            F.col("size").alias("other_size"), F.col("farthest"),
            F.explode(F.sequence(_size_step(least), _size_step(F.col("farthest")))).alias("step"), "pieces").select(
            "*", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")).drop("pieces")
        by_size = members.select("list", "class", "component", "size", "reach", _size_step(F.col("size")).alias("step"),
                                 F.pmod(F.xxhash64("class"), "pieces").alias("piece")).join(
            outside, ["list", "step", "piece"]).where(
            "component != apart and size <= farthest and other_size <= reach")
        pair = _ordered("class", "other")
        return by_rest.select(*pair).unionByName(by_size.select(*pair))

    def membership(self) -> DataFrame:
        """Each document's class, set size and group; alone, a class is its own group."""
        return self.documents.join(self.groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
            "group", F.coalesce("component", "class")).drop("component")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and component of every document; the smallest id names a component."""
    found = NearDuplicates(read_table(spark, root, "documents").select("doc_id", "text")).membership()
    names = found.where("group is not null").groupBy("group").agg(F.min("id").alias("name"))
    return found.join(names, "group", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("name", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, that with the smallest id; texts without words all stay.

    Of rows repeated with the same id and text, one stays.
    """
    found = NearDuplicates(docs, key, text).membership().where("group is not null")
    least = F.struct(F.col("id").isNull(), "id", "row")
    chosen = found.groupBy("group").agg(F.min(least).alias("first")).select("first.id", "first.row")
    row, name, times = (spare_name(docs, base) for base in ("text_hash", "chosen", "times"))
    copies = found.groupBy("id", "row").agg(F.count("*").alias(times))
    chosen = chosen.join(copies, (chosen.id.eqNullSafe(copies.id)) & (chosen.row == copies.row)).select(
        chosen.id.alias(name), chosen.row.alias(row), times)
    marked = docs.withColumn(row, F.xxhash64(text))
    empty = docs.where(~F.coalesce(F.col(text), F.lit("")).rlike(r"[^ \t-\r]"))
    kept = marked.join(chosen, marked[key].eqNullSafe(chosen[name]) & (marked[row] == chosen[row]))
    once = kept.where(F.col(times) == 1).select(*docs.columns)
    again = kept.where(F.col(times) > 1).select(*docs.columns).dropDuplicates([key, text])
    return once.unionByName(again).unionByName(empty)
