"""Quality filtering by rules that vote, weighted by how reliable each rule turns out to be.

Every rule looks at a few counts of a text and votes good, bad or very bad, or
abstains.  No labels are needed: expectation-maximisation over the corpus's
vote patterns estimates how often each rule is right, and a document is kept
when its posterior probability of being good is high enough.  A count that is
somewhat odd therefore doesn't reject a document that the other rules find good;
an extreme one, or several odd ones, can.

The counts come from one pass over the whole texts.  Only the table of vote
patterns (at most 4 to the power of the number of rules) reaches the driver.

Null texts count as empty.  Empty texts and texts below the base limits are
rejected.  Repeated rows each get the same verdict; other columns pass through.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from ..session import ship_package
from .columns import read_table, spare_name

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

GOOD, ABSTAIN, BAD, VERY_BAD = range(4)
RULES = ("length", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals",
         "sentence_ends")

_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_BLANK = np.isin(np.arange(256), list(BLANKS))
_MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words which the text holds twice or more."""
    starts = len(words) - size + 1
    if starts < 2 or len(set(words)) == len(words):
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[k:k + starts] * _MIX[k] for k in range(size))
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only name candidates; the words themselves decide.
    candidates = np.flatnonzero(np.isin(windows, twice)).tolist()
    found = Counter(tuple(words[i:i + size]) for i in candidates)
    edges = np.zeros(len(words) + 1, np.int64)
    for i in candidates:
        if found[tuple(words[i:i + size])] > 1:
            edges[i] += 1
            edges[i + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(data: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def _vote(value: float, *ranges: tuple[float, float]) -> int:
    """Good inside the first range, no vote inside the second, bad inside the third, else very bad."""
    return next((vote for vote, (low, high) in enumerate(ranges) if low <= value <= high), VERY_BAD)


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, repeated words, and the packed votes."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()  # bytes split at ASCII white space only
    n = len(words)
    chars = len(text or "") - (len(data) - len(data.translate(None, BLANKS)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines, dup_lines = repeated_lines(data)
    repeated = repeated_window_words(words)

    codes = np.frombuffer(data, np.uint8)
    ends = int(np.count_nonzero(_SENTENCE_END[codes[:-1]] & _BLANK[codes[1:]])) + data.endswith(
        (b".", b"!", b"?"))
    upper = len(data) - len(data.translate(None, UPPER))
    lower = len(data) - len(data.translate(None, UPPER.lower()))
    some = max(n, 1)
    votes = (
        _vote(n, (50, float("inf")), (MIN_WORDS, float("inf")), (5, float("inf"))),
        _vote(chars / some, (2.5, 12), (2, 20), (1.5, 40)),
        _vote(symbols / some, (0, 0.02), (0, 0.1), (0, 0.2)),
        _vote(dup_lines / max(lines, 1), (0, 0.1), (0, 0.3), (0, 0.6)) if lines > 2 else ABSTAIN,
        _vote(repeated / some, (0, 0.1), (0, 0.3), (0, 0.6)),
        _vote(upper / (upper + lower), (0, 0.2), (0, 0.5), (0, 0.8)) if upper + lower >= 20 else ABSTAIN,
        _vote(ends / some, (0.01, 0.3), (0, 0.5), (0, 0.8)),
    )
    packed = sum(vote << 2 * k for k, vote in enumerate(votes))
    return n, chars, symbols, dup_lines, repeated, packed


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "votes")


@pandas_udf(StructType([StructField(name, LongType()) for name in COUNTS]))
def _measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=COUNTS, dtype="int64")


#: Nondeterministic for the optimizer, so that a filter on the result doesn't run it twice.
measured = _measured.asNondeterministic()


@dataclass(frozen=True)
class VoteModel:
    """What expectation-maximisation found out about the rules.

    ``accuracy``: by rule, the share of its bad and very bad votes that fall on bad texts.
    ``prior``: log odds that any text is good.
    ``weights``: by rule and vote, what the vote adds to them.
    """

    accuracy: tuple[float, ...]
    prior: float
    weights: tuple[tuple[float, ...], ...]

    def probability(self, votes: Column) -> Column:
        """Probability that a text with these packed votes is good."""
        odds = F.lit(self.prior)
        for k, weights in enumerate(self.weights):
            odds += F.element_at(F.lit(list(weights)), (F.shiftright(votes, 2 * k).bitwiseAND(3) + 1).cast("int"))
        return 1 / (1 + F.exp(-odds))


#: How often good and bad texts get each vote, before any text is seen.
EXPECTED = np.array([[0.97, 0, 0.029, 0.001], [0.7, 0, 0.1, 0.2]])


def estimate(patterns: list[tuple[int, int]], rounds: int = 50) -> VoteModel:
    """Fit good and bad texts to (packed votes, documents) by expectation-maximisation.

    Abstentions carry no evidence.  ``EXPECTED`` counts like as many texts as a hundredth
    of the corpus, at least 100, and good texts keep its small shares of bad votes at most
    threefold, which fixes the meaning of the two classes.
    """
    codes, counts = np.array(patterns or [(0, 0)], np.int64).T
    cast = (codes[:, None] >> 2 * np.arange(len(RULES)) & 3)[:, :, None] == np.arange(4)
    cast[:, :, ABSTAIN] = False
    total = counts.sum()
    imagined = max(total / 100, 100)
    expected = np.repeat(EXPECTED[:, None], len(RULES), 1)
    chance, share = expected, np.array([0.9, 0.1])
    for _ in range(rounds):
        evidence = np.log(np.where(chance > 0, chance, 1))
        score = np.log(share) + np.einsum("prv,crv->pc", cast, evidence)
        member = np.exp(score - score.max(1, keepdims=True))
        member /= member.sum(1, keepdims=True)
        held = member * counts[:, None]
        share = (held.sum(0) + imagined * np.array([0.9, 0.1])) / (total + imagined)
        chance = np.einsum("pc,prv->crv", held, cast) + imagined * expected
        chance /= chance.sum(2, keepdims=True)
        odd = slice(BAD, None)
        chance[0, :, odd] = np.minimum(chance[0, :, odd], 3 * expected[0, :, odd])
        chance[0, :, GOOD] = 1 - chance[0, :, odd].sum(1)
    evidence = np.log(np.where(chance > 0, chance, 1))
    fired = counts @ cast[:, :, BAD:].any(2)
    right = held[:, 1] @ cast[:, :, BAD:].any(2)
    accuracy = np.divide(right, fired, np.ones(len(RULES)), where=fired > 0)
    return VoteModel(tuple(accuracy.tolist()), float(np.log(share[0] / share[1])),
                     tuple(map(tuple, (evidence[0] - evidence[1]).tolist())))


def _failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def fit_votes(docs: DataFrame, text: str = "text") -> VoteModel:
    """Estimate the rules' reliabilities on all documents within the base limits.

    The others are rejected anyway, often by several rules at once that see the same
    repetition; they would make each of these rules look surer than it is alone.
    """
    ship_package(docs.sparkSession)
    votes = docs.select(measured(F.col(text)).alias("m")).where(~_failed(F.col("m"))).groupBy("m.votes").count()
    return estimate([tuple(row) for row in votes.collect()])


def judge(docs: DataFrame, text: str = "text", threshold: float = 0.5,
          name: str = "quality") -> DataFrame:
    """Add a struct column ``name``: the counts, ``base_failed``, ``probability`` and ``kept``."""
    model = fit_votes(docs, text)
    raw = spare_name(docs, "measured")
    counts = docs.withColumn(raw, measured(F.col(text)))
    m = F.col(raw)
    probability = model.probability(m["votes"])
    return counts.withColumn(name, F.struct(
        *[m[c].alias(c) for c in COUNTS], _failed(m).alias("base_failed"),
        probability.alias("probability"),
        (~_failed(m) & (probability >= threshold)).alias("kept"))).drop(raw)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the rules keep, with their own columns only."""
    name = spare_name(docs, "quality")
    return judge(docs, text, name=name).where(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    judged = judge(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in COUNTS[:5]], "quality.base_failed",
                         "quality.kept", "quality.probability")
