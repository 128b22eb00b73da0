"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad.  A line's own measures (letters in capitals,
digits, symbols, punctuation, length, repetition) and those of the lines before
and after it speak for one label, and neighbouring lines prefer the same one.
Forward-backward sums give each line's probability of being good; their mean,
weighted by the lines' lengths, becomes the document's score.

The field is fitted on a sample of labelled documents, at most ``sample_rows``
and equally many good and bad ones.  Scoring covers every whole text.  Null
and empty texts count as one empty line and get a score too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType

from ..session import ship_package
from .columns import read_table

SAMPLE_ROWS = 2000
CHAIN = 64
GOOD_FROM = 0.3

LOWER, CAPITAL, DIGIT, BLANK, SYMBOL, END, MARK, OTHER = range(8)


def _character_class(byte: int) -> int:
    c = chr(byte)
    return (OTHER if byte >= 128 else LOWER if c.islower() else CAPITAL if c.isupper()
            else DIGIT if c.isdigit() else SYMBOL if c in "#*$%&|<>{}[]\\~^=_" else END if c in ".!?"
            else BLANK if byte <= 32 else MARK)


_CLASS = np.array([_character_class(b) for b in range(256)], np.uint8)
MEASURES = 11


def measure_lines(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of measures for each line, and the lines' lengths in bytes (at least 1)."""
    data = (text or "").encode("utf-8", "replace")
    lines = data.split(b"\n")
    codes = np.frombuffer(data, np.uint8)
    ends = np.cumsum([len(line) + 1 for line in lines])
    line_of = np.repeat(np.arange(len(lines)), np.diff(ends, prepend=0))[:len(codes)]
    counts = np.bincount(line_of * 8 + _CLASS[codes], minlength=8 * len(lines)).reshape(-1, 8)
    words, distinct, again, seen = [], [], [], set()
    for line in lines:
        own = line.split()
        words.append(len(own))
        distinct.append(len(set(own)))
        again.append(line in seen and bool(own))
        seen.add(line)
    n_words = np.maximum(words, 1)
    length = np.maximum(counts.sum(1), 1)
    letters = np.maximum(counts[:, LOWER] + counts[:, CAPITAL], 1)
    measures = np.stack([
        np.ones(len(lines)), counts[:, CAPITAL] / letters, counts[:, DIGIT] / length,
        np.minimum(counts[:, SYMBOL] / n_words, 3), np.minimum(counts[:, END] / n_words, 3),
        counts[:, MARK] / length, counts[:, OTHER] / length, np.log1p(length) / 8,
        np.minimum(length / n_words, 40) / 10, 1 - np.array(distinct) / n_words,
        np.array(again, float)], 1)
    return measures.astype(np.float32), length


def with_neighbours(measures: np.ndarray) -> np.ndarray:
    """Each line's measures, then those of the line before and after it, zeros beyond the ends."""
    around = np.pad(measures, ((1, 1), (0, 0)))
    return np.hstack([measures, around[:-2], around[2:]])


def _passed_on(odds: np.ndarray, same: float) -> np.ndarray:
    """Log odds that a line hands to its neighbour, which prefers the same label by ``same``."""
    return np.logaddexp(odds + same, 0) - np.logaddexp(odds, same)


def marginals(own: np.ndarray, sizes: np.ndarray, same: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``own`` holds each line's log odds, one padded row per document of
    ``sizes`` lines.  Returns the log odds given the whole document, and for
    each line the probability that the next one has the same label.
    """
    rows, longest = own.shape
    ahead, back = own.copy(), np.zeros_like(own)
    for i in range(1, longest):
        ahead[:, i] += _passed_on(ahead[:, i - 1], same)
    for i in range(longest - 2, -1, -1):
        inside = i + 1 < sizes
        back[:, i] = np.where(inside, _passed_on(own[:, i + 1] + back[:, i + 1], same), 0)
    left, right = ahead[:, :-1], (own + back)[:, 1:]
    agree = np.logaddexp(left + right, 0) + same
    differ = np.logaddexp(left, right)
    return ahead + back, 1 / (1 + np.exp(differ - agree))


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray
    same: float
    slope: float
    shift: float

    def raw_scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted share of good lines, in log odds."""
        scores = np.zeros(len(documents))
        # Documents of like length share a block, so that little of it is padding.
        order = np.argsort([len(length) for _, length in documents], kind="stable")
        for start in range(0, len(order), 256):
            block = order[start:start + 256]
            sizes = np.array([len(documents[i][1]) for i in block])
            own = np.zeros((len(block), sizes.max()))
            weight = np.zeros_like(own)
            for row, i in enumerate(block):
                measures, length = documents[i]
                own[row, :len(length)] = with_neighbours(measures) @ self.weights
                weight[row, :len(length)] = length
            odds, _ = marginals(own, sizes, self.same)
            good = (weight / (1 + np.exp(-np.clip(odds, -30, 30)))).sum(1) / weight.sum(1)
            scores[block] = np.log(np.clip(good, 1e-6, 1 - 1e-6) / np.clip(1 - good, 1e-6, 1))
        return scores

    def scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.raw_scores(documents) + self.shift)))


def train(documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, good_share: float,
          rounds: int = 120) -> LineField:
    """Maximise the field's likelihood, every line carrying its document's label.

    The last step fits the document score to the labels, for a corpus in which
    ``good_share`` of the documents are good.
    """
    if len(set(labels.tolist())) < 2:
        certain = 0.0 if not len(labels) else 5.0 if labels[0] else -5.0
        return LineField(np.zeros(3 * MEASURES), 0.0, 0.0, certain)
    # Long documents are cut into chains of 64 lines; each document counts once.
    inputs = np.vstack([with_neighbours(measures) for measures, _ in documents])
    counts = np.array([len(length) for _, length in documents])
    document = np.repeat(np.arange(len(documents)), counts)
    line = np.arange(len(inputs)) - np.repeat(np.cumsum(counts) - counts, counts)
    row, column = np.cumsum(line % CHAIN == 0) - 1, line % CHAIN
    sizes = np.bincount(row)
    weight = 1 / counts[document] / len(documents)
    weights = np.zeros((len(sizes), sizes.max()))
    weights[row, column] = weight
    theta, same = np.zeros(3 * MEASURES), 0.5
    speed, same_speed = np.zeros_like(theta), 0.0
    for _ in range(rounds):
        own = np.zeros_like(weights)
        own[row, column] = inputs @ theta
        odds, agree = marginals(own, sizes, same)
        good = 1 / (1 + np.exp(-np.clip(odds[row, column], -30, 30)))
        speed = 0.9 * speed + (weight * (labels[document] - good)) @ inputs - 1e-4 * theta
        same_speed = 0.9 * same_speed + (weights[:, 1:] * (1 - agree)).sum() - 0.05 * same
        theta, same = theta + speed, float(np.clip(same + 0.2 * same_speed, 0, 2))
    field = LineField(theta, same, 1.0, 0.0)
    raw = field.raw_scores(documents)
    balance = np.where(labels == 1, good_share / labels.mean(),
                       (1 - good_share) / (1 - labels.mean()))
    slope, shift = 0.5, 0.0
    for _ in range(2000):
        error = balance * (labels - 1 / (1 + np.exp(-(slope * raw + shift))))
        slope, shift = slope + 0.02 * (error * raw).mean(), shift + 0.2 * error.mean()
    return LineField(theta, same, max(slope, 0.05), shift)


@pandas_udf(BinaryType())
def _packed_lines(texts: pd.Series) -> pd.Series:
    return pd.Series([np.hstack([m, n[:, None]]).astype(np.float32).tobytes()
                      for m, n in map(measure_lines, texts)], dtype=object)


def fit_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> LineField:
    """Fit the field on a balanced sample of the documents that ``labels`` marks 0 or 1."""
    ship_package(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(label).alias(label))
    sizes = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    chosen = known.sampleBy(label, {k: min(1.0, sample_rows / 2 / n) for k, n in sizes.items()},
                            seed=5)
    # The sample is bounded, so it can go to every task; the texts stay where they are.
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(
        _packed_lines(F.col(text)), label).collect()
    documents = []
    for row in rows:
        lines = np.frombuffer(row[0], np.float32).reshape(-1, MEASURES + 1)
        documents.append((lines[:, :-1], lines[:, -1].astype(float)))
    good_share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    return train(documents, np.array([int(row[1]) for row in rows]), good_share)


def score_quality(docs: DataFrame, field: LineField, text: str = "text",
                  name: str = "score") -> DataFrame:
    """Add the probability that each text is good."""
    ship_package(docs.sparkSession)

    @pandas_udf(DoubleType())
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([
            field.scores([measure_lines(text) for text in texts.iloc[start:start + 1024]])
            for start in range(0, len(texts), 1024)] or [np.zeros(0)]))

    return docs.withColumn(name, scored.asNondeterministic()(F.col(text)))


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    field = fit_field(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return score_quality(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
