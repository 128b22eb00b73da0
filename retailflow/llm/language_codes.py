"""Language identification with error-correcting output codes.

Each language gets a codeword of bits, and one linear classifier on letter
trigrams predicts each bit.  Decoding picks the language whose codeword loses
least against the predicted margins, weighting each bit by how well its
classifier did; a few wrong bits are corrected.  When a second language comes
close, the row is flagged as ambiguous.

The classifiers are fitted on a sample of labelled texts, at most
``sample_rows`` and equally many from each language; prediction covers every
whole text.  Null texts and texts without letters are ``und`` with score 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, StringType, StructField,
                               StructType)

from ..session import ship_package
from .columns import read_table
from .trigrams import SIZE, has_letter, profile, profiles

UNKNOWN = "und"
SAMPLE_ROWS = 3000


@pandas_udf(BinaryType())
def packed_profile(texts: pd.Series) -> pd.Series:
    return pd.Series([profile(text).astype(np.float16).tobytes() for text in texts], dtype=object)


def labelled_sample(labelled: DataFrame, text: str, label: str,
                    sample_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Profiles and labels of at most about ``sample_rows`` rows, balanced over the labels."""
    ship_package(labelled.sparkSession)
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sizes = {row[0]: row[1] for row in known.groupBy(label).count().collect()}
    each = sample_rows / max(len(sizes), 1)
    rows = known.sampleBy(label, {k: min(1.0, each / n) for k, n in sizes.items()}, seed=11).select(
        packed_profile(F.col(text)), label).collect()
    features = np.array([np.frombuffer(row[0], np.float16) for row in rows], np.float32)
    return features.reshape(-1, SIZE), np.array([row[1] for row in rows], dtype=object)


def codewords(count: int) -> np.ndarray:
    """One codeword of +1 and -1 per class, with a large least distance between any two.

    Up to five classes take every way to split them in two; more take the best
    of many random codes.
    """
    if count <= 5:
        splits = np.arange(1, 2 ** max(count - 1, 0))
        return np.stack([np.where(splits >> k & 1, 1, -1) for k in range(count)]) if count else \
            np.zeros((0, 0), int)
    length = int(np.ceil(6 * np.log2(count)))
    rng, best, reached = np.random.default_rng(2), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (count, length))
        agreement = code @ code.T - 2 * length * np.eye(count)
        distance = (length - agreement.max()) / 2
        if distance > reached and (abs(code.sum(0)) < count).all():
            best, reached = code, distance
    return best


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    bit_weight: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order of the languages from best to worst, and their probabilities, by row."""
        margins = features @ self.weights + self.bias
        loss = np.maximum(0, 1 - margins[:, None, :] * self.code[None]) @ self.bit_weight
        likely = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
        likely /= likely.sum(1, keepdims=True)
        return np.argsort(loss, axis=1, kind="stable"), likely


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang",
                  sample_rows: int = SAMPLE_ROWS, ridge: float = 0.1) -> LanguageModel:
    """Fit one least-squares classifier per bit of the languages' codewords."""
    features, labels = labelled_sample(labelled, text, label, sample_rows)
    languages = sorted(set(labels.tolist()))
    code = codewords(len(languages)).astype(np.float32)
    if not code.size:
        return LanguageModel(tuple(languages), np.zeros((len(languages), 1)), np.ones(1),
                             np.zeros((SIZE, 1)), np.zeros(1))
    target = code[[languages.index(label) for label in labels]]
    middle, bias = features.mean(0), target.mean(0)
    centred = features - middle
    # Fewer rows than trigram slots or not, one system of at most SIZE unknowns is solved.
    gram = centred.T @ centred + ridge * np.eye(SIZE, dtype=np.float32)
    weights = np.linalg.solve(gram, centred.T @ (target - bias))
    right = ((centred @ weights + bias) * target > 0).mean(0)
    trust = np.maximum(right - 0.5, 0.01)
    return LanguageModel(tuple(languages), code, trust / trust.sum(), weights,
                         bias - middle @ weights)


PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType()),
                         StructField("ambiguous", BooleanType())])


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     name: str = "language") -> DataFrame:
    """Add the language, its probability and whether another one comes close."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for start in range(0, len(texts), 256):
            part = texts.iloc[start:start + 256].tolist()
            if not model.languages:
                rows += [(UNKNOWN, 0.0, False)] * len(part)
                continue
            order, likely = model.decode(profiles(part))
            for text, best, p in zip(part, order, likely):
                second = p[best[1]] if len(best) > 1 else 0.0
                rows.append((model.languages[best[0]], float(p[best[0]]),
                             bool(second > p[best[0]] / 2)) if has_letter(text)
                            else (UNKNOWN, 0.0, False))
        return pd.DataFrame(rows, columns=PREDICTION.names)

    return docs.withColumn(name, predicted.asNondeterministic()(F.col(text)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document; a third of them is held out from learning."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_languages(docs.where(part != 1))
    return predict_language(docs, model).select(
        "doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")
