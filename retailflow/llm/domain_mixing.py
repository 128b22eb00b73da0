"""Mixing documents so that the expected tokens of each domain match target weights.

A document need not belong to one domain.  A classifier, trained on labelled
texts, gives each document its probabilities over the domains, and its tokens
count for all of them in that proportion.  Every document then gets a rate: how
often it should occur in the mixture, 0 or more.  The rates minimise

    sum over domains of (expected tokens - target)^2 / tokens before mixing

by projected gradient descent from 1, the rate of an unmixed corpus.  One step
needs the domain totals, one number per domain, which Spark sums over all
documents; the rates themselves stay distributed.  As each rate follows from the
document's probabilities and the past totals, it is computed anew instead of
stored.

A rate of 2.3 stands for two copies, and a third with probability 0.3, drawn from
a hash of the document.  Null and empty texts have no tokens and rate 1.  Rows
with null domains aren't learned from; with fewer than two known domains all
rates only meet the total.  Domains without a target get weight 0.

Sources can have target shares too.  A document surely belongs to its one source, so
sources join the same fit as further domains with probability 0 or 1.  Sources
without a target share what the others leave.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from ..session import run_folder, ship_package
from .columns import read_table, spare_name
from .language_codes import labelled_sample
from .trigrams import profiles

SAMPLE_ROWS = 3000
STEPS = 40


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posterior(self, features: np.ndarray) -> np.ndarray:
        score = features @ self.weights + self.bias
        likely = np.exp(score - score.max(1, keepdims=True))
        return likely / likely.sum(1, keepdims=True)


def fit_domains(labelled: DataFrame, text: str, domain: str,
                sample_rows: int = SAMPLE_ROWS, rounds: int = 150) -> DomainModel:
    """Softmax regression on letter trigrams of a balanced sample."""
    features, labels = labelled_sample(labelled, text, domain, sample_rows)
    domains = sorted(set(labels.tolist())) or [""]
    truth = np.array([[label == d for d in domains] for label in labels], np.float32).reshape(
        len(labels), len(domains))
    weights = np.zeros((features.shape[1], len(domains)), np.float32)
    bias = np.zeros(len(domains), np.float32)
    model = DomainModel(tuple(domains), weights, bias)
    for _ in range(rounds if len(labels) else 0):
        error = (truth - model.posterior(features)) / len(labels)
        weights += 8 * (features.T @ error - 1e-5 * weights)
        bias += error.sum(0)
    return model


def with_posteriors(docs: DataFrame, model: DomainModel, text: str, name: str) -> DataFrame:
    """Add the probabilities of the model's domains, in their order."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf(ArrayType(DoubleType()))
    def posterior(texts: pd.Series) -> pd.Series:
        rows: list[list[float]] = []
        for start in range(0, len(texts), 256):
            rows += shared.value.posterior(profiles(texts.iloc[start:start + 256].tolist())).tolist()
        return pd.Series(rows, dtype=object)

    return docs.withColumn(name, posterior.asNondeterministic()(F.col(text)))


def rate_after(posterior: Column, history: list[list[float]]) -> Column:
    """The rate that gradient steps with these gradients lead to, starting at 1."""
    if not history:
        return F.lit(1.0)
    steps = F.array(*[F.array(*[F.lit(value) for value in step]) for step in history])
    return F.aggregate(steps, F.lit(1.0), lambda rate, step: F.greatest(
        F.lit(0.0), rate - F.aggregate(F.zip_with(posterior, step, lambda p, e: p * e), F.lit(0.0),
                                       lambda a, b: a + b)))


def fit_rates(documents: DataFrame, posterior: str, tokens: str, target: list[float],
              steps: int = STEPS, groups: int = 1) -> tuple[list[list[float]], list[float]]:
    """Gradient by domain of each step, and the shares of all tokens reached at the end.

    A document's probabilities add up to ``groups``.
    """
    size = len(target)
    history: list[list[float]] = []
    total = documents.agg(F.sum(F.col(tokens).cast("double"))).first()[0]
    if not total:
        return history, [0.0] * size
    for _ in range(steps + 1):
        mass = F.col(tokens) * rate_after(F.col(posterior), history)
        sums = documents.agg(*[F.sum(mass * F.col(posterior)[k]) for k in range(size)]).first()
        reached = [float(value or 0) / total for value in sums]
        start = reached if not history else start
        error = [r - t for r, t in zip(reached, target)]
        if len(history) == steps or max(map(abs, error)) < 1e-4:
            break
        # Steps scaled by the first shares and the sum of the probabilities can't overshoot.
        history.append([e / s / groups if s > 0 else 0.0 for e, s in zip(error, start)])
    return history, reached


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float], text: str = "text",
        domain: str = "domain", name: str = "mixing", source: str = "source",
        source_weights: dict[str, float] | None = None) -> DataFrame:
    """Add a struct ``name``: ``tokens``, ``domains`` (probabilities), ``rate`` and ``copies``.

    ``labelled`` has texts with a known ``domain``.  Tokens are words here.
    ``source_weights`` are shares of all tokens by the column ``source``.  A column
    called ``name`` is replaced.
    """
    model = fit_domains(labelled, text, domain)
    wanted = np.array([max(weights.get(d, 0.0), 0.0) for d in model.domains])
    target = (wanted / wanted.sum() if wanted.sum() else np.full(len(wanted), 1 / len(wanted))).tolist()
    tokens = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^ \t-\r]+"))
    seed, p = spare_name(docs, "mixing_seed"), spare_name(docs, "mixing_domains")
    count = spare_name(docs, "mixing_tokens")
    scored = with_posteriors(docs.withColumn(count, tokens.cast("long")).withColumn(
        seed, F.xxhash64(F.lit(17), *[c for c in docs.columns if c != text], text)), model, text, p)
    # Only probabilities and tokens are stored for the gradient steps, not the texts.
    folder = run_folder(docs.sparkSession, "domain_mixing")
    member, groups = F.col(p), 1
    if source_weights:
        shares = {s: max(share, 0.0) for s, share in source_weights.items()}
        whole = max(1.0, sum(shares.values()))
        known = [F.coalesce(F.col(source) == s, F.lit(False)) for s in shares]
        other = ~F.coalesce(F.col(source).isin(*shares), F.lit(False))
        member, groups = F.concat(member, F.array(*[c.cast("double") for c in (*known, other)])), 2
        target += [share / whole for share in shares.values()] + [1 - sum(shares.values()) / whole]
    scored.select(member.alias(p), count).write.parquet(folder)
    history, _ = fit_rates(docs.sparkSession.read.parquet(folder), p, count, target, groups=groups)
    rate = F.when(F.col(count) > 0, rate_after(member, history)).otherwise(1.0)
    draw = F.pmod(F.col(seed), F.lit(2**31)) / 2**31
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return scored.withColumn(name, F.struct(
        F.col(count).alias("tokens"), F.col(p).alias("domains"), rate.alias("rate"),
        copies.alias("copies"))).drop(seed, p, count)


#: Share of the training tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def mix_languages(docs: DataFrame, weights: dict[str, float] | None = None,
                  name: str = "mixing", source_weights: dict[str, float] | None = None) -> DataFrame:
    """Add rates that bring the languages of ``docs`` to token shares, learning from ``lang``.

    With ``source_weights``, the rates bring the column ``source`` to these shares as well.
    """
    labelled = docs.select("text", F.col("lang").alias("domain"))
    return mix(docs, labelled, weights or LANGUAGE_WEIGHTS, name=name,
               source_weights=source_weights)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, domain probabilities, rate and copies of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return mix_languages(docs).select("doc_id", "mixing.*")
