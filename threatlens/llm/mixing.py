"""Mix documents to target weights by domain, where each document belongs to domains by degrees.

A classifier fitted to a labelled table gives each text's domain posteriors. Rates are then fitted by
projected-gradient least squares: every document gets a rate of 0 or more, such that the expected
tokens of each domain, rate x tokens x posterior summed over all documents, match its target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import stored
from threatlens.llm.language import BUCKETS, inverse_frequencies, labelled_trigrams, trigram_vectors, weighted
from threatlens.llm.pieces import pieces
from threatlens.llm.workers import importable


STALLED = 20  # steps after which the gap to the targets must have shrunk


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression over letter trigrams."""

    names: list[str]
    idf: np.ndarray
    weights: np.ndarray
    priors: np.ndarray

    def posteriors(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Belief in each domain; a text without a letter has the shares of the labelled rows."""
        if not self.names:
            return [self.priors] * len(texts)
        found: list[np.ndarray] = []
        for vectors, totals in trigram_vectors(texts, self.idf):
            belief = _softmax(vectors @ self.weights[:-1] + self.weights[-1])
            found.extend(np.where(totals[:, None] > 0, belief, self.priors).astype(float))
        return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    belief = np.exp(scores - scores.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def fit_domains(labelled: DataFrame, per_domain: int = 1000, steps: int = 150) -> DomainModel:
    """Fit ``labelled`` (``text, domain``) on a sample of about ``per_domain`` texts of each domain.

    Without any, the model knows no domain.
    """
    names, at, grams = labelled_trigrams(labelled, "domain", per_domain)
    idf = inverse_frequencies(grams)
    vectors = np.hstack([weighted(grams, idf), np.ones((len(grams), 1))]).astype(np.float32)
    truth = np.eye(len(names), dtype=np.float32)[at]
    weights, speed = np.zeros((BUCKETS + 1, len(names)), np.float32), 0.0
    for _ in range(steps if len(vectors) else 0):
        speed = 0.9 * speed + vectors.T @ (truth - _softmax(vectors @ weights)) / len(vectors)
        weights = weights + 2.0 * speed - 1e-4 * weights
    priors = truth.mean(axis=0) if len(truth) else np.zeros(len(names))
    return DomainModel(names, idf, weights, priors)


def with_posteriors(docs: DataFrame, model: DomainModel, vocabulary: str) -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_tokens`` in ``vocabulary`` and ``posteriors``, by ``model.names``."""
    @F.pandas_udf("n_tokens long, posteriors array<double>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        known, whole = pieces(vocabulary), texts.tolist()
        return pd.DataFrame({
            "n_tokens": np.array([known.count(t or "") for t in whole], dtype=np.int64),
            "posteriors": pd.Series(model.posteriors(whole), dtype=object),
        })

    rows = importable(docs).select(F.struct("*").alias("row"), judged("text").alias("judged"))
    return rows.select("row", "judged.n_tokens", "judged.posteriors")


def _rates(posteriors: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after all ``steps``: each moves a document against its domains' excess, and stops at 0."""
    rates = np.ones(len(posteriors))
    for step in steps:
        rates = np.maximum(0.0, rates - posteriors @ step)
    return rates


def fit_rates(scored: DataFrame, names: list[str], targets: dict[str, float], most_growth: float = 4.0, tolerance: float = 1e-4) -> np.ndarray:
    """Gradient steps whose rates bring each domain's share of all tokens to ``targets``.

    ``scored`` is read once for each step; a task sums its documents' expected tokens by domain, so only
    those few sums travel. The rates of a document follow from its posteriors and the steps so far, so
    nothing else is kept. The total is the least that asks for no fewer tokens of a domain than there are, but at
    most ``most_growth`` times the tokens of all. Steps go on until every share is within ``tolerance`` of the total;
    an error names the gap if they no longer bring it nearer, as where no document is of a domain with a target.
    """
    if not names:
        return np.zeros((0, 0))
    weights = np.array([targets.get(n, 0.0) for n in names], dtype=float)
    if weights.sum() <= 0:
        raise ValueError(f"No target is for a domain of the labelled table: {names}")
    weights /= weights.sum()

    def totals(steps: np.ndarray) -> np.ndarray:
        def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((2, len(names)))
            for batch in batches:
                if len(batch):
                    p, n = np.stack(batch["posteriors"]), batch["n_tokens"].to_numpy(float)
                    total += [(_rates(p, steps) * n) @ p, (n[:, None] * p * p).sum(axis=0)]
            yield pd.DataFrame({"domain": range(len(names)), "tokens": total[0], "curve": total[1]})

        found = importable(scored).select("n_tokens", "posteriors").mapInPandas(summed, "domain int, tokens double, curve double")
        rows = found.groupBy("domain").agg(F.sum("tokens"), F.sum("curve")).orderBy("domain").collect()
        return np.array([[r[1], r[2]] for r in rows]).T if rows else np.zeros((2, len(names)))

    steps = np.zeros((0, len(names)))
    now, curve = totals(steps)
    wanted = weights * min(max((n / w for n, w in zip(now, weights) if w > 0), default=0.0), most_growth * now.sum())
    gaps = [np.abs(now - wanted).max()]
    while gaps[-1] > tolerance * max(wanted.sum(), 1.0):
        if len(gaps) > STALLED and gaps[-1] > 0.9 * gaps[-1 - STALLED]:
            raise ValueError(f"The targets cannot be met: {dict(zip(names, (now / now.sum()).round(4)))} instead of {dict(zip(names, weights.round(4)))}")
        # The least-squares gradient, scaled by each domain's own curvature.
        steps = np.vstack([steps, (now - wanted) / np.maximum(curve, 1.0)])
        now = totals(steps)[0]
        gaps.append(np.abs(now - wanted).max())
    return steps


def rated(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], vocabulary: str) -> tuple[DataFrame, DomainModel]:
    """``row, n_tokens, posteriors, rate`` for every row of ``docs``, and the fitted classifier."""
    model = fit_domains(labelled)
    scored = stored(with_posteriors(docs, model, vocabulary), "posteriors")
    steps = fit_rates(scored, model.names, targets)

    @F.pandas_udf("double")
    def rate(posteriors: pd.Series) -> pd.Series:
        return pd.Series(_rates(np.stack(posteriors), steps) if len(posteriors) else [], dtype=float)

    return scored.withColumn("rate", rate("posteriors")), model


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, domain, posterior, rate`` of every document: its likeliest domain, and its rate.

    Null and empty texts have no tokens and get a rate like any other; repeated rows each give a row. If no labelled
    text has a domain, documents have none and keep rate 1; an empty table gives no row.
    """
    rows, model = rated(docs.select("doc_id", "text"), labelled, targets, vocabulary)
    names = F.array(*[F.lit(n) for n in model.names]).cast("array<string>")
    top = F.array_max("posteriors")
    domain = F.element_at(names, F.array_position("posteriors", top).cast("int"))
    return rows.select("row.doc_id", "n_tokens", domain.alias("domain"), top.alias("posterior"), "rate")


def repeat_to_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], vocabulary: str) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says; a rate's fraction is drawn by a hash of the row."""
    rows, _ = rated(docs, labelled, targets, vocabulary)
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / float(1 << 30)
    copies = F.floor("rate") + F.when(draw < F.col("rate") % 1, 1).otherwise(0)
    return rows.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("row.*")
