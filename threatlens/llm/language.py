"""Language identification by the nearest of several letter-trigram centroids per language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import held_out
from threatlens.llm.hashing import letter_trigrams
from threatlens.llm.workers import importable

BUCKETS = 2048
UNDETERMINED = "und"
SHARPNESS = 25.0  # turns cosines into shares of belief
LENGTH_CLASSES = 24


def weighted(grams: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows of trigram counts."""
    vectors = np.log1p(grams) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def trigram_vectors(texts: Sequence[str | None], idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Normalised vectors of whole texts, a few hundred at a time, and how many trigrams each has."""
    for start in range(0, len(texts), 256):
        grams = np.stack([letter_trigrams(t, len(idf)) for t in texts[start : start + 256]])
        yield weighted(grams, idf), grams.sum(axis=1)


def drawn_texts(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """Distinct ``label, text`` of ``rows``, about ``per_label`` for each value of ``label``, or all if it has fewer.

    Texts are drawn by their hash, at a rate that the number of distinct texts gives, so copies neither
    add to a label's sample nor take from it, and the sample is the same under any partitioning.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col("text").isNotNull()).select(F.col(label).alias("label"), "text")
    counts = rows.select("label", F.xxhash64("text").alias("mark")).distinct().groupBy("label").count().collect()
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r["label"], min(1.0, per_label / r["count"]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(draw < F.element_at(rates, F.col("label"))).distinct()


def labelled_trigrams(rows: DataFrame, label: str, per_label: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, label positions and trigram counts of the texts that ``drawn_texts`` gives."""

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [letter_trigrams(t, BUCKETS).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "grams": grams})

    found = importable(drawn_texts(rows, label, per_label)).mapInPandas(vectors, "label string, grams binary").collect()
    found.sort(key=lambda r: (r["label"], bytes(r["grams"])))
    names = sorted({r["label"] for r in found})
    grams = np.stack([np.frombuffer(r["grams"], np.float32) for r in found]) if found else np.zeros((0, BUCKETS), np.float32)
    lettered = grams.sum(axis=1) > 0
    at = np.array([names.index(r["label"]) for r in found], dtype=np.int64)
    return names, at[lettered], grams[lettered]


def inverse_frequencies(grams: np.ndarray) -> np.ndarray:
    return (np.log((1 + len(grams)) / (1 + (grams > 0).sum(axis=0))) + 1).astype(np.float32)


def _clustered(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of ``vectors`` by cosine k-means, started from vectors far from one another."""
    centroids = [vectors.mean(axis=0)]
    near = vectors @ centroids[0]
    for _ in range(min(clusters, len(vectors)) - 1):
        centroids.append(vectors[int(np.argmin(near))])
        near = np.maximum(near, vectors @ centroids[-1])
    out = np.stack(centroids)
    for _ in range(rounds):
        own = np.argmax(vectors @ out.T, axis=1)
        out = np.stack([vectors[own == k].mean(axis=0) if (own == k).any() else out[k] for k in range(len(out))])
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Fitted centroids; ``least`` holds the cosine below which a text of each length class is rejected."""

    names: list[str]
    owners: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """Language, share of belief, cosine to the nearest centroid, and whether that is too far."""
        parts = []
        for vectors, totals in trigram_vectors(texts, self.idf) if self.names else ():
            cosines = vectors @ self.centroids.T
            best = np.stack([cosines[:, self.owners == k].max(axis=1) for k in range(len(self.names))], axis=1)
            first = best.argmax(axis=1)
            nearest = best.max(axis=1)
            lettered = totals > 0
            parts.append(pd.DataFrame({
                "lang_pred": np.where(lettered, np.array(self.names, dtype=object)[first], UNDETERMINED),
                "score": np.where(lettered, 1 / np.exp(SHARPNESS * (best - nearest[:, None])).sum(axis=1), 0.0).astype(float),
                "cosine": np.where(lettered, np.clip(nearest, 0.0, 1.0), 0.0).astype(float),
                "rejected": ~lettered | (nearest < self.least[[length_class(n) for n in totals]]),
            }))
        if parts:
            return pd.concat(parts, ignore_index=True)
        n = len(texts)
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * n, "score": [0.0] * n, "cosine": [0.0] * n, "rejected": [True] * n})


def length_class(trigrams: float) -> int:
    return min(LENGTH_CLASSES - 1, int(np.log2(max(trigrams, 1.0))))


def fit_languages(labelled: DataFrame, per_language: int = 1000, clusters: int = 4, margin: float = 0.5) -> LanguageModel:
    """Centroids of ``labelled`` (``text, lang``) from a sample of about ``per_language`` texts each.

    A text is rejected if its cosine is under ``margin`` times the lowest of the sample's texts that are
    as long or shorter, so texts like those of the sample stay.
    """
    names, at, grams = labelled_trigrams(labelled, "lang", per_language)
    idf = inverse_frequencies(grams)
    vectors = weighted(grams, idf)
    learned = [k for k in range(len(names)) if (at == k).any()]
    parts = [_clustered(vectors[at == k], clusters) for k in learned]
    owners = np.concatenate([np.full(len(p), k) for k, p in enumerate(parts)]) if parts else np.zeros(0, np.int64)
    centroids = np.concatenate(parts).astype(np.float32) if parts else np.zeros((0, BUCKETS), np.float32)
    classes = np.array([length_class(n) for n in grams.sum(axis=1)], dtype=np.int64)
    near = np.array([(centroids[owners == learned.index(k)] @ v).max() for v, k in zip(vectors, at)])
    lowest = np.array([near[classes == k].min() if (classes == k).any() else np.inf for k in range(LENGTH_CLASSES)])
    from_longest = np.minimum.accumulate(lowest[::-1])[::-1]  # a class without texts takes the next one's
    least = np.where(np.isfinite(lowest), lowest, from_longest)
    least = np.where(np.isfinite(least), least, 0.0) * margin
    least[: int(np.log2(16))] = 0.0  # a few letters say too little to reject a text
    return LanguageModel([names[k] for k in learned], owners, centroids, idf, least)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred, score, cosine, rejected`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0 and are rejected. All columns of
    ``docs`` stay, but for earlier ones with those names.
    """
    added = "lang_pred string, score double, cosine double, rejected boolean"

    @F.pandas_udf(added)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    rows = importable(docs).withColumn("_predicted", predicted("text"))
    return rows.withColumns({c: F.col("_predicted")[c] for c in ("lang_pred", "score", "cosine", "rejected")}).drop("_predicted")


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents that are not held out, then predict every document's language.

    Returns ``doc_id, held_out, lang_pred, score, cosine, rejected``; repeated rows each give a row.
    """
    marked = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = fit_languages(marked.filter(~F.col("held_out")))
    return predict_languages(marked.drop("lang"), model).drop("text")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is close enough to a language learned from those not held out."""
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return predict_languages(docs.select(F.struct("*").alias("row"), "text"), model).filter(~F.col("rejected")).select("row.*")
