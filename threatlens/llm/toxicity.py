"""Toxicity by a small convolutional classifier over hashed word embeddings, trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import held_out, stored
from threatlens.llm.hashing import hashed_texts
from threatlens.llm.language import LanguageModel, fit_languages
from threatlens.llm.workers import importable

ROWS = 1 << 17  # of each embedding table
SIZE = 4
WIDTHS = (1, 2, 3)
FILTERS = 4
PREFIX_BYTES = 4


def word_rows(words: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    """Embedding rows of each word: two of its own, under independent hashes, and one of its first letters."""
    mask = np.uint64(ROWS - 1)
    return np.stack([words & mask, (words >> np.uint64(32)) & mask, prefixes & mask], axis=1).astype(np.int32)


@dataclass
class TextConvolution:
    """Embedding tables (3, rows, size), filters by width (width, size, filters), and the output layer."""

    tables: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    bias: float

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response over the whole text, and the word it starts at (-1 for too few words)."""
        best, at = np.zeros(len(self.output)), np.full(len(self.output), -1)
        vectors = sum(self.tables[k][rows[:, k]] for k in range(3))
        for k, weights in enumerate(self.filters):
            width, n = len(weights), len(rows) - len(weights) + 1
            if n > 0:
                responses = sum(vectors[j : j + n] @ weights[j] for j in range(width))
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                at[own] = responses.argmax(axis=0)
                best[own] = np.maximum(responses.max(axis=0) + self.biases[own], 0.0)
        return best, at

    def logit(self, rows: np.ndarray) -> float:
        return float(self.pooled(rows)[0] @ self.output + self.bias)


    def parameters(self) -> np.ndarray:
        """All parameters in rows of SIZE, the embeddings first."""
        parts = [self.tables, *self.filters, self.biases, self.output, np.full(SIZE, self.bias)]
        return np.concatenate([np.asarray(p, np.float32).reshape(-1, SIZE) for p in parts])

    @classmethod
    def of(cls, parameters: np.ndarray) -> TextConvolution:
        n = len(WIDTHS) * FILTERS
        sizes = [3 * ROWS * SIZE, *(w * SIZE * FILTERS for w in WIDTHS), n, n]
        tables, *filters, biases, output, bias = np.split(parameters.reshape(-1).copy(), np.cumsum(sizes))
        shaped = [f.reshape(w, SIZE, FILTERS) for f, w in zip(filters, WIDTHS)]
        return cls(tables.reshape(3, ROWS, SIZE), shaped, biases.astype(float), output.astype(float), float(bias[0]))


def first_model(held: np.ndarray, texts: np.ndarray) -> TextConvolution:
    """The model before training, from how many ``texts`` of each label there are and how many ``held`` each word row.

    Embeddings start from how much oftener a row's texts are toxic than others, smoothed so that rare words say nothing.
    """
    rng = np.random.default_rng(7)
    tables = rng.normal(0, 0.01, (3, ROWS, SIZE)).astype(np.float32)
    share = (texts[1] + 1) / (texts.sum() + 2)
    odds = np.log((held[1] + 4 * share) / (held[0] + 4 * (1 - share))) - np.log(share / (1 - share))
    tables[:, :, 0] += np.clip(odds, 0, 4) / 3
    filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for weights in filters:
        weights[:, 0, :] += 1 / len(weights)
    n = len(WIDTHS) * FILTERS
    return TextConvolution(tables, filters, np.full(n, -0.5), np.full(n, 0.2), -1.0)


def train(model: TextConvolution, texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 3, rate: float = 0.05) -> None:
    """Fit ``model`` to word rows of ``texts`` with labels 0 and 1; gradients reach the words that each filter has picked."""
    rng = np.random.default_rng(7)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(len(texts)):
            best, at = model.pooled(texts[i])
            error = toxic[i] - 1 / (1 + np.exp(-np.clip(best @ model.output + model.bias, -30, 30)))
            back = error * model.output * (best > 0)
            model.output += step * (error * best - 1e-4 * model.output)
            model.bias += step * error
            model.biases += step * back
            for f in np.flatnonzero(back):
                weights, own = model.filters[f // FILTERS], f % FILTERS
                rows = texts[i][at[f] : at[f] + len(weights)]
                vectors = sum(model.tables[k][rows[:, k]] for k in range(3))
                change = step * back[f] * weights[:, :, own]
                weights[:, :, own] += step * back[f] * vectors
                for k in range(3):
                    model.tables[k][rows[:, k]] += change


@dataclass
class ToxicityModel:
    """Scores pass 0.5 at the threshold of the text's own language, as its letters tell it."""

    network: TextConvolution
    languages: LanguageModel
    thresholds: dict[str, float]

    def scores(self, texts: pd.Series) -> list[float]:
        logits = np.array([self.network.logit(word_rows(*h)) for h in hashed_texts(texts, PREFIX_BYTES)])
        names = self.languages.predict(texts.tolist())["lang_pred"]
        thresholds = np.array([self.thresholds.get(name, self.thresholds[""]) for name in names])
        return (1 / (1 + np.exp(-np.clip(logits - thresholds, -30, 30)))).tolist()


def _best_threshold(found: pd.DataFrame) -> float:
    """Between the two neighbouring logits whose parting gives the best F1; ``n`` texts have each ``logit, toxic``."""
    counts = found.pivot_table(index="logit", columns="toxic", values="n", aggfunc="sum", fill_value=0)
    counts = counts.reindex(columns=[0, 1], fill_value=0).sort_index(ascending=False)
    ranked, right = counts.index.to_numpy(), counts[1].to_numpy().cumsum()
    f1 = 2 * right / (counts.to_numpy().sum(axis=1).cumsum() + max(right[-1], 1))
    k = int(np.argmax(f1))
    return float((ranked[k] + (ranked[k + 1] if k + 1 < len(ranked) else ranked[k] - 1)) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every distinct ``toxic, mark, text`` of ``docs`` that ``labels`` marks 0 or 1; ``mark`` is the text's hash.

    Ids and hashes alone choose one row for each distinct text, so copies of a text never meet in one task.
    """
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("mark"), "text")
    labels = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = texts.drop("text").join(labels, "doc_id").groupBy("toxic", "mark").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(chosen, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark", "toxic"]).select("toxic", "mark", "text")


def _hashed(batch: pd.DataFrame) -> list[np.ndarray]:
    return [word_rows(*h) for h in hashed_texts(batch["text"], PREFIX_BYTES)]


def _counted_rows(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts of each label hold each row of each embedding table, and how many there are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((2, 3 * ROWS + 1), np.int64)  # the last place counts the texts
        for batch in batches:
            for rows, label in zip(_hashed(batch), batch["toxic"]):
                held[label][np.unique(rows + np.arange(3, dtype=np.int32) * ROWS)] += 1
                held[label][-1] += 1
        label, place = np.nonzero(held)
        yield pd.DataFrame({"toxic": label, "place": place, "n": held[label, place]})

    sums = texts.mapInPandas(count, "toxic int, place int, n long").groupBy("toxic", "place").agg(F.sum("n").alias("n"))
    found = sums.toArrow().to_pandas()  # at most two rows for each row of the tables
    held = np.zeros((2, 3 * ROWS + 1), np.int64)
    held[found["toxic"], found["place"]] = found["n"]
    return held[:, :-1].reshape(2, 3, ROWS), held[:, -1]


def _trained(texts: DataFrame, start: TextConvolution) -> TextConvolution:
    """``start`` trained on all ``texts``: each task trains on its own, and changed parameters are averaged."""
    shared = texts.sparkSession.sparkContext.broadcast(start.parameters())

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = TextConvolution.of(shared.value)
        for batch in batches:
            train(model, _hashed(batch), batch["toxic"].to_numpy())
        after = model.parameters()
        place = np.flatnonzero((after != shared.value).any(axis=1))
        yield pd.DataFrame({"place": place} | {f"v{k}": after[place, k] for k in range(SIZE)})

    columns = [f"v{k}" for k in range(SIZE)]
    changed = texts.mapInPandas(fit, "place int, " + ", ".join(f"{c} float" for c in columns))
    means = changed.groupBy("place").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow().to_pandas()
    parameters = start.parameters()
    parameters[means["place"]] = means[columns]
    return TextConvolution.of(parameters)


def fit_toxicity(docs: DataFrame, labels: DataFrame, languages: LanguageModel) -> ToxicityModel:
    """Learn ``labels`` (``doc_id, toxic``) from all their whole texts, copies counted once.

    A quarter of the texts, by their hash, trains nothing and sets the thresholds instead, one for each language
    with 20 toxic texts or more and one for the rest.
    """
    texts = importable(stored(labelled_texts(docs, labels).sortWithinPartitions("mark"), "labelled-texts", compression="zstd"))
    tuning = F.pmod("mark", F.lit(4)) == 0
    learned = texts.filter(~tuning)
    network = _trained(learned, first_model(*_counted_rows(learned)))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = languages.predict(batch["text"].tolist())["lang_pred"].to_numpy()
            found = [round(shared.value.logit(rows), 3) for rows in _hashed(batch)]
            yield pd.DataFrame({"toxic": batch["toxic"].to_numpy(), "lang": names, "logit": found})

    tuned = texts.filter(tuning).mapInPandas(logits, "toxic int, lang string, logit double")
    found = tuned.groupBy("toxic", "lang", "logit").agg(F.count("*").alias("n")).toArrow().to_pandas()
    thresholds = {"": _best_threshold(found) if len(found) else 0.0}
    for lang, own in found.groupby("lang"):
        if own.loc[own["toxic"] == 1, "n"].sum() >= 20:
            thresholds[str(lang)] = _best_threshold(own)
    return ToxicityModel(network, languages, thresholds)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every whole text; null texts are empty.

    Learns from the rows of ``labels`` (``doc_id, toxic``) whose document is not held out; the language
    that sets a text's threshold is predicted from its letters. Repeated rows each give a row.
    """
    marked = docs.select("doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    learned = marked.filter(~F.col("held_out"))
    languages = fit_languages(learned)
    model = fit_toxicity(learned, labels, languages)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few MB, whatever the tables' size

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts), dtype=float)

    scored = importable(marked).select("doc_id", "held_out", score("text").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
