"""Language-model scores against counts in plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from threatlens.llm import exchange, ngram_scores


def tokens(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["\n"]


def remainder(doc_id: int | None) -> int:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up sentences in which each word mostly tells the next, with odd rows."""
    rng = random.Random(2)
    docs = []
    for k in range(900):
        at, words = rng.randrange(200), []
        for _ in range(rng.choice((2, 30, 90))):
            at = (7 * at + 1) % 200 if rng.random() < 0.8 else rng.randrange(200)
            words.append(f"W{at}" if at % 2 else f"é{at}")
        docs.append((k, rng.choice((" ", "\n", "  \t")).join(words)))
    return [*docs, (2000, None), (2001, ""), (2002, " \t"), (2003, "new \x1c words"), (None, docs[0][1]), docs[1], docs[1]]


def test_counts_and_base_scores_are_exact_and_contexts_help(spark, corpus, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_KEYS", 10_000)
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(3)
    learned = Counter(t for i, text in corpus if remainder(i) for t in tokens(text))
    total, types = sum(learned.values()), len(learned)
    wanted = sorted(
        (-1 if i is None else i, remainder(i) == 0, len(own), sum(t in learned for t in own), total,
         sum(math.log10((learned[t] + 0.1) / (total + 0.1 * (types + 1))) for t in own))
        for i, text in corpus for own in [tokens(text)]
    )
    rows = ngram_scores.score_documents(docs).toPandas().fillna({"doc_id": -1})
    found = sorted(rows.drop(columns="score").itertuples(index=False, name=None))
    assert [f[:5] for f in found] == [w[:5] for w in wanted]
    assert np.allclose([f[5] for f in found], [w[5] for w in wanted])
    unseen = rows[rows["held_out"]]
    assert unseen["score"].sum() > unseen["base_score"].sum() + 0.3 * unseen["n_tokens"].sum()
    assert (rows["score"] < 0).all()


def test_likelihoods_of_all_words_after_a_context_sum_to_one():
    bins = pd.DataFrame({"bucket": [0, 4, 4], "n": [5, 60, 20], "pair": [0.0, 30.0, 0.0], "word": [0.1, 3.0, 1.0]})
    weights = ngram_scores.fit_weights(bins, types=100)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 2] > 0).all()
    assert weights[4, 0] > 0.3 and (weights[5:] == weights[4]).all() and weights[0, 0] == 0


def test_empty_tables_and_tables_without_learned_documents(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    assert ngram_scores.score_documents(docs.limit(0)).count() == 0
    held = [(i, t) for i, t in corpus if remainder(i) == 0][:5]
    rows = ngram_scores.score_documents(spark.createDataFrame(held, "doc_id long, text string")).collect()
    assert len(rows) == 5 and all(r["n_known"] == 0 and math.isfinite(r["score"]) and math.isfinite(r["base_score"]) for r in rows)
