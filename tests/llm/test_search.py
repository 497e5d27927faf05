"""The ranked search against scores that plain Python computes for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from threatlens.llm import search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def every_score(docs: list[tuple], text: str) -> list[tuple[int, int]]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    n_docs, length = len(held), sum(n for _, _, n in held)
    scores = []
    for doc_id, counts, n in held:
        m = 10 + 90 * n * n_docs // length
        score = 0
        for term in set(terms(text)) & set(counts):
            df = sum(term in c for _, c, _ in held)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 8 * m))
        if score > 0:
            scores.append((-score, doc_id))
    return sorted(scores)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    """Made-up documents with a few common and many rare words, copies, and odd rows."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Äpfel", "ÄPFEL", "x-ray", "日本語"]
    docs = [(k, " ".join(words[min(int(rng.expovariate(0.02)), 303)] for _ in range(rng.choice((3, 40, 200))))) for k in range(700)]
    docs += [(1000 + k, docs[5][1]) for k in range(15)]
    return [*docs, (2000, None), (2001, ""), (2002, "?! ."), (2003, "W1 W1 w299 日本語")]


def test_the_ten_best_documents_are_those_of_a_full_comparison(spark, corpus):
    rng = random.Random(6)
    items = [(k, " ".join(rng.choice(corpus[:700])[1].split()[:30])) for k in range(25)]
    items += [(50, None), (51, "nowhere"), (52, "w1"), (53, "Äpfel W2, x"), (54, "w3 w4"), (54, "w5")]
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(5)
    found = search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    for item in {i for i, _ in items}:
        wanted = every_score(corpus, " ".join(t for i, t in items if i == item and t))[:10]
        got = sorted((r["rank"], -r["score"], r["doc_id"]) for r in found if r["item_id"] == item)
        assert got == [(k + 1, *w) for k, w in enumerate(wanted)]


def test_a_rare_match_ends_the_reading_early():
    import numpy as np

    doc = np.concatenate([np.arange(5000), np.arange(10)])
    term = np.concatenate([np.zeros(5000, int), np.ones(10, int)])
    impact = np.concatenate([np.arange(1, 5001) % 50 + 1, np.full(10, 1000)])
    order = np.lexsort((term, doc))
    lists = search.ImpactLists(doc[order], term[order], impact[order], 5000, 2)
    looked_up = []
    look_up = lists.look_up
    lists.look_up = lambda docs: looked_up.extend(docs) or look_up(docs)
    best = lists.search(np.array([0, 1]), np.arange(5000), np.zeros((0, 2), np.int64), 10)
    assert sorted(best[:, 1]) == list(range(10)) and len(looked_up) < 100


def test_queries_are_searched_in_blocks_and_empty_tables_give_no_row(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    items = spark.createDataFrame([(k, f"w{k} w{k + 1}") for k in range(4)], "item_id long, text string")
    whole = sorted(search.rank_documents(docs, items, keep=3).collect())
    monkeypatch.setattr(search, "QUERY_BYTES", 8)
    assert sorted(search.rank_documents(docs, items, keep=3).collect()) == whole
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
