"""Spelling variants against a comparison of all words with all edits in plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from threatlens.llm import spelling


def counted(docs: list[tuple]) -> dict[str, int]:
    counts: Counter = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def expected(docs: list[tuple]) -> dict[str, tuple]:
    words = counted(docs)
    letters = {c for w in words for c in w}
    forms, near = {}, {}
    for w in words:
        edits = {w[:k] + w[k + 1 :] for k in range(len(w))}
        edits |= {w[:k] + c + w[k + j :] for k in range(len(w) + 1) for c in letters for j in (0, 1)}
        near[w] = sorted((-words[e], e) for e in edits - {w} if e in words)
        forms[w] = near[w][0][1] if near[w] and -near[w][0][0] >= 2 * words[w] else None
    found = {}
    for w in words:
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, words[w], len(near[w]), words[forms[w]] if forms[w] else None)
    return found


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Made-up words with made-up typing errors, repeated letters, accents, long runs and odd rows."""
    rng = random.Random(3)
    stems = ["".join(rng.choices("abeéß÷st", k=rng.randint(4, 8))) for _ in range(250)]
    docs = []
    for k in range(500):
        words = [stems[min(int(rng.expovariate(0.03)), 249)] for _ in range(60)]
        for _ in range(8):
            at, i = rng.randrange(60), rng.randrange(4)
            words[at] = words[at][:i] + rng.choice(["", "a", "É", "ss"]) + words[at][i + rng.randint(0, 1) :]
        docs.append((k, " ".join(words).replace("a", "A", k % 5) + "日" + "aaaaab,aaaaaab.aaaaab"))
    return [*docs, (900, None), (901, ""), (902, "x" * 3000 + " " + "x" * 2999), (903, "x" * 3000), (904, "x" * 3000), docs[7]]


def rows(df) -> dict[str, tuple]:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_variants_are_those_of_a_full_comparison(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, "doc_id long, text string").repartition(4)
    wanted = expected(corpus)
    assert rows(spelling.group_spellings(docs, one_in=97)) == wanted
    assert sum(1 for form, root, *_ in wanted.values() if form != root and form) > 0
    monkeypatch.setattr(spelling, "SHARD_WORDS", 50)
    monkeypatch.setattr(spelling, "BROADCAST_BYTES", 1000)
    assert rows(spelling.group_spellings(docs, one_in=97)) == wanted


def test_empty_tables_give_no_word(spark, corpus):
    docs = spark.createDataFrame(corpus, "doc_id long, text string")
    assert spelling.group_spellings(docs.limit(0)).count() == 0
