"""Find licence statements in documents with a trained paragraph classifier, confirmed by templates.

A logistic regression over word n-grams tells the licence families and ordinary prose apart. It learns
from varied copies of the templates below and from paragraphs of the corpus. A paragraph that reads like
a licence, but too unlike every family, is ``unknown``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.fingerprints import Lexicon
from threatlens.llm.hashing import hashed_texts
from threatlens.llm.workers import importable

NONE, UNKNOWN = "none", "unknown"
WRAPPED = 8  # a statement may go on over so many lines

#: Usual ways to state each licence.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is licensed under the terms of the AGPL-3.0 license."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the Apache License.",
               "This project is released under the Apache 2.0 license."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "This software is released under the BSD 3-Clause License.", "Licensed under the BSD license."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.", "Licensed under CC BY-NC 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License.", "Licensed under CC BY-SA 4.0."],
    "cc0": ["To the extent possible under law, the author has waived all copyright to this work under CC0 1.0.",
            "Dedicated to the public domain under CC0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software; you can redistribute it under the terms of the GNU General Public License.",
            "Released under the GPL-3.0 license."],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL license."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This source code form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under MPL 2.0."],
    "proprietary": ["All rights reserved. No part may be reproduced without prior written permission of the copyright holder.",
                    "Proprietary and confidential. Unauthorized copying is prohibited."],
}
_WORD = re.compile(r"[^\W_]+")


def _grams(paragraph: str) -> set[str]:
    words = _WORD.findall(paragraph.lower())
    return {" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)}


#: In how many families' templates each n-gram stands.
_FAMILIES = Counter(g for own in TEMPLATES.values() for g in set().union(*map(_grams, own)))


def likeness(grams: set[str], template: str) -> float:
    """The share of the template's n-grams among ``grams``; the more families have an n-gram, the less it counts."""
    own = {g: math.log((len(TEMPLATES) + 1) / _FAMILIES[g]) for g in _grams(template)}
    return sum(weight for g, weight in own.items() if g in grams) / sum(own.values())


@dataclass(frozen=True)
class LicenceModel:
    """``weights`` has a row for each n-gram of ``features`` and a last one for the bias."""

    names: list[str]
    features: dict[str, int]
    weights: np.ndarray
    certain: float

    def judge(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, its probability and the share of its best template found; None for ordinary prose."""
        grams = _grams(paragraph)
        scores = self.weights[[*(self.features[g] for g in grams if g in self.features), -1]].sum(axis=0)
        belief = np.exp(scores - scores.max())
        belief /= belief.sum()
        if belief[self.names.index(NONE)] >= 0.5:
            return None
        best = max((k for k, n in enumerate(self.names) if n != NONE), key=lambda k: belief[k])
        alike = max(likeness(grams, t) for t in TEMPLATES[self.names[best]])
        sure = belief[best] >= self.certain and alike >= 0.5
        return self.names[best] if sure else UNKNOWN, float(belief[best]), alike


def _varied(template: str, rng: np.random.Generator) -> str:
    """The template without some of its words, at times with words of no meaning around it."""
    words = [w for w in template.split() if rng.random() > 0.1]
    around = ["".join(rng.choice(list("abcdefghilmnoprstu"), 6)) for _ in range(int(rng.integers(0, 8)))]
    cut = int(rng.integers(0, len(around) + 1))
    return " ".join([*around[:cut], *words, *around[cut:]])


def fit_licences(docs: DataFrame, paragraphs: int = 2000, copies: int = 20, steps: int = 150) -> LicenceModel:
    """Fit on varied templates and about ``paragraphs`` paragraphs of ``docs``, drawn by a hash of the text.

    The least certainty of a family is set on copies that were not trained on, so that 99 of 100 pass.
    """
    total = max(docs.count(), 1)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = docs.filter(draw < min(1.0, paragraphs / total)).select(F.get(
        F.filter(F.split("text", "\n"), lambda p: F.length(p) > 0), 0).alias("p")).distinct()
    known = set().union(*(_grams(t) for own in TEMPLATES.values() for t in own))
    phrases = {g for g in known if g.count(" ") == 2}
    prose = sorted({r["p"] for r in drawn.collect() if r["p"] and not phrases & _grams(r["p"])})
    often: dict[str, int] = {}
    for paragraph in prose:
        for gram in known & _grams(paragraph):
            often[gram] = often.get(gram, 0) + 1
    features = {g: k for k, g in enumerate(sorted(g for g in known if often.get(g, 0) <= 0.01 * len(prose)))}
    names, rng = [*sorted(TEMPLATES), NONE], np.random.default_rng(5)
    rows = [(_varied(t, rng), names.index(n)) for n in sorted(TEMPLATES) for t in TEMPLATES[n] for _ in range(copies)]
    rows += [(p, len(names) - 1) for p in prose] + [("", len(names) - 1)] * copies
    held = np.zeros((len(rows), len(features) + 1), np.float32)
    held[:, -1] = 1
    for k, (paragraph, _) in enumerate(rows):
        held[k, [features[g] for g in _grams(paragraph) if g in features]] = 1
    at, tuned = np.array([k for _, k in rows]), np.arange(len(rows)) % 5 == 0
    own, truth = held[~tuned], np.eye(len(names), dtype=np.float32)[at[~tuned]]
    weights = np.zeros((held.shape[1], len(names)), np.float32)

    def belief(x: np.ndarray) -> np.ndarray:
        scores = np.exp((s := x @ weights) - s.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    for _ in range(steps):
        weights += 2.0 * (own.T @ (truth - belief(own)) / len(own) - 1e-5 * weights)
    licences = tuned & (at < len(names) - 1)
    certain = float(np.quantile(belief(held[licences])[np.arange(licences.sum()), at[licences]], 0.01))
    return LicenceModel(names, features, weights, min(max(certain, 0.3), 0.9))


def statements(lines: list[str], telling: list[int], model: LicenceModel) -> list[tuple[int, tuple[str, float, float]]]:
    """First line and judgement of each licence statement in ``lines``, in order; none share a line.

    Statements begin and end on ``telling`` lines, those with a word that the classifier knows, and no blank
    line is within. All such runs of up to ``WRAPPED`` lines are judged. Of runs that overlap, a named one
    stands before an unknown one, then the one most like its template, then the shorter of named ones.
    """
    found = []
    for k, first in enumerate(telling):
        for last in telling[k:]:
            if last - first >= WRAPPED or not all(map(str.strip, lines[first : last + 1])):
                break
            if judged := model.judge(" ".join(lines[first : last + 1])):
                named = judged[0] != UNKNOWN
                found.append((not named, -judged[2], last - first if named else first - last, first, last, judged))
    taken: set[int] = set()
    kept = []
    for *_, first, last, judged in sorted(found):
        if taken.isdisjoint(range(first, last + 1)):
            taken.update(range(first, last + 1))
            kept.append((first, judged))
    return sorted(kept)


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, start, family, probability, similarity``: a row for each licence statement.

    A statement may be wrapped over several lines; ``paragraph`` is the number of its first line in the whole
    text, and ``start`` counts characters before that. Lines without any word that the classifier knows are
    ordinary prose by its bias alone, and no statement begins or ends there. Texts
    that are null, empty or without a licence give no row; repeated rows each give theirs.
    """
    model = fit_licences(docs)
    words = [g for g in model.features if " " not in g]
    known = Lexicon.of(np.unique(np.concatenate([h for h, _ in hashed_texts(words)])))

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, (hashes, _) in zip(batch["doc_id"], batch["text"], hashed_texts(batch["text"])):
                if not len(known.positions(hashes)):
                    continue
                lines = text.split("\n")
                telling = [k for k, (own, _) in enumerate(hashed_texts(lines)) if len(known.positions(own))]
                starts = [0, *accumulate(len(line) + 1 for line in lines)]
                rows.extend((doc_id, k, starts[k], *judged) for k, judged in statements(lines, telling, model))
            yield pd.DataFrame(rows, columns=["doc_id", "paragraph", "start", "family", "probability", "similarity"])

    return importable(docs).select("doc_id", "text").mapInPandas(
        found, "doc_id long, paragraph long, start long, family string, probability double, similarity double"
    )
