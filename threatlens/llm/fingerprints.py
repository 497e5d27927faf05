"""Document fingerprints from the terms whose inverse document frequency lies within a band.

A fingerprint lists one hash for each of several randomised subsets of the lexicon: the hash of the
sorted distinct terms that the text shares with that subset. Texts with the same terms in the band
agree everywhere; texts that share part of them agree on the smaller subsets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import stored, with_next_text
from threatlens.llm.hashing import hashed_texts, mix
from threatlens.llm.workers import importable

SLOT = 8  # hexadecimal digits of a subset's hash
NO_TERM = "0" * SLOT


@dataclass(frozen=True)
class Band:
    """Terms are kept if their inverse document frequency, ln(documents / documents with it), is in the band."""

    least: float = 0.4
    most: float = 5.3

    @property
    def least_share(self) -> float:
        return math.exp(-self.most)

    @property
    def most_share(self) -> float:
        return math.exp(-self.least)


def _document_counts(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.unique(np.concatenate(hashes), return_counts=True)


def lexicon_terms(docs: DataFrame, band: Band = Band()) -> np.ndarray:
    """Sorted hashes of the terms within ``band``, counted over every whole text of ``docs``.

    A term in enough of all documents is in half as large a share of at least one batch. The first
    pass names those terms, the second counts them exactly, so only frequent terms are shuffled.
    The lexicon holds at most (mean distinct terms of a text) x exp(``band.most``) terms.
    """
    texts = importable(docs).select("text")
    share = band.least_share

    def frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms, counts = _document_counts([np.unique(words) for words, _ in hashed_texts(batch["text"])])
            enough = math.ceil(share * len(batch) / 2)
            often = counts >= enough
            yield pd.DataFrame({"term": terms[often].view(np.int64), "n": counts[often], "slack": enough - 1})
            yield pd.DataFrame({"term": [None], "n": [len(batch)], "slack": [enough - 1]}).astype({"term": "Int64"})

    partial = texts.mapInPandas(frequent, "term long, n long, slack long").groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("slack").alias("slack")
    )
    # The null term carries the number of documents and the most that a term can have missed.
    partial = stored(partial, "frequent-terms")
    total = partial.filter(F.col("term").isNull()).first()
    if total is None:
        return np.zeros(0, np.uint64)
    possible = partial.filter(F.col("term").isNotNull() & (F.col("n") + total["slack"] - F.col("slack") >= share * total["n"]))
    candidates = np.sort(np.array([r[0] for r in possible.select("term").collect()], dtype=np.int64).view(np.uint64))
    if len(candidates) == 0:
        return candidates

    possibly = Lexicon.of(candidates)

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for words, _ in hashed_texts(batch["text"]):
                found[possibly.positions(words)] += 1
        yield pd.DataFrame({"at": np.flatnonzero(found), "n": found[found > 0]})

    counted = texts.mapInPandas(exact, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    kept = counted.filter(F.col("n").between(share * total["n"], band.most_share * total["n"]))
    return candidates[np.sort(np.array([r[0] for r in kept.select("at").collect()], dtype=np.int64))]


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes; ``likely`` marks the low bits that some term has, to pass over other words early."""

    terms: np.ndarray
    likely: np.ndarray

    @staticmethod
    def of(terms: np.ndarray) -> Lexicon:
        likely = np.zeros(1 << 20, dtype=bool)
        likely[terms & np.uint64((1 << 20) - 1)] = True
        return Lexicon(terms, likely)

    def positions(self, words: np.ndarray) -> np.ndarray:
        """Where the distinct ones of ``words`` stand among the terms, ascending."""
        found = words[self.likely[words & np.uint64((1 << 20) - 1)]]
        if not len(found):
            return np.zeros(0, np.int64)
        found.sort()
        at = np.minimum(np.searchsorted(self.terms, found), len(self.terms) - 1)
        at = at[self.terms[at] == found]
        return at[np.diff(at, prepend=-1) > 0]


def subset_codes(terms: np.ndarray, subsets: int) -> np.ndarray:
    """A code of each term in each randomised subset, 0 where the subset lacks it.

    The first subset is the whole lexicon; the others hold from a quarter of it down to a 512th.
    """
    shares = 2.0 ** -np.linspace(2, 9, subsets)
    codes = [np.where(mix(terms, seed=k + 100) < np.uint64(s * 2**64), mix(terms, seed=k + 500) | np.uint64(1), np.uint64(0))
             for k, s in enumerate(shares)]
    return np.stack([mix(terms, seed=99) | np.uint64(1), *codes], axis=1).astype(np.uint32)


def fingerprints(texts: Iterable[str | None], lexicon: Lexicon, codes: np.ndarray) -> list[str]:
    """For each text, one hash of the sorted distinct terms it shares with each subset, or ``NO_TERM``.

    A text without any term of the lexicon has the hash of all its distinct words in front.
    """
    marks = []
    for words, _ in hashed_texts(texts):
        at = lexicon.positions(words)
        slots = np.bitwise_xor.reduce(codes[at], axis=0)
        if not len(at):
            slots[0] = (np.bitwise_xor.reduce(mix(np.unique(words))) | np.uint64(1)) & np.uint64(0xFFFFFFFF)
        marks.append(slots.astype(">u4").tobytes().hex())
    return marks


def likeness(one: str, other: str) -> float:
    """Share of the subsets with terms of either text on which both agree; 1 for equal fingerprints."""
    if one == other:
        return 1.0
    pairs = [(one[k : k + SLOT], other[k : k + SLOT]) for k in range(SLOT, len(one), SLOT)]
    used = [a == b for a, b in pairs if not a == b == NO_TERM]
    return sum(used) / len(used) if used else 0.0


def fingerprint_edits(docs: DataFrame, band: Band = Band(), subsets: int = 56) -> DataFrame:
    """Fingerprint each whole text, and the text whose second half gives way to the next document's start.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    Null texts are empty. A text without a term of the lexicon is like another only if their distinct
    terms are the same. Repeated rows each give a row; an empty table gives none.
    """
    terms = Lexicon.of(lexicon_terms(docs, band))
    codes = subset_codes(terms.terms, subsets)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = fingerprints(batch["text"], terms, codes)
            edited = fingerprints(batch["edited"], terms, codes)
            # Most rows stand before their successor, whose mark is then known.
            texts = [*batch["text"].iloc[1:], None]
            unknown = [k for k, (a, b) in enumerate(zip(batch["next_text"], texts)) if a != b]
            follows = [*marks[1:], ""]
            for k, mark in zip(unknown, fingerprints(batch["next_text"].iloc[unknown], terms, codes)):
                follows[k] = mark
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_chars": batch["n_chars"], "edited_sha256": batch["edited_sha256"],
                "fingerprint": marks, "edited_fingerprint": edited,
                "near_edited": [likeness(a, b) for a, b in zip(marks, edited)],
                "near_next": [likeness(a, b) for a, b in zip(marks, follows)],
            })

    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    return (
        with_next_text(docs)
        .select("doc_id", "text", "next_text", length.cast("long").alias("n_chars"), edited.alias("edited"))
        .withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
        .mapInPandas(rows, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double")
    )
