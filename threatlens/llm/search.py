"""Ranked lexical search: the best documents for each query, by the best position algorithm.

Documents are searched where they are read, a batch at a time. A batch's impact lists hold, for each term,
its documents by falling impact. All lists of a query are read in step; each document met is looked up in
the others at once, which also tells its places there. The threshold is the sum of the impacts at each
list's first place not seen so far, often far below the place last read. No document still unseen can beat
it, so reading stops when it falls below the score of the last document kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.documents import partitions_of, stored
from threatlens.llm.words import TERM_BYTES, split_words
from threatlens.llm.workers import importable

QUERY_BYTES = 4 << 20  # of query text that is searched for in one pass
FIRST_READ = 8
_NO_ID = -(1 << 63)


@dataclass(frozen=True)
class Queries:
    """Some queries: their ids, the distinct terms of all, and each one's terms as places in ``terms``."""

    ids: list[int | None]
    terms: pa.Array
    wanted: list[np.ndarray]


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """``queries`` (``item_id, text``) in blocks of about ``QUERY_BYTES`` of text; rows of one id are one query."""
    rows = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(F.col("text").isNotNull())
    ids: list[int | None] = []
    texts: list[list[str]] = []
    size = 0
    for row in rows.orderBy("item_id").toLocalIterator():
        if not ids or row["item_id"] != ids[-1]:
            if size >= QUERY_BYTES:
                yield _block(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(row["item_id"])
            texts.append([])
        texts[-1].append(row["text"])
        size += len(row["text"])
    if ids:
        yield _block(ids, texts)


def _block(ids: list[int | None], texts: list[list[str]]) -> Queries:
    words, counts = split_words(pa.array(["\n".join(t) for t in texts]), TERM_BYTES)
    coded = words.dictionary_encode()
    wanted = np.split(coded.indices.to_numpy(zero_copy_only=False), np.cumsum(counts)[:-1])
    return Queries(ids, coded.dictionary, [np.unique(w) for w in wanted])


def occurrences(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of each posting, ordered by document and term, and each text's number of words."""
    words, counts = split_words(texts, TERM_BYTES)
    found = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    of = np.repeat(np.arange(len(counts)), counts)[found >= 0]
    postings, times = np.unique(of * len(terms) + found[found >= 0], return_counts=True)
    doc, term = np.divmod(postings, max(len(terms), 1))
    return doc, term, times, counts


def corpus_counts(docs: DataFrame, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all, and the number of documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # QUERY_BYTES bounds it

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            _, term, _, counts = occurrences(batch.column(0), shared.value)
            totals[2:] += np.bincount(term, minlength=len(shared.value))
            totals[:2] += (counts > 0).sum(), counts.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["place", "n"])

    rows = importable(docs).select("text").mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms) + 2, np.int64)
    for row in rows.collect():  # two totals and one count for each term of the queries
        totals[row["place"]] = row["n"]
    return int(totals[0]), int(totals[1]), totals[2:]


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], dtype=np.int64)


class ImpactLists:
    """The documents of a batch by falling impact on each term, and each document's impacts and places in the lists."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((-impact, term))
        self.term, self.impact = term, impact
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.listed, self.falling = doc[order], impact[order]
        self.lists = np.searchsorted(term[order], np.arange(terms + 1))
        self.rows = np.searchsorted(doc, np.arange(documents + 1))
        self.unseen = np.ones(len(order), dtype=bool)
        self.met = np.zeros(documents, dtype=bool)
        self.wanted = np.zeros(terms, dtype=bool)

    def look_up(self, docs: np.ndarray) -> np.ndarray:
        """Whole scores of ``docs`` on the wanted terms; their places in those lists count as seen."""
        sizes = self.rows[docs + 1] - self.rows[docs]
        at = np.repeat(self.rows[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        of = np.repeat(np.arange(len(docs)), sizes)
        own = self.wanted[self.term[at]]
        at, of = at[own], of[own]
        self.unseen[self.place[at]] = False
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, of, self.impact[at])
        return scores

    def search(self, terms: np.ndarray, ids: np.ndarray, best: np.ndarray, keep: int) -> np.ndarray:
        """``best`` (rows of score and id, best first) with the batch's documents that belong to the ``keep`` best."""
        starts, ends = self.lists[terms], self.lists[terms + 1]
        filled = ends > starts
        firsts, lists = starts[filled].copy(), list(zip(starts[filled].tolist(), ends[filled].tolist()))
        self.wanted[terms] = True
        read, upto = 0, FIRST_READ
        while lists:
            left = [self.falling[at] if at < end else 0 for at, (_, end) in zip(firsts.tolist(), lists)]
            if not any(left) or (len(best) == keep and sum(left) < best[-1, 0]):
                break
            docs = np.concatenate([self.listed[start + read : min(start + upto, end)] for start, end in lists])
            docs = np.unique(docs[~self.met[docs]])
            self.met[docs] = True
            scores = self.look_up(docs)
            good = scores >= (best[-1, 0] if len(best) == keep else 1)
            best = np.vstack([best, np.stack([scores[good], ids[docs[good]]], axis=1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:keep]
            for k, (_, end) in enumerate(lists):
                ahead = self.unseen[firsts[k] : end]
                gap = int(ahead.argmax()) if len(ahead) else 0
                firsts[k] = firsts[k] + gap if len(ahead) and ahead[gap] else end
            read, upto = upto, 4 * upto
        self.wanted[terms] = False
        self.met[:] = False
        for start, end in lists:
            self.unseen[start:end] = True
        return best


def _candidates(docs: DataFrame, queries: Queries, keep: int) -> DataFrame:
    """``item_id, doc_id, score``: the ``keep`` best documents for each query within each task."""
    documents, words, holding = corpus_counts(docs, queries.terms)
    shared = docs.sparkSession.sparkContext.broadcast((queries, term_weights(holding, documents)))  # as bounded as the terms

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = shared.value
        best = [np.zeros((0, 2), np.int64) for _ in asked.ids]
        for batch in batches:
            doc, term, times, counts = occurrences(batch.column("text"), asked.terms)
            lengths = np.array([10 + 90 * n * documents // words for n in counts.tolist()] if words else [], np.int64)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[doc]))
            some = impact > 0
            lists = ImpactLists(doc[some], term[some], impact[some], len(counts), len(asked.terms))
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            best = [lists.search(terms, ids, b, keep) for terms, b in zip(asked.wanted, best)]
        rows = np.vstack(best) if best else np.zeros((0, 2), np.int64)
        items = pa.array([i for i, b in zip(asked.ids, best) for _ in range(len(b))], pa.int64())
        doc_ids = pa.array(rows[:, 1].copy(), mask=rows[:, 1] == _NO_ID)
        yield pa.RecordBatch.from_arrays([items, doc_ids, pa.array(rows[:, 0].copy())], ["item_id", "doc_id", "score"])

    rows = importable(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(found, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, keep: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``keep`` best documents of ``docs`` for each of ``queries`` (``item_id, text``).

    Ranks count from 1; equal scores rank by ascending ``doc_id``, a missing id first. Only documents that
    share a weighty term with a query are ranked, so a query without any gives no row. Null texts hold no
    terms; repeated documents rank each.
    """
    tables = [stored(_candidates(docs, block, keep), "search-candidates") for block in query_blocks(queries)]
    if not tables:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    found = tables[0]
    for more in tables[1:]:
        found = found.unionByName(more)
    order = (F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    # Tasks leave a few rows each for every query; some hundred parts of them are cut to the best before the last choice.
    deal = F.pmod(F.xxhash64("doc_id"), F.lit(partitions_of(docs)))
    nearly = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", deal).orderBy(*order))).filter(F.col("rank") <= keep)
    ranked = nearly.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= keep)
    return ranked.select("item_id", "rank", "doc_id", "score")
