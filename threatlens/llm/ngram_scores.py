"""Language-model scores of documents: bigrams, words and a uniform share, mixed by deleted interpolation.

Documents are packed into blocks of hashed words. A block asks for the counts of its distinct words and bigrams,
each once however often it occurs there; the counts are summed over all blocks by ranges of the hash and go back
to the blocks that asked. So nothing of the corpus is held in one place, and a frequent word costs one entry
for each block. A tenth of the documents that the model learns from is deleted from the counts at first: how
well the rest foretells it gives the weights of the mixture, for each range of the context's frequency.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import stored
from threatlens.llm.exchange import answered, corpus_counts, from_planes, shards_for, to_planes
from threatlens.llm.hashing import mix
from threatlens.llm.words import VISIBLE_BYTES, split_words
from threatlens.llm.workers import importable

HELD_OUT, DELETED, LEARNED = 0, 1, 2
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n") & ~1)  # no word holds a line end
BLOCK_BYTES = 8 << 20
BLOCK = "block string, part int, n_tokens long, doc_ids binary, no_id binary, sizes binary, words binary, tokens binary"


def part_of(doc_id: Column) -> Column:
    """Whether a document is held out, deleted from the first counts, or learned from at once."""
    remainder = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 10
    return F.when(remainder == 0, HELD_OUT).when(remainder == 1, DELETED).otherwise(LEARNED)


def _packed(rows: pa.RecordBatch, part: int) -> dict[str, object]:
    words, sizes = split_words(rows.column("text"), VISIBLE_BYTES)
    coded = words.dictionary_encode()
    hashes = np.array([END, *(xxhash.xxh3_64_intdigest(w) & ~1 for w in coded.dictionary.to_pylist())], np.uint64)
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.zeros(len(words) + len(sizes), np.uint32)
    inner = np.ones(len(tokens), dtype=bool)
    inner[ends] = False
    tokens[inner] = coded.indices.to_numpy(zero_copy_only=False) + 1
    ids = rows.column("doc_id")
    return {
        "block": uuid.uuid4().hex, "part": part, "n_tokens": len(tokens),
        "doc_ids": to_planes(ids.fill_null(0).to_numpy()), "no_id": np.packbits(ids.is_null().to_numpy(zero_copy_only=False)).tobytes(),
        "sizes": to_planes((sizes + 1).astype(np.uint32)), "words": to_planes(hashes), "tokens": to_planes(tokens),
    }


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` in rows of ``BLOCK``: the hashes of a block's distinct words, and all its tokens as places among them.

    Blocks are named at random, so write the result before using it twice.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            for part in np.unique(parts):
                rows = batch.filter(pa.array(parts == part))
                sizes = np.cumsum(rows.column("n_bytes").to_numpy())
                cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES, prepend=0)).tolist()
                for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
                    if end > start:
                        found = _packed(rows.slice(start, end - start), int(part))
                        yield pa.RecordBatch.from_pylist([found], schema)

    schema = pa.schema([
        (name, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
        for name, kind in (column.split() for column in BLOCK.split(", "))
    ])
    rows = importable(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", part_of(F.col("doc_id")).alias("part"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(packed, BLOCK)


def block_grams(block: pd.Series) -> np.ndarray:
    """Keys of each token of a block and of each token with the one before it; words are even, bigrams odd.

    A block begins as if after the end of a document, like each of its documents.
    """
    ones = from_planes(block.words, np.uint64)[from_planes(block.tokens, np.uint32)]
    before = np.concatenate(([END], ones[:-1]))
    return np.concatenate([ones, mix(before * np.uint64(0x9E3779B97F4A7C15) + ones) | np.uint64(1)])


class Evidence:
    """Counts for each token of a block: its own, its context's and that of both together."""

    def __init__(self, block: pd.Series, answers: pd.DataFrame, counts: str):
        keys, places = np.unique(block_grams(block), return_inverse=True)
        found = answered(answers, counts)
        self.word, self.pair = np.split(found[places].astype(float), 2)
        at = np.searchsorted(keys, END)  # every document has an end
        self.context = np.concatenate(([float(found[at])], self.word[:-1]))
        self.bucket = np.where(self.context > 0, np.log2(np.maximum(self.context, 1)).astype(np.int64) + 1, 0)


def _evidence_bins(evidence: Evidence, tokens: int) -> pd.DataFrame:
    """The tokens by context bucket and by half octaves of both estimates, with their number and the estimates' sums."""
    pair = evidence.pair / np.maximum(evidence.context, 1)
    word = evidence.word / max(tokens, 1)
    step = [np.where(f > 0, np.round(2 * np.log2(np.maximum(f, 1e-300))), 1).astype(np.int64) for f in (pair, word)]
    rows = pd.DataFrame({"bucket": evidence.bucket, "pair_step": step[0], "word_step": step[1], "n": 1, "pair": pair, "word": word})
    return rows.groupby(["bucket", "pair_step", "word_step"], as_index=False).sum()


def fit_weights(bins: pd.DataFrame, types: int, passes: int = 200) -> np.ndarray:
    """Weights of bigram, word and uniform share for each context bucket, by expectation-maximisation.

    ``bins`` has ``bucket, n, pair, word``: how many deleted tokens, and the sums of both estimates for them.
    A bucket that no deleted token has takes the weights of the next smaller one.
    """
    weights = np.zeros((65, 3))
    weights[:] = 0.0, 0.9, 0.1
    for bucket in range(65):
        own = bins[bins["bucket"] == bucket]
        if bucket > 1:
            weights[bucket] = weights[bucket - 1]
        if len(own):
            n = own["n"].to_numpy(float)
            estimates = np.stack([own["pair"] / n, own["word"] / n, np.full(len(own), 1 / types)], axis=1)
            mixed = np.array([1 / 3, 1 / 3, 1 / 3]) if bucket else np.array([0.0, 0.5, 0.5])
            for _ in range(passes):
                shares = estimates * mixed
                shares /= shares.sum(axis=1, keepdims=True)
                mixed = n @ shares / n.sum()
            # What no deleted token shows may still occur.
            weights[bucket] = (mixed * n.sum() + [0, 0, 1]) / (n.sum() + 1)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every whole text.

    Tokens are the runs between white space, A-Z in lower case, and an end for each text; null texts are their end
    alone. The model learns from the documents that are not held out. ``score`` is its log10 probability of
    the text, and ``base_score`` that of single words with a tenth added to each count. Repeated rows each
    give a row and count as often; without any document to learn from, all words are equally likely.
    """
    blocks = stored(pack_blocks(docs), "token-blocks", compression="zstd")
    sizes = {r["part"]: r["n"] for r in blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    keys = blocks.select("block", "part", "words", "tokens")
    answers = stored(corpus_counts(keys, block_grams, shards_for(2 * sum(sizes.values())), {
        "learned": ({LEARNED}, {DELETED}), "all": ({LEARNED, DELETED}, {HELD_OUT, DELETED, LEARNED}),
    }), "corpus-counts", compression="zstd")
    types = (answers.agg(F.sum("even_keys")).first()[0] or 0) + 1
    learned, train_tokens = sizes.get(LEARNED, 0), sizes.get(LEARNED, 0) + sizes.get(DELETED, 0)

    def binned(key: tuple, own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return _evidence_bins(Evidence(own.iloc[0], found, "learned"), learned)

    deleted = blocks.filter(F.col("part") == DELETED).groupBy("block").cogroup(answers.filter(F.col("part") == DELETED).groupBy("block"))
    bins = deleted.applyInPandas(binned, "bucket long, pair_step long, word_step long, n long, pair double, word double")
    totals = bins.groupBy("bucket", "pair_step", "word_step").agg(*(F.sum(c).alias(c) for c in ("n", "pair", "word")))
    found = totals.collect()  # frequency ranges only, at most some thousands whatever the corpus
    weights = fit_weights(pd.DataFrame([r.asDict() for r in found], columns=["bucket", "n", "pair", "word"]), types)

    def scored(key: tuple, own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = own.iloc[0]
        evidence = Evidence(block, found, "all")
        mixed = weights[evidence.bucket]
        likely = mixed[:, 0] * evidence.pair / np.maximum(evidence.context, 1)
        likely += mixed[:, 1] * evidence.word / max(train_tokens, 1) + mixed[:, 2] / types
        base = np.log10((evidence.word + 0.1) / (train_tokens + 0.1 * types))
        sizes = from_planes(block["sizes"], np.uint32).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        ids = pd.Series(from_planes(block["doc_ids"], np.int64), dtype="Int64")
        ids[np.unpackbits(np.frombuffer(block["no_id"], np.uint8), count=len(ids)).astype(bool)] = pd.NA
        return pd.DataFrame({
            "doc_id": ids, "held_out": block["part"] == HELD_OUT, "n_tokens": sizes,
            "n_known": np.add.reduceat((evidence.word > 0).astype(np.int64), starts), "train_tokens": train_tokens,
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(likely), starts),
        })

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
