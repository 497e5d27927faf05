"""Token counts of documents, from the number of pieces of each distinct pre-token of the corpus.

Documents are packed into blocks that keep how often each document has each pre-token. Every distinct one of the whole
corpus is cut into pieces once; the numbers of pieces are joined to the blocks' pre-tokens and summed by document. A
block asks for each of its pre-tokens once, so one that fills the corpus costs one row for each block.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import stored
from threatlens.llm.exchange import from_planes, to_planes
from threatlens.llm.pieces import Pieces, pieces, runs_of
from threatlens.llm.workers import importable

BLOCK = "block long, doc_ids array<long>, n_bytes array<long>, n_distinct array<long>, gaps binary, times binary, pre_tokens array<string>"
_BLOCK = pa.schema([
    ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_bytes", pa.list_(pa.int64())), ("n_distinct", pa.list_(pa.int64())),
    ("gaps", pa.binary()), ("times", pa.binary()), ("pre_tokens", pa.list_(pa.string())),
])
_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


TEXTS_AT_ONCE = 500


def frequencies(texts: list[str], columns: dict[str, int], known: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text has each of its pre-tokens.

    Gives the number of distinct pre-tokens of each text, then text by text their numbers in ``columns``, which new
    ones are added to, and how often the text has them.
    """
    runs: dict[str, int] = {}
    parts, sizes, at, times, n_runs = [], [], [], [], []
    for text in texts:
        counts = Counter(runs_of(text))
        for run in counts:
            if run not in runs:
                runs[run] = len(runs)
                own = known.pre_tokens(run)
                parts.extend(columns.setdefault(part, len(columns)) for part in own)
                sizes.append(len(own))
        at.extend(map(runs.__getitem__, counts))
        times.extend(counts.values())
        n_runs.append(len(counts))
    run, size = np.array(at, np.int64), np.array(sizes, np.int64)
    n = size[run]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    column = np.array(parts, np.int64)[np.repeat((np.cumsum(size) - size)[run], n) + within]
    row = np.repeat(np.repeat(np.arange(len(texts)), n_runs), n)
    cells, places = np.unique((row << 32) + column, return_inverse=True)
    total = np.bincount(places, np.repeat(times, n), len(cells))
    return np.bincount(cells >> 32, minlength=len(texts)), cells.astype(np.uint32), total.astype(np.uint32)


def pre_token_blocks(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` in rows of ``BLOCK``: the ``frequencies`` of some documents, with pre-tokens as gaps to the number before.

    Blocks are named at random, so write the result before using it twice.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(vocabulary)
        for batch in batches:
            if batch.num_rows:
                columns: dict[str, int] = {}
                texts = batch.column("text")
                n_distinct, numbers, times = map(np.concatenate, zip(*(
                    frequencies(texts.slice(start, TEXTS_AT_ONCE).to_pylist(), columns, known)
                    for start in range(0, batch.num_rows, TEXTS_AT_ONCE))))
                yield pa.RecordBatch.from_pylist([{
                    "block": uuid.uuid4().int >> 65, "doc_ids": batch.column("doc_id").to_pylist(), "n_bytes": batch.column("n_bytes").to_pylist(),
                    "n_distinct": n_distinct.tolist(), "gaps": to_planes(np.diff(numbers, prepend=np.uint32(0))), "times": to_planes(times), "pre_tokens": list(columns),
                }], _BLOCK)

    text = F.coalesce("text", F.lit(""))
    rows = importable(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(packed, BLOCK)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    Null texts are empty and have no tokens; repeated rows each give a row, as do rows without an id.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = pieces(vocabulary)
        for batch in batches:
            yield batch.assign(n_pieces=[len(known.of_run(part)) // 4 for part in batch["pre_token"]])
            known.parts.clear()  # none comes again

    def summed(own: pa.Table, found: pa.Table) -> pa.Table:
        block = {name: own.column(name)[0] for name in own.column_names}
        numbers = np.cumsum(from_planes(block["gaps"].as_py(), np.uint32), dtype=np.uint32)
        text = np.repeat(np.arange(len(block["doc_ids"]), dtype=np.int32), block["n_distinct"].values.to_numpy())
        n_pieces = np.zeros(found.num_rows, np.int64)
        n_pieces[found.column("place").to_numpy()] = found.column("n_pieces").to_numpy()
        tokens = np.bincount(text, n_pieces[numbers] * from_planes(block["times"].as_py(), np.uint32), len(block["doc_ids"]))
        return pa.Table.from_arrays([block["doc_ids"].values, block["n_bytes"].values, pa.array(tokens.astype(np.int64))], schema=_COUNTS)

    blocks = stored(pre_token_blocks(docs, vocabulary), "pre-tokens", compression="zstd")
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pre_tokens").alias("place", "pre_token"))
    sizes = asked.select("pre_token").distinct().mapInPandas(cut, "pre_token string, n_pieces long")
    answers = asked.join(sizes, "pre_token").select("asking", "place", "n_pieces")
    counts = blocks.drop("pre_tokens").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(
        summed, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
