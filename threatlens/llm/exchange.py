"""Counts of keys over a whole corpus, asked for by blocks of rows and answered by ranges of the keys.

A block asks for each of its distinct keys once, however often they occur there, so a key that fills the
corpus is as cheap as any other, and no task holds more than a block or a range of keys. Keys are hashes of
64 bits. They travel sorted, as gaps to the key before, and arrive in that order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from threatlens.llm.workers import importable

SHARD_KEYS = 1 << 20  # at most, about, that one task sums at a time


def to_planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, since the high ones are mostly equal and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def shards_for(keys: int) -> int:
    return 1 + keys // SHARD_KEYS


def corpus_counts(
    blocks: DataFrame, keys_of: Callable[[object], np.ndarray], shards: int,
    totals: dict[str, tuple[set[int], set[int]]],
) -> DataFrame:
    """``block, part, shard, even_keys`` and ``totals``: for each block and range, the corpus counts of its keys in order.

    ``blocks`` has ``block`` (unique), ``part`` and what ``keys_of`` reads from a row to give its keys, repeats
    included. Each of ``totals`` names the parts whose keys it counts, and those whose blocks are told.
    ``even_keys`` is the number of distinct even keys in the range that any total counts, in one of its rows.
    """
    bounds = np.array([k * (1 << 64) // shards for k in range(1, shards)], np.uint64)

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, counts = np.unique(keys_of(row), return_counts=True)
                cuts = np.searchsorted(keys, bounds)
                found = [
                    (shard, to_planes(np.diff(own, prepend=np.uint64(0))), to_planes(count.astype(np.uint64)))
                    for shard, (own, count) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))) if len(own)
                ]
                yield pd.DataFrame(found, columns=["shard", "keys", "counts"]).assign(block=row.block, part=row.part)[
                    ["block", "part", "shard", "keys", "counts"]]

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(from_planes(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.split(places, np.cumsum([len(k) for k in keys])[:-1])
        answers, counted = {}, np.zeros(len(distinct), dtype=bool)
        for name, (parts, told) in totals.items():
            counts = [from_planes(c, np.uint64) * np.uint64(part in parts) for part, c in zip(rows["part"], rows["counts"])]
            total = np.bincount(places, np.concatenate(counts), len(distinct)).astype(np.uint64)
            counted |= total > 0
            answers[name] = [to_planes(total[p]) if part in told else None for part, p in zip(rows["part"], own)]
        even = int((counted & (distinct % np.uint64(2) == 0)).sum())
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "shard": rows["shard"], "even_keys": [even, *[0] * (len(rows) - 1)], **answers})

    keys = importable(blocks).mapInPandas(asked, "block string, part int, shard int, keys binary, counts binary")
    columns = ", ".join(f"{name} binary" for name in totals)
    return keys.groupBy("shard").applyInPandas(summed, f"block string, part int, shard int, even_keys long, {columns}")


def answered(answers: pd.DataFrame, total: str) -> np.ndarray:
    """The counts of a block's distinct keys, in their order, from all its rows of ``corpus_counts``."""
    return np.concatenate([from_planes(c, np.uint64) for c in answers.sort_values("shard")[total]])
