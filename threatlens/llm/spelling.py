"""Spelling variants: words of a corpus that are one edit apart, found through Bloom filters of the vocabulary.

Each word generates its shorter forms and, of the words that differ from it in one letter, those with the
greater letter there; so either word of every near pair, and only one of them, generates the other. The edits
are tried against filters of the whole vocabulary, one or more for each word length, and only those that a
filter holds are shuffled to the vocabulary itself, which removes the false ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import stored
from threatlens.llm.hashing import mix
from threatlens.llm.workers import importable

LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
COUNTED = 500_000  # distinct words that a task counts before it passes them on
SHARD_WORDS = 1 << 20  # at most, about, in one filter
WORDS_PER_BLOCK = 2  # of 64 bits, in each of which a word sets BITS
BITS = 5
BROADCAST_BYTES = 64 << 20
EDITS_AT_ONCE = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

_PLAIN = bytearray(b" " * 256)
for _c in LETTERS:
    _PLAIN[_c] = _c
_PLAIN[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)


def mistyped(doc_id: str, runs: list[bytes], one_in: int) -> list[bytes]:
    """``runs`` of a document, one letter dropped wherever the crc32 of ``<doc_id>:<run>`` is divisible by ``one_in``."""
    start = zlib.crc32(f"{doc_id}:".encode())
    dropped = {}
    for run in set(runs):
        h = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if h % one_in == 0:
            at = h % len(run)
            dropped[run] = run[:at] + run[at + 1 :]
    return [dropped.get(run, run) for run in runs] if dropped else runs


def count_words(docs: DataFrame, least_letters: int, least_count: int, one_in: int | None) -> DataFrame:
    """``word, n`` of the words of whole texts with at least that many letters and occurrences.

    Words are runs of Latin letters up to U+00FF, with only A-Z in lower case; null texts have none. With
    ``one_in``, letters are dropped first as ``mistyped`` says.
    """
    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                # In Latin-1 a letter is a byte; all other characters become a question mark.
                runs = (text.as_py() or "").encode("latin-1", "replace").translate(_PLAIN).split()
                runs = [run for run in runs if len(run) >= least_letters]
                if one_in:
                    runs = [run for run in mistyped(doc_id, runs, one_in) if len(run) >= least_letters]
                counts.update(runs)
                if len(counts) > COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    texts = importable(docs).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    return texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def letters_of(words: Iterable[str], length: int) -> np.ndarray:
    """Letters of ``words``, all of ``length``, as a row of character codes each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _powers(base: int, n: int) -> np.ndarray:
    return np.array([pow(base, k, 1 << 64) for k in range(n)], dtype=np.uint64)


def word_sums(letters: np.ndarray) -> np.ndarray:
    """A polynomial in each row's letters; edits change it by few terms."""
    return (letters * _powers(_BASE, letters.shape[1])).sum(axis=1, dtype=np.uint64)


def filter_places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's block for each word, and the word's bits in it."""
    h = mix(sums)
    bits = np.zeros(len(h), np.uint64)
    for k in range(BITS):
        bits |= np.uint64(1) << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return ((h >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def shard_of(sums: np.ndarray, shards: int) -> np.ndarray:
    return (mix(sums, seed=1) % np.uint64(shards)).astype(np.int64)


def build_filters(vocabulary: DataFrame, shards: dict[int, int], sizes: dict[int, int]) -> DataFrame:
    """``length, shard, bits``: a filter for each shard of the words of each length."""
    @F.pandas_udf("int")
    def shard(words: pd.Series) -> pd.Series:
        out = np.zeros(len(words), np.int64)
        lengths = words.str.len().to_numpy()
        for length in np.unique(lengths):
            own = lengths == length
            out[own] = shard_of(word_sums(letters_of(words[own], length)), shards[length])
        return pd.Series(out)

    def build(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        length = key[0]
        blocks = np.zeros(sizes[length], np.uint64)
        at, bits = filter_places(word_sums(letters_of(words["word"], length)), len(blocks))
        np.bitwise_or.at(blocks, at, bits)
        return pd.DataFrame({"length": [length], "shard": [key[1]], "bits": [blocks.tobytes()]})

    rows = importable(vocabulary).select("word", F.length("word").alias("length"), shard("word").alias("shard"))
    return rows.groupBy("length", "shard").applyInPandas(build, "length int, shard int, bits binary")


def shorter_forms(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, sums and letters (as a function's arguments: place, letter) of words with one letter dropped, each form once."""
    length, powers = letters.shape[1], _powers(_BASE, letters.shape[1])
    terms = letters * powers
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    whole = before[:, -1] + terms[:, -1]
    for at in range(length):
        # Dropping any letter of a run of equal ones gives one form, so the last of them stands for all.
        rows = np.flatnonzero(letters[:, at] != letters[:, at + 1]) if at + 1 < length else np.arange(len(letters))
        after = (whole[rows] - before[rows, at] - terms[rows, at]) * np.uint64(_INVERSE)
        yield rows, before[rows, at] + after, np.full(len(rows), at)


class Vocabulary:
    """The filters of some word lengths, as broadcast to the tasks."""

    def __init__(self, filters: dict[tuple[int, int], np.ndarray], shards: dict[int, int]):
        self.filters, self.shards = filters, shards

    def holds(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Whether words of ``length`` with these sums may be in a filter that is here."""
        shards = self.shards.get(length, 0)
        found = np.zeros(len(sums), dtype=bool)
        own = shard_of(sums, shards) if shards > 1 else None
        for shard in range(shards):
            blocks = self.filters.get((length, shard))
            if blocks is not None:
                rows = slice(None) if own is None else own == shard
                at, bits = filter_places(sums[rows], len(blocks))
                found[rows] = blocks[at] & bits == bits
        return found

    def edits(self, words: np.ndarray, length: int, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Rows of ``words`` (all of ``length``) and those of their edits that the filters hold."""
        letters = letters_of(words, length)
        if length - 1 in self.shards:
            for rows, sums, at in shorter_forms(letters):
                held = self.holds(sums, length - 1)
                whole = words[rows[held]]
                yield rows[held], [w[:k] + w[k + 1 :] for w, k in zip(whole, at[held])]
        if length in self.shards:
            sums, powers = word_sums(letters), _powers(_BASE, length)
            for at in range(length):
                rows, greater = np.nonzero(letters[:, at, None] < alphabet)
                change = (alphabet[greater].astype(np.uint64) - letters[rows, at]) * powers[at]
                held = self.holds(sums[rows] + change, length)
                whole = words[rows[held]]
                yield rows[held], [w[:at] + chr(c) + w[at + 1 :] for w, c in zip(whole, alphabet[greater[held]])]


def _broadcasts(filters: DataFrame, shards: dict[int, int]) -> Iterator[Vocabulary]:
    """All filters, as many at a time as ``BROADCAST_BYTES`` allows."""
    held: dict[tuple[int, int], np.ndarray] = {}
    size = 0
    for row in filters.orderBy("length", "shard").toLocalIterator():
        if held and size + len(row["bits"]) > BROADCAST_BYTES:
            yield Vocabulary(held, {length: shards[length] for length, _ in held})
            held, size = {}, 0
        held[row["length"], row["shard"]] = np.frombuffer(row["bits"], np.uint64)
        size += len(row["bits"])
    if held:
        yield Vocabulary(held, {length: shards[length] for length, _ in held})


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every two words of ``vocabulary`` (``word, n``; stored) that are one edit apart, once."""
    lengths = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    shards = {length: -(-count // SHARD_WORDS) for length, count in lengths.items()}
    sizes = {length: count // shards[length] // WORDS_PER_BLOCK + 1 for length, count in lengths.items()}
    used = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in used if r["letter"]), np.uint8)  # of LETTERS, so few
    filters = stored(build_filters(vocabulary, shards, sizes), "word-filters")
    spark, found = vocabulary.sparkSession, None
    for held in _broadcasts(filters, shards):
        shared = spark.sparkContext.broadcast(held)

        def tried(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, counts = np.array(batch.column("word").to_pylist(), dtype=object), batch.column("n").to_numpy()
                lengths = np.array([len(w) for w in words])
                for length in np.unique(lengths):
                    own = np.flatnonzero(lengths == length)
                    for some in np.array_split(own, 1 + len(own) * max(len(alphabet), length) // EDITS_AT_ONCE):
                        for rows, edits in shared.value.edits(words[some], int(length), alphabet):
                            columns = [pa.array(words[some][rows], pa.string()), pa.array(counts[some][rows]), pa.array(edits, pa.string())]
                            yield pa.RecordBatch.from_arrays(columns, ["a", "a_n", "b"])

        reached = [length for length in lengths if {length, length - 1} & set(held.shards)]
        words = importable(vocabulary).filter(F.length("word").isin(reached))
        edits = stored(words.mapInArrow(tried, "a string, a_n long, b string"), "word-edits")
        found = edits if found is None else found.unionByName(edits)
    if found is None:
        return vocabulary.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("word").alias("b"), F.col("n").alias("b_n")).limit(0)
    return found.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of ``forms`` (``word, form``) from each word ends; each pass doubles the steps."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if moved.filter("moved").isEmpty():
            return reached
        reached = moved.select("word", "root")


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, one_in: int | None = None) -> DataFrame:
    """``word, form, root, n, n_near, form_n``: each frequent word and the commoner spelling it may stand for.

    Two words are near if one inserted, deleted or replaced letter parts them. A word's form is its most
    frequent near word, the first in code-point order of equally frequent ones, if that is at least ``ratio``
    times as frequent; its root is where forms lead from word to word. ``one_in`` drops letters on purpose, as
    ``mistyped`` says, which tells how well variants are found. Null and empty texts have no words, and an empty
    table gives no row.
    """
    vocabulary = stored(count_words(docs, least_letters, least_count, one_in), "vocabulary")
    pairs = near_pairs(vocabulary)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"), F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    near = both.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form"))).alias("best"))
    judged = vocabulary.join(near, "word", "left").withColumn("is_form", -F.col("best.rank") >= ratio * F.col("n"))
    judged = stored(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("is_form"), F.col("best.form")).alias("form"), F.when(F.col("is_form"), -F.col("best.rank")).alias("form_n"),
    ), "word-forms")
    roots = follow(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
