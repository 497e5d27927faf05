"""Near duplicates by order-sensitive MinHash sketches, verified by a banded alignment of word shingles.

A sketch samples the few smallest of a text's occurrence-labelled shingles under a random order and
keeps them in text order, so texts meet in a sketch if they share those passages in the same sequence.
Short texts have too few shingles for that, and meet in sets of their least shingles instead, without fail.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import combinations
from math import ceil, comb
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.documents import partitions_of, stored
from threatlens.llm.exchange import answered, corpus_counts, shards_for
from threatlens.llm.hashing import hashed_texts, mix, occurrences, shingle_hashes
from threatlens.llm.workers import importable

SHINGLE = 5
SAMPLED = 8
SKETCHES = 48
SHINGLES_AT_ONCE = 1 << 20
COMPARED_TEXTS = 512  # of a bucket, with as many others
COLUMNS_AT_ONCE = 1 << 13
SHORT = 44  # shingles of the longer of two texts that meet by their least shingles


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    """The text's shingles in order, each told apart from equal ones before it."""
    shingles = shingle_hashes(words, SHINGLE)
    return mix(shingles + occurrences(shingles) * np.uint64(0x9FB21C651E98DF25))


_ORDERS = mix(np.arange(SKETCHES, dtype=np.uint64), seed=11) | np.uint64(1)


def _shared(n: int, least: float) -> int:
    """How many shingles a text of ``n`` shares at least with any text that is ``least`` like it."""
    return max(1, ceil(least * n - 1e-9))


@cache
def _set_size(longer: int, least: float) -> int:
    """Shingles in each key of two texts, the longer of ``longer``: as many as leave it ``SKETCHES`` keys at most."""
    shared = _shared(longer, least)
    fits = [k for k in range(1, min(SAMPLED, shared) + 1) if comb(longer - shared + k, k) <= SKETCHES]
    return max(fits, default=1)


@cache
def _least_sets(n: int, least: float) -> list[np.ndarray]:
    """Places, by ascending value, of the shingles in each key of a text of ``n``; an array for each size of set."""
    longer: dict[int, int] = {}
    for m in range(n, min(SHORT, int(n / least + 1e-9)) + 1):
        longer.setdefault(_set_size(m, least), m)
    return [np.array(list(combinations(range(n - _shared(m, least) + k), k))) for k, m in longer.items()]


def short_keys(shingles: np.ndarray, least: float) -> list[np.ndarray]:
    """Keys of which two texts share one if neither has over ``SHORT`` shingles and they are ``least`` alike.

    Two such texts share a known number of shingles, so the k least that they share are among the first of
    each text's own, and every set of k of those is a key.
    """
    ranked, found = np.sort(shingles), []
    for places in _least_sets(len(shingles), least):
        keys = np.full(len(places), places.shape[1] + SKETCHES, dtype=np.uint64)
        for sampled in ranked[places].T:
            keys = mix(keys ^ sampled)
        found.append(keys)
    return found


def sketches(words: np.ndarray, least: float) -> np.ndarray:
    """Keys of a text: those of ``short_keys`` if it is short, and ``SKETCHES`` others if longer texts can be like it.

    Texts of shingle similarity s share each of the latter with a chance of about s ** ``SAMPLED``.
    """
    shingles = labelled_shingles(words)
    short = short_keys(shingles, least) if len(shingles) <= SHORT else []
    if len(shingles) <= max(SAMPLED, int(least * SHORT)):
        return np.concatenate(short)
    keys = np.arange(SKETCHES, dtype=np.uint64)
    together = max(1, (1 << 20) // len(shingles))  # orders of a very long text are not held all at once
    sampled_at = np.concatenate([
        np.argpartition(_ORDERS[k : k + together, None] * shingles, SAMPLED - 1, axis=1)[:, :SAMPLED]
        for k in range(0, SKETCHES, together)
    ])
    sampled_at.sort(axis=1)
    for sampled in shingles[sampled_at].T:
        keys = mix(keys ^ sampled)
    return np.concatenate([*short, keys])


def alignment(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Share of all shingles that the best alignment of two texts matches in order.

    Labelled shingles occur once in a text, so matches are found by value. If the texts are at least
    ``least`` alike, none of the matched places lie further apart than the number of unmatched shingles
    allows; matches outside that band are left out, and the longest ascending chain of the rest counts.
    """
    if not len(one) or not len(other):
        return 0.0
    _, at, to = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    band = (1 - least) * (len(one) + len(other))
    near = np.abs(at - to) <= band
    to = to[near][np.argsort(at[near])]
    if (np.diff(to) > 0).all():
        matched = len(to)
    else:
        ends: list[int] = []
        for place in to.tolist():
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
        matched = len(ends)
    return matched / (len(one) + len(other) - matched)


def _sketched(docs: DataFrame, least: float) -> DataFrame:
    """``doc_id, mark, digest, keys``: the text's hash, the hash of its words in a row, and their sketches."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, keys = [], []
            for text, (words, _) in zip(batch["text"], hashed_texts(batch["text"])):
                content = words.tobytes() if len(words) else b"text " + (text or "").encode("utf-8", "surrogatepass")
                digests.append(blake2b(content, digest_size=16).digest())
                keys.append(sketches(words, least).view(np.int64) if len(words) else np.zeros(0, np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "mark": batch["mark"], "digest": digests, "keys": keys})

    return importable(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), "text").mapInPandas(
        rows, "doc_id long, mark long, digest binary, keys array<long>"
    )


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (``center, other``) with ``alike``: whether their ``texts`` (``node, text``) align well enough.

    The text of a centre with many others is read where the pairs arrive, not copied along with them.
    """
    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        distinct = one.unique()
        centers = {text: labelled_shingles(words) for text, (words, _) in zip(distinct, hashed_texts(distinct))}
        right = (labelled_shingles(w) for w, _ in hashed_texts(other))
        return pd.Series([alignment(centers[a], b, least) >= least for a, b in zip(one, right)], dtype=bool)

    others = texts.select(F.col("node").alias("other"), F.col("text").alias("other_text"))
    centers = texts.select(F.col("node").alias("center"), F.col("text").alias("center_text"))
    joined = importable(pairs).join(others, "other").join(centers, "center")
    return joined.select("center", "other", alike("center_text", "other_text").alias("alike"))


def rare_keys(texts: DataFrame, least: float) -> DataFrame:
    """``node, size, keys, shared`` of ``texts`` (``node, text``): the rarest shingles of each text that others have too.

    Two texts that are ``least`` alike share most of their shingles. If each puts the rarer ones first, by
    how many of ``texts`` have them, they share one among the first few, which are the keys. A passage that
    many texts share, but which does not make them alike, so gives no key. ``size`` is the number of a text's
    shingles, and ``shared`` has the lower halves of those that others have.
    """
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shingles = [labelled_shingles(words) for words, _ in hashed_texts(batch["text"])]
            sizes = np.array([len(s) for s in shingles], np.int64)
            groups = np.cumsum(sizes) // SHINGLES_AT_ONCE
            for group in np.unique(groups):
                own = np.flatnonzero(groups == group)
                yield pd.DataFrame({
                    "block": [uuid4().hex], "part": [0], "nodes": [batch["node"].to_numpy()[own].tobytes()],
                    "sizes": [sizes[own].tobytes()], "shingles": [np.concatenate([shingles[k] for k in own]).tobytes()]})

    def shingles_of(block: pd.Series) -> np.ndarray:
        return np.frombuffer(block.shingles, np.uint64)

    def chosen(key: tuple, own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        block = own.iloc[0]
        sizes, shingles = np.frombuffer(block.sizes, np.int64), shingles_of(block)
        _, places = np.unique(shingles, return_inverse=True)
        held = answered(found, "texts")[places]
        text = np.repeat(np.arange(len(sizes)), sizes)  # each text's shingles, the rarest first
        order = np.lexsort((shingles, held, text))
        starts = np.cumsum(sizes) - sizes
        keys, shared = [], []
        for start, size in zip(starts.tolist(), sizes.tolist()):
            own = order[start : start + size]
            own, unique = shingles[own[held[own] > 1]], int((held[own] == 1).sum())
            keys.append(own[: max(0, size - _shared(size, least) + 1 - unique)].view(np.int64))
            shared.append(own.astype(np.uint32).tobytes())
        return pd.DataFrame({"node": np.frombuffer(block.nodes, np.int64), "size": sizes, "keys": keys, "shared": shared})

    blocks = stored(importable(texts).select("node", "text").mapInPandas(
        packed, "block string, part int, nodes binary, sizes binary, shingles binary"), "shingle-blocks")
    total = blocks.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    counts = corpus_counts(blocks.select("block", "part", "shingles"), shingles_of, shards_for(total // 8), {"texts": ({0}, {0})})
    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(chosen, "node long, size long, keys array<long>, shared binary")


def _mixed(members: DataFrame) -> DataFrame:
    """``members`` (``key, node, root``) of the buckets that hold several classes, with the bucket's size ``n``.

    Of buckets with the same texts, one is left.
    """
    buckets = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"), F.bit_xor(F.xxhash64("node")).alias("texts"))
    return members.join(buckets.filter("low < high").groupBy("texts", "n").agg(F.min("key").alias("key")).select("key", "n"), "key")


def common_shingles(shared: list[np.ndarray]) -> np.ndarray:
    """How many values every two of ``shared`` have in common, as products of the columns that say which text has which value."""
    text = np.repeat(np.arange(len(shared)), [len(s) for s in shared])
    _, column, held = np.unique(np.concatenate(shared), return_inverse=True, return_counts=True)
    known = np.flatnonzero(held > 1)
    place = np.full(len(held), -1)
    place[known] = np.arange(len(known))
    order = np.argsort(place[column], kind="stable")
    text, column = text[order], place[column][order]
    common = np.zeros((len(shared), len(shared)), np.float32)
    for start in range(0, len(known), COLUMNS_AT_ONCE):
        own = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        has = np.zeros((len(shared), min(COLUMNS_AT_ONCE, len(known) - start)), np.float32)
        has[text[own], column[own] - start] = 1
        common += has @ has.T
    return common


def likely_pairs(rare: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """``center, other``: the pairs of ``rare`` (see ``rare_keys``) of different ``roots`` that share a key and enough shingles.

    All texts of a bucket are compared with one another, some hundreds with some hundreds at a time, so a large bucket
    is work for many tasks, and only pairs that may be alike leave them.
    """
    def compared(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values("node")
        size, root, node = (texts[c].to_numpy() for c in ("size", "root", "node"))
        common = common_shingles([np.frombuffer(s, np.uint32) for s in texts["shared"]])
        enough = common * (1 + least) >= least * np.add.outer(size, size) - 1e-3
        one, other = np.nonzero(np.triu(enough & (root[:, None] != root), 1))
        return pd.DataFrame({"center": node[one], "other": node[other]})

    keyed = rare.select(F.explode("keys").alias("key"), "node").join(roots, "node", "left")
    mixed = _mixed(keyed.select("key", "node", F.coalesce("root", "node").alias("root")))
    parts = F.ceil(F.col("n") / COMPARED_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    met = mixed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = met.select("key", "node", "root", F.least("own", "with").alias("part"), F.greatest("own", "with").alias("other_part"))
    whole = importable(met).join(rare.select("node", "size", "shared"), "node")
    # By bytes this is little data, so the number of tasks is set here.
    return whole.repartition(partitions_of(rare), "key", "part", "other_part").groupBy("key", "part", "other_part").applyInPandas(compared, "center long, other long").distinct()


def _central(mixed: DataFrame) -> DataFrame:
    """``center, other`` of ``mixed`` (see ``_mixed``): each bucket's texts with the one that shares most keys with others.

    An original shares more with its edited copies than they do with one another.
    """
    shares = mixed.groupBy("node").agg(F.sum("n").alias("shares"))
    first = mixed.join(shares, "node").groupBy("key").agg(F.max(F.struct("shares", "node")).getField("node").alias("center"))
    return mixed.join(first, "key").filter("node != center").select("center", F.col("node").alias("other")).distinct()


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``node, text``) whose node is in ``members``, one for each node.

    The nodes are written first: only then does Spark know how few they are, and sends them to the texts instead
    of shuffling every text to them.
    """
    nodes = stored(members.select("node").distinct(), "candidates")
    return texts.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def classes(nodes: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``node, root`` of the distinct texts ``nodes`` (``node, keys``) that others are near; ``texts`` has ``node, text``, repeats included.

    Texts that share a sketch share a bucket, and are first compared with its most central text, which
    makes one class of an original and its copies. Texts of buckets that still hold several classes, as where unlike
    texts share long passages, are dealt anew by their ``rare_keys``, and all pairs of different classes that
    meet there and may be alike are compared. So every two texts of a sketch's bucket are compared or tied.
    """
    met = nodes.select(F.explode("keys").alias("key"), "node")
    crowded = met.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    met = stored(met.join(crowded, "key"), "shared-keys")  # few of all keys
    mixed = stored(_mixed(met.withColumn("root", F.col("node"))), "buckets")
    involved = stored(texts_of(mixed, texts), "candidate-texts")

    def links(pairs: DataFrame) -> DataFrame:
        judged = stored(_verified(pairs, involved, least), "verified-pairs")
        return judged.filter("alike").select(F.col("center").alias("a"), F.col("other").alias("b"))

    roots = components(links(_central(mixed)))
    left = mixed.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    unlike = involved.join(_mixed(left).select("node").distinct(), "node", "left_semi")
    more = links(likely_pairs(stored(rare_keys(unlike, least), "rare-keys"), roots, least))
    return components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): the least node that it is connected to.

    Each pass ties every node's neighbours to the least of them, first the greater ones, then the rest,
    by aggregates and joins; it ends when nothing moves. No neighbourhood is gathered in one place.
    """
    def tied(pairs: DataFrame, only_less: bool) -> DataFrame:
        both = pairs if only_less else pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        kept = both.join(least, "a")
        moved = kept.select(F.col("b").alias("a"), F.col("least").alias("b")) if only_less else kept.filter(
            F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        if only_less:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.filter(F.col("a") != F.col("b")).distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    seen = mark(now)
    while True:
        now = stored(tied(tied(now, only_less=False), only_less=True), "links")
        if (after := mark(now)) == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = after


def _members(docs: DataFrame, least: float) -> DataFrame:
    """``doc_id, mark, class_id, kept`` of every row; see ``group_near_duplicates``.

    Distinct texts go by the hash of one text of their words, whatever ids their rows have. The least id of
    a class is looked up when the classes are known. Classes that share it, as where unlike texts repeat an
    id, are told apart by ``root``.
    """
    sketched = stored(_sketched(docs, least), "sketches")
    nodes = stored(sketched.groupBy("digest").agg(
        F.min("mark").alias("node"), F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys")), "texts")
    texts = docs.select(F.xxhash64("text").alias("node"), "text")
    roots = classes(nodes.select("node", "keys"), texts, least)
    rooted = nodes.select("digest", "node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.select("digest", "root").join(rooted.groupBy("root").agg(F.min("doc_id").alias("first")), "root")
    nameless = F.col("root").bitwiseOR(F.lit(-(1 << 63)))
    return sketched.select("doc_id", "mark", "digest").join(named, "digest").select(
        "doc_id", "mark", "root", F.coalesce("first", nameless).alias("class_id"), F.col("doc_id").eqNullSafe(F.col("first")).alias("kept")
    )


def group_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id, kept``: near duplicates have one class, named by its least id, which is kept.

    Texts are near duplicates if an alignment matches at least ``least`` of their five-word shingles, or
    through others. Texts of the same words are one text, however many rows hold it. A text under five
    words is one shingle; texts without a word are alike only if equal, nulls being empty. Each row gives
    a row, classed by its text alone: unlike texts under one id stay apart, though their classes may have one
    name. A class of rows without an id has a negative name, and its rows are kept.
    """
    return _members(docs, least).select("doc_id", "class_id", "kept")


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates: that with the least id, or any where none has one.

    Where several rows repeat that id, one of them stays.
    """
    members = _members(docs, least).groupBy("doc_id", "mark", "root", "kept").agg(F.count("*").alias("n"))
    members = stored(members, "near-duplicates")
    repeated = members.filter("kept").groupBy("root").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "mark")).alias("first")).filter("n > 1")
    crowded = members.filter("kept").join(repeated, "root", "left_semi")
    left_out = members.filter("not kept").unionByName(crowded)

    def same(keys: DataFrame) -> Column:
        return F.col("row.doc_id").cast("long").eqNullSafe(keys["doc_id"]) & (F.col("mark") == keys["of"])

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("mark"))
    left_out = left_out.select("doc_id", F.col("mark").alias("of"))
    firsts = repeated.select("first.doc_id", F.col("first.mark").alias("of"))
    one_each = rows.join(firsts, same(firsts), "left_semi").groupBy("row.doc_id", "mark").agg(F.first("row").alias("row"))
    return rows.join(left_out, same(left_out), "left_anti").select("row.*").unionByName(one_each.select("row.*"))
