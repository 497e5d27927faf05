"""Hashes of words, word shingles and letter n-grams of whole texts, computed with numpy.

A word is a run of ASCII letters and digits and of all characters outside ASCII, in lower case.
Hashes are 64 bits wide and depend only on the text, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_GROUP_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[str, np.ndarray] = {"up": _powers(_BASE, 4096), "down": _powers(_INVERSE, 4096)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        _POWERS["up"], _POWERS["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _POWERS["up"][:n], _POWERS["down"]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(block: np.ndarray, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.concatenate(([False], _IS_WORD[block], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(block) + 1)
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum((block + np.uint64(1)) * up[: len(block)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    if not prefix_bytes:
        return words, words, starts
    cut = np.minimum(starts + prefix_bytes, ends)
    return words, mix((sums[cut] - sums[starts]) * down[starts], seed=1), starts


def word_hashes(text: str | None, prefix_bytes: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``text`` in order, and of each word's first ``prefix_bytes`` bytes.

    Without ``prefix_bytes`` the second array repeats the first. Long texts are read in blocks that
    end between words, so memory beyond the result stays at a few blocks.
    """
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if len(data) <= BLOCK_BYTES:
        return _block_hashes(data, prefix_bytes)[:2]
    parts, start = [], 0
    while start < len(data):
        end = start + BLOCK_BYTES
        while end < len(data) and _IS_WORD[data[end]]:
            gap = np.flatnonzero(~_IS_WORD[data[end : end + BLOCK_BYTES]])
            end = end + int(gap[0]) if len(gap) else end + BLOCK_BYTES
        parts.append(_block_hashes(data[start:end], prefix_bytes))
        start = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def hashed_texts(texts: Iterable[str | None], prefix_bytes: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``word_hashes`` of each text in order; short texts share one computation."""
    group, size = [], 0

    def done() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if group:
            data = np.frombuffer(b" ".join(group), dtype=np.uint8)
            words, prefixes, starts = _block_hashes(data, prefix_bytes)
            ends = np.searchsorted(starts, np.cumsum([len(g) + 1 for g in group])).tolist()
            for start, end in zip([0, *ends], ends):
                yield words[start:end], prefixes[start:end]

    for text in texts:
        data = (text or "").lower().encode("utf-8", "surrogatepass")
        if size + len(data) > _GROUP_BYTES:
            yield from done()
            group, size = [], 0
        if len(data) > _GROUP_BYTES:
            yield word_hashes(text, prefix_bytes)
        else:
            group.append(data)
            size += len(data)
    yield from done()


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` words; a shorter text with words is one shingle."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    return mix(sum(words[k : k + count] * np.uint64(_BASE ** (k + 1) & 0xFFFFFFFFFFFFFFFF) for k in range(width)))


def occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal values stand before it."""
    ranked = np.sort(values)
    if (ranked[1:] != ranked[:-1]).all():
        return np.zeros(len(values), dtype=np.uint64)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))[: len(ranked)]
    within = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.append(starts, len(ranked))))
    out = np.empty(len(values), dtype=np.uint64)
    out[order] = within
    return out


_LETTER_CODES = np.zeros(256, dtype=np.uint32)
_LETTER_CODES[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]


def letter_trigrams(text: str | None, buckets: int) -> np.ndarray:
    """Counts, in ``buckets`` (a power of two), of the trigrams of the text's letters in UTF-8, in lower case.

    A run of other ASCII characters counts as one word end. All counts are zero if the text has no letter.
    """
    counts, text = np.zeros(buckets, dtype=np.float32), text or ""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not ((data >= ord("a")) & (data <= ord("z"))).any() and not any(map(str.isalpha, text)):
        return counts
    for start in range(0, len(data), BLOCK_BYTES):
        codes = np.zeros(min(BLOCK_BYTES, len(data) - start) + 2, dtype=np.uint32)
        own = _LETTER_CODES[data[max(start - 1, 0) : start + BLOCK_BYTES + 1]]
        codes[1 - min(start, 1) :][: len(own)] = own
        grams = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
        grams = grams[codes[1:-1] != 0]
        grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(12)
        counts += np.bincount((grams & np.uint32(buckets - 1)).astype(np.int64), minlength=buckets)
    return counts
