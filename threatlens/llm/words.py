"""Words of whole columns of text at once, split with numpy in an Arrow batch's own buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words: ASCII letters and digits and all that stands for other characters.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Bytes of words that only white space parts.
VISIBLE_BYTES = np.ones(256, dtype=bool)
VISIBLE_BYTES[[0x20, *range(0x09, 0x0E)]] = False


def split_words(texts: pa.Array, in_word: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of ``texts`` in order, in UTF-8 with A-Z in lower case, and how many each text has.

    A word is a longest run of bytes that ``in_word`` marks. Null texts have none.
    """
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return pa.array([], pa.binary()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    bounds = (bounds - bounds[0]).astype(np.int64)
    inside = in_word[data]
    parted = np.ones(len(data) + 1, dtype=bool)  # no word goes on from the byte before
    parted[1:-1] = ~inside[:-1]
    parted[bounds] = True
    starts = np.flatnonzero(inside & parted[:-1])
    parted[:-1] |= ~inside
    ends = np.flatnonzero(inside & parted[1:]) + 1
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=places[1:])
    kept = _LOWER[data[inside]]
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(kept)])
    return words, np.diff(np.searchsorted(starts, bounds))
