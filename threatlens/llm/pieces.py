"""Token ids of whole texts, found once for each distinct run of characters between white space.

The vocabulary's tokenizer never forms a token across white space, so a text's ids are those of its
runs, one after another. Each Python worker keeps the short runs it has met, up to ``KEPT`` of them, for all
operators together.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

KEPT = 1_000_000
KEPT_LETTERS = 64  # of a run or part that is kept
SPLIT = json.dumps(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")  # the split that _PARTS restates
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_CONTROLS = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to the tokenizer


def runs_of(text: str) -> list[str]:
    """The text's runs of characters between white space, in order; some may be empty."""
    return re.split(r"[ \t\n\r]+", text) if any(c in text for c in _CONTROLS) else text.split()


class Pieces:
    """Ids of runs as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.runs: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if any(re.search(r"\s", s) for s in self.special) or SPLIT not in self.tokenizer.to_str():
            raise ValueError(f"{path} does not split texts at white space")
        bytes_as_text = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.alphabet = str.maketrans({c: bytes_as_text.pre_tokenize_str(c)[0][0] for c in letters})

    def _of_part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            tokens = self.tokenizer.model.tokenize(part.translate(self.alphabet))
            known = np.array([t.id for t in tokens], "<u4").tobytes()
            if len(part) <= KEPT_LETTERS:
                self.parts[part] = known
        return known

    def _is_plain(self, run: str) -> bool:
        return _PLAIN.fullmatch(run) is not None and not any(s in run for s in self.special)

    def pre_tokens(self, run: str) -> list[str]:
        """The run's pre-tokens, in lower case; a run of other letters, or with a special string, is one as a whole."""
        return _PARTS.findall(run.lower()) if self._is_plain(run) else [run]

    def of_run(self, run: str) -> bytes:
        """The ids of one run or pre-token; runs are not kept."""
        if self._is_plain(run):
            return b"".join(map(self._of_part, _PARTS.findall(run.lower())))
        return np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str) -> list[bytes]:
        """The ids of each run of the whole text, in order."""
        runs = runs_of(text)
        known = self.runs
        found = list(map(known.get, runs))
        if None in found:
            if len(known) > KEPT:
                known.clear()
                self.parts.clear()
            for k, value in enumerate(found):
                if value is None:
                    run = runs[k]
                    value = known.get(run)
                    if value is None:
                        value = self.of_run(run)
                        if len(run) <= KEPT_LETTERS:
                            known[run] = value
                    found[k] = value
        return found

    def count(self, text: str) -> int:
        """How many ids the whole text has."""
        return sum(map(len, self.of_text(text))) // 4


_LOADED: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """The worker's one ``Pieces`` for a vocabulary file, kept from task to task."""
    key = str(Path(path))
    if key not in _LOADED:
        _LOADED[key] = Pieces(key)
    return _LOADED[key]
