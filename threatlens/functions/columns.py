"""Column expressions for cleaning the security sources.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push no Python into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.schemas import SEVERITY_WORD_SCORES

# A readable time: a calendar date yyyy-MM-dd, optionally followed by a space or T and
# HH:mm:ss with an optional fraction and an optional trailing Z.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_from_text(ts: Column | str) -> Column:
    """Year of a time text, or null when the text is not a readable time.

    The date part must be a real calendar date (no February 30th); the text is
    taken as written, in UTC, so no zone shifts the year.
    """
    c = _col(ts)
    date = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(c.rlike(TIME_TEXT_PATTERN), F.year(date)).cast("int")


def severity_score(word: Column | str, scores: Mapping[str, float] = SEVERITY_WORD_SCORES) -> Column:
    """Score a severity word by exact text (Low 1 .. Critical 4); other text is null."""
    c = _col(word)
    expr = None
    for name, value in scores.items():
        expr = F.when(c == name, F.lit(float(value))) if expr is None else expr.when(c == name, F.lit(float(value)))
    return expr.cast("double")


def seeded_hash_fraction(salt: str, seed: int, key: Column | str) -> Column:
    """A uniform value in [0, 1) from the md5 of ``'<salt>:<seed>:<key>'``.

    Its first eight hex digits, read as an unsigned integer and divided by 2^32.
    It depends only on the key, so a sample or split defined by it is the same
    under any partitioning or row order. A null key gives null.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def seeded_order_key(salt: str, seed: int, key: Column | str) -> Column:
    """The lower-case md5 hex of ``'<salt>:<seed>:<key>'``, used as a random sort key."""
    return F.md5(F.concat(F.lit(f"{salt}:{seed}:"), _col(key).cast("string")))
