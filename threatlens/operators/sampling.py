"""Repeatable sampling and splitting.

Every draw is a pure function of a row key: the md5 of a salt, the seed and the
key. A row is therefore in or out of a sample no matter how the data is
partitioned, ordered or re-read after an executor loss, and two draws with
different salts are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.functions.columns import seeded_hash_fraction, seeded_order_key


def sample_fraction(
    df: DataFrame, fraction: float | None = 0.25, seed: int = 42, key: str = "Event_ID", salt: str = "fraction"
) -> DataFrame:
    """Bernoulli sample: keep rows whose seeded key hash falls below ``fraction``.

    Rows without a key are never kept; rows repeated in the input are kept or
    dropped together. ``fraction=None`` switches sampling off. This is a plain
    filter, so it adds no shuffle and runs inside the scan's code-generated stage.
    """
    if fraction is None:
        return df
    return df.where(seeded_hash_fraction(salt, seed, key) < F.lit(float(fraction)))


def _tie_breakers(df: DataFrame, key: str) -> list[str]:
    """Remaining orderable columns, so rows sharing a key still sort the same way every time."""
    from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

    unorderable = (ArrayType, MapType, StructType, VariantType)
    return [f.name for f in df.schema.fields if f.name != key and not isinstance(f.dataType, unorderable)]


def sample_exact(
    df: DataFrame, n: int | None = 6000, seed: int = 42, key: str = "session_id", salt: str = "exact"
) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement: the ``n`` smallest seeded key hashes.

    Ties on the hash go to the smaller key, and rows repeating a key are ordered by their other
    columns, so the draw is the same on every run; rows without a key come first. Rows are counted
    once, by the first four digits of their hash. A filter keeps all groups before the one that the
    n-th row is in, so only that group, one row in 65,536, is ordered, whatever ``n`` is. ``n=None``
    switches the draw off.
    """
    if n is None:
        return df
    hashed = df.withColumn("_draw_order", F.coalesce(seeded_order_key(salt, seed, key), F.lit("")))
    prefix = F.substring("_draw_order", 1, 4)
    groups = sorted(tuple(r) for r in hashed.groupBy(prefix.alias("prefix")).count().collect())
    left = int(n)
    for cut, rows in groups:
        if rows >= left:
            break
        left -= rows
    else:
        return df
    last = hashed.where(prefix == cut).orderBy("_draw_order", key, *_tie_breakers(df, key)).limit(left)
    drawn = last if cut == groups[0][0] else hashed.where(prefix < cut).unionByName(last)
    return drawn.drop("_draw_order")


def split_label(
    df: DataFrame, train: float = 0.8, seed: int = 42, key: str = "session_id", salt: str = "split", column: str = "split"
) -> DataFrame:
    """Add ``column`` = 'train' for rows whose seeded key hash is below ``train``, else 'test'."""
    frac = seeded_hash_fraction(salt, seed, key)
    return df.withColumn(column, F.when(frac < F.lit(float(train)), F.lit("train")).otherwise(F.lit("test")))


def fold_index(seed: int = 42, key: str = "session_id", folds: int = 3, salt: str = "fold"):
    """A fold number 0..folds-1 from the seeded key hash, for cross-validation."""
    return F.floor(seeded_hash_fraction(salt, seed, key) * F.lit(folds)).cast("int")
