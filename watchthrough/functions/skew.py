"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 4_096
ROWS_PER_SALT = 1_000
MAX_SALTS = 65_536
MAX_BROADCAST_ROWS = 500_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    size: str | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per ``key``, salting hot keys to spread them across tasks.

    Rows of the ``MAX_HOT_KEYS`` most frequent keys are salted by a hash of ``salt_by``, and the lookup rows
    are replicated for each salt. No other key can hold more than ``1 / MAX_HOT_KEYS`` of the rows. Only a
    hash and a salt count per hot key are broadcast. ``key`` must have the same type on both sides.

    ``size`` names a ``lookup`` column with precomputed row counts per key, which saves a pass over ``df``.
    ``hint`` sets the join strategy, which Spark chooses by default.
    """
    key_counts = (
        lookup.select(key, F.col(size).alias("count"))
        if size
        else df.groupBy(key).count()
    )
    top_keys = (
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    salts_per_key = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        top_keys.select(F.xxhash64(key).alias("_hot"), salts_per_key.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    left, right = (
        side.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left")
        for side in (df, lookup)
    )
    left = left.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts)).drop(
        "_hot", "_salts"
    )
    right = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_hot", "_salts")
    return left.join(right.hint(hint) if hint else right, [key, "_salt"], how).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small. Assumes a few fixed-width columns.

    Broadcasting avoids shuffling the wide side of the join. Larger DataFrames fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
