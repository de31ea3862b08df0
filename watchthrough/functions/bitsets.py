"""Bitsets of episode numbers, stored as 64-bit words.

Collecting a set per viewer makes Spark sort all viewing rows, and a distinct count shuffles each row
twice. Bitwise OR is a fixed-width aggregate that combines a viewer's rows, including duplicates,
before the shuffle. Word ``w`` covers the 64 numbers starting at ``64 * w``, so any episode number can
be represented, and most seasons need a single word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.relational import aggregate_by


def episode_word_index() -> Column:
    """Return the index of the word that contains the row's ``episode``."""
    return F.expr("shiftright(episode, 6)")


def episode_bit_mask() -> Column:
    """Return the bit mask for the row's ``episode`` within its word."""
    return F.expr("shiftleft(1L, int(episode & 63))")


def build_episode_bitsets(
    df: DataFrame, keys: Sequence[str], **subsets: Column
) -> DataFrame:
    """Aggregate non-null ``episode`` numbers into a ``bits`` bitset per ``keys`` and ``word``.

    Each named condition in ``subsets`` adds a bitset column built from the matching rows.
    """
    mask = episode_bit_mask()
    return aggregate_by(
        df.filter("episode IS NOT NULL").withColumn("word", episode_word_index()),
        [*keys, "word"],
        F.bit_or(mask).alias("bits"),
        *(
            F.bit_or(F.when(condition, mask).otherwise(0)).alias(name)
            for name, condition in subsets.items()
        ),
    )


def has_episode(bits_col: str) -> Column:
    """Check whether the row's ``episode`` is set in ``bits_col``. The episode must belong to the row's word."""
    return F.expr(f"bit_get({bits_col}, int(episode & 63)) = 1")


def decode_bitset_word() -> Column:
    """Decode the row's ``word`` and ``bits`` into an ascending array of episode numbers."""
    return F.expr(_decode_word_sql("word", "bits"))


def union_cardinality(words: str) -> Column:
    """Count the distinct numbers across ``words``, an array of (``word``, ``bits``) structs."""
    return F.expr(
        f"size(array_distinct(flatten(transform({words}, item -> {_decode_word_sql('item.word', 'item.bits')}))))"
    )


def count_distinct_episodes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct ``episode`` numbers per ``keys`` as ``depth``."""
    return aggregate_by(
        build_episode_bitsets(df, keys), keys, F.sum(F.bit_count("bits")).alias("depth")
    )


def count_viewers_by_episode_set(bitsets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``viewers`` per ``keys`` and sorted set of ``episodes``, given per-user bitsets."""
    nonzero_word = F.when(F.col("bits") != 0, F.struct("word", "bits"))
    users = bitsets.groupBy("user_id", *keys).agg(
        F.sort_array(F.collect_list(nonzero_word)).alias("words")
    )
    episodes = F.expr(
        f"flatten(transform(words, item -> {_decode_word_sql('item.word', 'item.bits')}))"
    )
    viewer_counts = users.groupBy(*keys, "words").agg(F.count("*").alias("viewers"))
    return viewer_counts.select(*keys, episodes.alias("episodes"), "viewers")


def _decode_word_sql(word_col: str, bits_col: str) -> str:
    candidates_sql = (
        f"sequence({word_col} * 64, {word_col} * 64 + (length(bin({bits_col})) - 1))"
    )
    return (
        f"filter({candidates_sql}, number -> bit_get({bits_col}, int(number & 63)) = 1)"
    )
