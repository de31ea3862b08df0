"""Document fingerprints by improved consistent weighted sampling (Ioffe, 2010).

A document is a bag of words weighted by term frequency. Each sample selects a word and a quantized level
up to its weight, so that two documents produce the same sample with probability equal to their generalised
Jaccard similarity: the sum of the per-word minimum counts divided by the sum of the maximum counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.llm.batches import (
    map_texts,
    mix64,
    offsets_to_segment_ids,
    split_words,
)
from watchthrough.llm.text import let

SAMPLES = 64
SAMPLE_BYTES = 4


def add_fingerprints(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``, and keep all other columns.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output.
    """
    return documents.withColumn("fingerprint", fingerprint("text", samples))


def fingerprint(text: Column | str, samples: int = SAMPLES) -> Column:
    """Return a hex-encoded fingerprint made of ``samples`` samples of the full text.

    Words are split on ASCII whitespace, with ASCII letters lowercased. The result is deterministic,
    so equal texts get equal fingerprints across runs. Null and blank texts get all zeros.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    return map_texts(text, partial(_compute_fingerprints, samples=samples), "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two equal-length fingerprints."""

    def compute_match_ratio(first: Column, second: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(first), F.lit(SAMPLE_BYTES))
        width = F.lit(SAMPLE_BYTES)
        matches = F.filter(
            starts,
            lambda start: first.substr(start, width) == second.substr(start, width),
        )
        return F.when(second.isNotNull(), F.size(matches) / F.size(starts))

    return let(
        F.array(F.unhex(left), F.unhex(right)),
        lambda pair: compute_match_ratio(pair[0], pair[1]),
    )


def _compute_fingerprints(texts: pa.StringArray, samples: int) -> pa.StringArray:
    words = split_words(texts)
    doc_word_keys, counts = np.unique(
        offsets_to_segment_ids(words.offsets) << 32 | words.codes, return_counts=True
    )
    non_empty_docs, doc_starts = np.unique(doc_word_keys >> 32, return_index=True)
    # Deduplicate (weight, word) pairs: a draw depends only on the pair, and most pairs recur across texts.
    pairs, pair_indices = np.unique(
        counts << 32 | doc_word_keys & 0xFFFFFFFF, return_inverse=True
    )
    seeds = words.hashes()[pairs & 0xFFFFFFFF]
    log_weights = np.log((pairs >> 32).astype(np.float32))

    signatures = np.zeros((len(texts), samples), ">u4")
    for sample, salt in enumerate(mix64(np.arange(1, samples + 1, dtype=np.uint64))):
        draws = np.empty(len(pairs), np.uint64)
        # This chunk size keeps the many intermediate arrays in the CPU cache.
        for start in range(0, len(pairs), 16_384):
            chunk = slice(start, start + 16_384)
            draws[chunk] = _draw_weighted_samples(
                seeds[chunk] ^ salt, log_weights[chunk]
            )
        signatures[non_empty_docs, sample] = np.minimum.reduceat(
            draws.take(pair_indices), doc_starts
        ).astype(np.uint32)
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())


def _draw_weighted_samples(seeds: np.ndarray, log_weights: np.ndarray) -> np.ndarray:
    """Draw one uint64 per weighted word: its rank in the high 32 bits, a hash of the word and level in the low 32."""
    first_hash = mix64(seeds)
    second_hash = mix64(first_hash)
    step = -np.log(_uniform(first_hash, 0) * _uniform(first_hash, 1))
    scale = -np.log(_uniform(second_hash, 0) * _uniform(second_hash, 1))
    shift = _uniform(first_hash, 2)
    level = np.floor(log_weights / step + shift)
    rank = scale * np.exp(step * (shift - level - 1))
    sample_hash = (second_hash >> 32).astype(np.uint32) + level.astype(np.int32).view(
        np.uint32
    )
    # Positive floats have the same sort order as their bit patterns.
    return rank.view(np.uint32).astype(np.uint64) << 32 | sample_hash


def _uniform(random_bits: np.ndarray, field_index: int) -> np.ndarray:
    """Convert one of three 21-bit fields to a uniform value in the open interval (0, 1).

    The negative log of the product of two such values follows a Gamma(2) distribution.
    """
    bits = (random_bits >> 21 * field_index).astype(np.int32) & 0x1FFFFF
    return (bits.astype(np.float32) + 0.5) * np.float32(2**-21)
