"""Shingling, 8-bit MinHash signatures, and task-local Hamming and Jaccard comparisons."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from watchthrough.llm.batches import (
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_words,
)
from watchthrough.llm.linking import LinkPredicate

MAX_CHUNK_SLOTS = 6
_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of a signature with ``chunks * width`` one-byte slots. Hamming distance counts the differing slots.

    If two signatures differed in two or more slots of every chunk, their distance would exceed ``radius``.
    Every pair within the radius therefore has a chunk that differs in at most one slot.
    """

    chunks: int
    width: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "SignatureLayout":
        """Return the shortest layout whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        # Allow about 1.25 expected mismatches per chunk. Wider chunks give fewer false positive candidates.
        width = max(2, min(MAX_CHUNK_SLOTS, int(1.25 / max(1 - threshold, 0.01))))
        layouts = (cls(n_chunks, width) for n_chunks in count(1))
        return next(
            layout for layout in layouts if layout.miss_rate(threshold) <= miss_rate
        )

    @property
    def slots(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures outside the radius."""
        p_mismatch = (1 - similarity) * 255 / 256
        distances = range(self.radius + 1, self.slots + 1)
        return sum(
            comb(self.slots, n) * p_mismatch**n * (1 - p_mismatch) ** (self.slots - n)
            for n in distances
        )

    def within_radius(self, signatures: Sequence[bytes]) -> LinkPredicate:
        slots = np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, self.slots)
        radius = self.radius
        return (
            lambda index, candidates: (slots[candidates] != slots[index]).sum(
                axis=1, dtype=np.uint16
            )
            <= radius
        )


def iter_shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's distinct word shingles as sorted 64-bit hashes. Short texts give one shingle, empty texts none."""
    words = split_words(texts)
    hashes = words.hashes()[words.codes]
    multipliers = mix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
    shingle_hashes = np.zeros_like(hashes)
    for offset, multiplier in enumerate(multipliers[: len(hashes)]):
        shingle_hashes[: len(hashes) - offset] += hashes[offset:] * multiplier
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= shingle_words:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]
        else:
            yield (hashes[start:end] * multipliers[: end - start]).cumsum()[-1:]


def compute_signatures(shingle_sets: Sequence[np.ndarray], n_slots: int) -> list[bytes]:
    """Compute each set's MinHash signature. A slot holds a one-byte hash of the minimum under its permutation."""
    multipliers = (
        mix64(np.arange(1, n_slots + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
    )
    min_hashes = np.full(
        (len(shingle_sets), n_slots), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = (shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32).astype(
                np.uint32
            )
            np.minimum(row, (multipliers * batch).min(axis=1), out=row)
    return [
        row.tobytes() for row in mix64(min_hashes.astype(np.uint64)).astype(np.uint8)
    ]


def jaccard_at_least(
    packed_sets: Sequence[bytes], numerator: int, denominator: int
) -> LinkPredicate:
    """Build an exact predicate for Jaccard similarity >= numerator / denominator, using bitsets of shared shingles."""
    sizes = np.array([len(packed) // 8 for packed in packed_sets])
    _, codes, counts = np.unique(
        np.frombuffer(b"".join(packed_sets), np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    columns = sizes_to_offsets(counts > 1)
    is_shared = counts[codes] > 1
    rows = offsets_to_segment_ids(sizes_to_offsets(sizes))[is_shared]
    positions = columns[codes[is_shared]]
    bitsets = np.zeros((len(sizes), columns[-1] // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        rows * bitsets.shape[1] + positions // 64,
        np.uint64(1) << (positions % 64).astype(np.uint64),
    )

    def meets_threshold(index: int, candidates: np.ndarray) -> np.ndarray:
        intersection_sizes = np.bitwise_count(bitsets[candidates] & bitsets[index]).sum(
            axis=1, dtype=np.int64
        )
        return denominator * intersection_sizes >= numerator * (
            sizes[candidates] + sizes[index] - intersection_sizes
        )

    return meets_threshold
