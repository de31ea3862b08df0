"""Exact top-k search by dot product over sparse, non-negative vectors."""

from collections.abc import Sequence

import numpy as np

from watchthrough.llm.batches import sizes_to_offsets, offsets_to_segment_ids

BLOCK_SIZE = 64
# Round scores so that tie-breaking does not depend on the order in which blocks are scanned.
_DIGITS = 12

# A sparse vector as (term ids, weights).
Vector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of vectors and stores each block's maximum weight.

    The dot product of the query weights and those maxima is an upper bound on every score in a block. Blocks
    are scanned in descending order of upper bound, and those that cannot reach the k-th best score are pruned.
    """

    def __init__(self, vectors: Sequence[Vector], n_terms: int):
        self._blocks = len(vectors) // BLOCK_SIZE + 1
        vector_ids = offsets_to_segment_ids(
            sizes_to_offsets([len(terms) for terms, _ in vectors])
        )
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        term_block_ids = terms * self._blocks + vector_ids // BLOCK_SIZE
        order = np.argsort(term_block_ids, kind="stable")
        self._places = vector_ids[order] % BLOCK_SIZE
        self._weights = weights[order]
        self._starts = sizes_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._blocks)
        )
        self._maxima = np.zeros((n_terms, self._blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def nearest(self, query: Vector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indexes and scores of the top ``k`` vectors with a positive score. Ties go to the lower index."""
        terms, weights = query
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            scores = self._scores(query, blocks)
            hits = np.flatnonzero(
                scores >= top_scores[-1] if len(top_ids) == k else scores
            )
            top_ids = np.append(
                top_ids, blocks[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
            )
            top_scores = np.append(top_scores, scores[hits])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10**-_DIGITS >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _scores(self, query: Vector, blocks: np.ndarray) -> np.ndarray:
        """Score the vectors in ``blocks`` against the query, returning a flat array in block order."""
        terms, weights = query
        term_block_ids = (terms[:, None] * self._blocks + blocks).reshape(-1)
        offsets = sizes_to_offsets(
            self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        )
        segment_ids = offsets_to_segment_ids(offsets)
        postings = (self._starts[term_block_ids] - offsets[:-1])[
            segment_ids
        ] + np.arange(len(segment_ids))
        term_idx, block_idx = np.divmod(segment_ids, len(blocks))
        products = weights[term_idx] * self._weights[postings]
        return np.bincount(
            block_idx * BLOCK_SIZE + self._places[postings], products
        ).round(_DIGITS)
