"""A k-nearest-neighbour classifier over TF-IDF vectors, with probability calibration.

Over the full vocabulary, cosine similarity is dominated by language and topic, and a few insults
barely affect it. Vectors therefore have one dimension per term significantly associated with the label,
plus an ``ANY_WORD`` dimension that counts all words. The latter gives an isolated term in a long text
less weight than several in a short one.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from watchthrough.llm.block_max import BlockMaxIndex, Vector

ANY_WORD = 0
FOLDS = 5
# Minimum log-likelihood ratio for a term to count as associated with the label (a p-value of about 1e-4).
MIN_EVIDENCE = 9.0
# Keeps the weight of a neighbour at distance 0 finite.
_DISTANCE_FLOOR = 0.05


class Example(NamedTuple):
    """A labelled document, represented by ascending term ids (``terms``) and their ``counts``."""

    doc_id: int
    label: bool
    terms: np.ndarray
    counts: np.ndarray


class Vote(NamedTuple):
    """The weighted ``share`` of positive neighbours, and the ids and similarities of the nearest neighbours."""

    share: float
    doc_ids: np.ndarray
    similarities: np.ndarray


class KnnClassifier:
    """A k-NN classifier backed by a block-max index. Identical vectors are deduplicated and stored with a count."""

    def __init__(self, examples: Sequence[Example], n_terms: int, n_neighbours: int):
        self.idf = _selective_idf(examples, n_terms)
        self._neighbours = n_neighbours
        examples_by_vector: dict[tuple, list[Example]] = {}
        for example in examples:
            terms, weights = self.vector(example.terms, example.counts)
            # Sorting by length and then by terms puts similar vectors into one block, which tightens its bounds.
            examples_by_vector.setdefault(
                (len(terms), terms.tobytes(), weights.round(12).tobytes()), []
            ).append(example)
        groups = [examples_by_vector[key] for key in sorted(examples_by_vector)]
        self._sizes = np.array([len(group) for group in groups], np.int64)
        self._shares = np.array(
            [sum(example.label for example in group) / len(group) for group in groups]
        )
        self._doc_ids = np.array(
            [min(example.doc_id for example in group) for group in groups], np.int64
        )
        self._index = BlockMaxIndex(
            [self.vector(group[0].terms, group[0].counts) for group in groups], n_terms
        )
        self._without_terms = self._search(
            self.vector(np.array([ANY_WORD]), np.array([1]))
        )

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> Vector:
        """Return the L2-normalized TF-IDF vector, using sublinear term frequency."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        is_selected = weights > 0
        return terms[is_selected].astype(np.int64), weights[is_selected] / np.sqrt(
            weights @ weights
        )

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> Vote:
        """Return the vote of the nearest neighbours, weighted by inverse cosine distance."""
        vector = self.vector(terms, counts)
        return self._without_terms if len(vector[0]) == 1 else self._search(vector)

    def _search(self, vector: Vector) -> Vote:
        indices, similarities = self._index.nearest(vector, self._neighbours)
        # Identical examples split the remaining votes evenly, so the result doesn't depend on an arbitrary subset.
        vote_counts = np.diff(
            np.minimum(np.cumsum(self._sizes[indices]), self._neighbours), prepend=0
        )
        weights = vote_counts / (1 - similarities + _DISTANCE_FLOOR)
        positive_share = (
            weights @ self._shares[indices] / weights.sum() if len(indices) else 0.0
        )
        return Vote(
            positive_share,
            self._doc_ids[indices[vote_counts > 0]],
            similarities[vote_counts > 0],
        )


def fit_calibration(
    examples: Sequence[Example], n_terms: int, n_neighbours: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the points of a non-decreasing calibration curve from vote share to positive-label probability.

    Each example is scored out of fold: its fold is excluded from both training and feature selection. The
    curve is the isotonic regression of the labels on those vote shares, using Platt's smoothed targets.
    """
    shares, labels = [], []
    for fold in range(FOLDS):
        classifier = KnnClassifier(
            [example for i, example in enumerate(examples) if i % FOLDS != fold],
            n_terms,
            n_neighbours,
        )
        for example in examples[fold::FOLDS]:
            shares.append(
                round(classifier.vote(example.terms, example.counts).share, 9)
            )
            labels.append(example.label)
    if not any(labels):
        return np.array([0.0]), np.array([0.0])
    targets = np.where(
        labels, 1 - 1 / (sum(labels) + 2), 1 / (len(labels) - sum(labels) + 2)
    )
    distinct_shares, inverse, sizes = np.unique(
        shares, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [distinct_shares * sizes, np.bincount(inverse, targets), sizes]
    ):
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2] + 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    share_sums, target_sums, sizes = np.transpose(pools)
    return share_sums / sizes, target_sums / sizes


def _selective_idf(examples: Sequence[Example], n_terms: int) -> np.ndarray:
    """Return the smoothed IDF for ``ANY_WORD`` and terms associated with the positive label, and 0 for all others."""
    doc_freq = np.zeros(n_terms)
    positive_doc_freq = np.zeros(n_terms)
    for example in examples:
        doc_freq[example.terms] += 1
        positive_doc_freq[example.terms] += example.label
    prior = (sum(example.label for example in examples) + 1) / (len(examples) + 2)
    precision = (positive_doc_freq / np.maximum(doc_freq, 1)).clip(1e-9, 1 - 1e-9)
    llr = doc_freq * (
        precision * np.log(precision / prior)
        + (1 - precision) * np.log((1 - precision) / (1 - prior))
    )
    is_selected = (precision >= (1 + prior) / 2) & (llr >= MIN_EVIDENCE)
    is_selected[ANY_WORD] = True
    return is_selected * (1 + np.log((1 + len(examples)) / (1 + doc_freq)))
