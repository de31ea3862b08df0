"""Test cross-entropy difference against two leave-one-out reference bigram models, rebuilt for each document."""

import random
from collections import Counter
from math import log2

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    generate_words,
    tokenize_words,
)
from watchthrough.llm.lm_scoring import cross_entropy_difference
from watchthrough.llm.queries import is_held_out, read


def reference_entropies(
    texts: list, in_target: list[bool], min_count: float, smoothing: float
) -> list[tuple]:
    doc_words = [tokenize_words(ascii_lower(text or "")) for text in texts]
    word_counts = Counter(
        word
        for words, is_target in zip(doc_words, in_target)
        if is_target
        for word in words
    )
    vocab = {word for word, count in word_counts.items() if count >= min_count}
    doc_tokens = [
        [word if word in vocab else "<unknown word>" for word in words] + ["<the end>"]
        for words in doc_words
    ]
    bigrams = [list(zip(["<the end>", *tokens], tokens)) for tokens in doc_tokens]

    def cross_entropy(doc_index: int, train_mask: list[bool]) -> float:
        train_bigrams = [
            pair
            for i, pairs in enumerate(bigrams)
            if train_mask[i] and i != doc_index
            for pair in pairs
        ]
        target_size = sum(
            len(pairs)
            for i, pairs in enumerate(bigrams)
            if in_target[i] and i != doc_index
        )
        scale = target_size / len(train_bigrams)
        bigram_counts = Counter(train_bigrams)
        w1_counts = Counter(pair[0] for pair in train_bigrams)
        w2_counts = Counter(pair[1] for pair in train_bigrams)
        probabilities = (
            (
                scale * bigram_counts[w1, w2]
                + smoothing
                * (scale * w2_counts[w2] + 1)
                / (target_size + len(vocab) + 2)
            )
            / (scale * w1_counts[w1] + smoothing)
            for w1, w2 in bigrams[doc_index]
        )
        return -sum(map(log2, probabilities)) / len(bigrams[doc_index])

    in_corpus = [True] * len(texts)
    return [
        (i, len(tokens), cross_entropy(i, in_target), cross_entropy(i, in_corpus))
        for i, tokens in enumerate(doc_tokens)
    ]


def test_sharded_scores_match_reference_models(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in [*range(0, 200, 7), 5_000]),
        "the of",
        "the of",
    ]
    in_target = [doc_id % 3 == 0 for doc_id in range(len(texts))]
    n_target_tokens = sum(len(tokenize_words(text)) + 1 for text in texts[::3])
    docs = create_documents_df(spark, enumerate(texts)).withColumns(
        {"in_target": F.lit("mine"), "score": F.lit(1)}
    )
    scored_df = cross_entropy_difference(
        docs, F.col("doc_id") % 3 == 0, 2.5 / n_target_tokens, 5.0, shard_tokens=300
    )
    actual = np.array(sorted(scored_df.drop("in_target").collect()))
    np.testing.assert_allclose(
        actual[:, :4], reference_entropies(texts, in_target, 2.5, 5.0), rtol=1e-9
    )
    np.testing.assert_allclose(actual[:, 4], actual[:, 2] - actual[:, 3])


def test_handles_duplicates_null_ids_empty_target_and_empty_input(spark):
    docs = create_documents_df(spark, [(None, "a"), (1, "a b"), (1, "a b"), (2, None)])
    scored_df = cross_entropy_difference(docs, F.lit(None).cast("boolean"))
    assert Counter(
        map(tuple, scored_df.select("doc_id", "n_tokens", "score").collect())
    ) == {
        (None, 2, 0.0): 1,
        (1, 3, 0.0): 2,
        (2, 1, 0.0): 1,
    }
    assert cross_entropy_difference(
        create_documents_df(spark, []), F.lit(True)
    ).isEmpty()


def test_held_out_low_quality_documents_have_higher_cross_entropy_difference(
    spark, sample_dir
):
    labelled_df = read(spark, sample_dir, "documents").join(
        read(spark, sample_dir, "labels"), "doc_id", "left"
    )
    scored_df = cross_entropy_difference(
        labelled_df, (F.col("quality") == 1) & ~is_held_out()
    )
    held_out_df = scored_df.filter(is_held_out()).join(
        read(spark, sample_dir, "labels"), "doc_id"
    )
    quality, score = np.array(held_out_df.select("quality", "score").collect()).T
    assert (score[quality == 0, None] > score[quality == 1]).mean() > 0.8
