"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    create_df,
    generate_words,
    tokenize_words,
)
from tests.support import values
from watchthrough.llm.linking import find_spanning_edges
from watchthrough.llm.minhash import (
    SignatureLayout,
    iter_shingle_sets,
    compute_signatures,
)
from watchthrough.llm.near_dedup import (
    hamming_join,
    drop_near_duplicates,
    group_near_duplicates,
)


def reference_shingles(text: str | None) -> set:
    words = tokenize_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        f"edit{rng.randrange(10**6)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_groups_match_brute_force_with_small_blocks(spark):
    rng = random.Random(1)
    original = generate_words(rng, 150)
    prefix = generate_words(rng, 60)
    long_doc = generate_words(rng, 30_000)
    chain = [generate_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    distinct_words = [f"w{i}" for i in range(104)]
    texts = (
        [original] * 5
        + [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(80)]
        + chain
    )
    texts += [prefix + generate_words(rng, rng.randint(2, 40)) for _ in range(40)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    # Sets of 100, 85 and 72 shingles: the first two are exactly at the threshold, the last two just below it.
    texts += [distinct_words, distinct_words[:89], distinct_words[:76]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c",
        "c b a",
        *map(" ".join, texts),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    shingles = {
        doc_id: reference_shingles(text) for doc_id, text in texts_by_id.items()
    }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 85 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    expected = sorted(
        (node, len(shingles[node]), root, node == root, 1)
        for node, root in reference_components(shingles, edges).items()
    )
    assert (
        values(
            group_near_duplicates(
                create_documents_df(spark, texts_by_id.items()),
                0.85,
                block_documents=12,
            )
        )
        == expected
    )


def test_hamming_join_finds_pairs_within_radius_regardless_of_mismatch_positions(spark):
    layout = SignatureLayout.for_threshold(0.85, 1e-5)
    rng = np.random.default_rng(2)
    rows = []
    for pair in range(2 * layout.chunks):
        first = rng.integers(0, 256, (layout.chunks, layout.width), np.uint8)
        second = first.copy()
        for chunk in range(layout.chunks):
            second[
                chunk,
                rng.choice(layout.width, 1 if chunk == pair else 2, replace=False),
            ] ^= 1
        rows += [(2 * pair, first.tobytes()), (2 * pair + 1, second.tobytes())]
    edges_df = hamming_join(
        create_df(spark, rows, doc_id="int64", signature="binary"), layout
    )
    assert values(edges_df) == [
        (2 * pair, 2 * pair + 1) for pair in range(layout.chunks)
    ]


def test_merging_overlapping_buckets_preserves_connected_components(spark):
    layout = SignatureLayout(chunks=3, width=4)
    rng = np.random.default_rng(3)
    signatures = rng.choice(
        np.array([0, 1, 127, 128, 255], np.uint8), (400, layout.slots)
    )
    close_pairs = np.argwhere(
        (signatures[:, None] != signatures).sum(axis=2) <= layout.radius
    )
    signatures_df = create_df(
        spark,
        enumerate(row.tobytes() for row in signatures),
        doc_id="int64",
        signature="binary",
    )
    expected = reference_components(range(400), close_pairs)
    assert 50 < len(set(expected.values())) < 300
    assert (
        reference_components(
            range(400), values(hamming_join(signatures_df, layout, block_documents=2))
        )
        == expected
    )


def test_signature_distances_are_binomially_distributed_and_within_radius():
    layout = SignatureLayout.for_threshold(0.8, 1e-5)
    texts = [
        " ".join(f"{pair}w{n}" for n in range(size))
        for pair in range(1_500)
        for size in (104, 84)
    ]
    signatures = np.array(
        [
            list(row)
            for row in compute_signatures(
                list(iter_shingle_sets(pa.array(texts), 5)), layout.slots
            )
        ]
    )
    distances = (signatures[0::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * layout.slots, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * layout.slots, rel=0.15)
    assert distances.max() <= layout.radius


def test_edge_count_is_linear_for_large_dense_group(spark):
    members_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS group", "200L AS blocks", "X'00' AS payload"
    )
    edges_df = find_spanning_edges(
        members_df,
        lambda payloads: lambda node, candidates: np.ones(len(candidates), bool),
    )
    assert 19_999 <= edges_df.count() < 3 * 20_000


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(3), 80))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, ""),
        (4, ""),
        (5, None),
        (None, text),
        (6, "x"),
        (6, "x"),
    ]
    docs = create_documents_df(spark, rows).select(
        *(F.lit(name).alias(name) for name in ("kept", "group", "row")), "*"
    )
    expected = [(None, text), (1, text), (3, ""), (4, ""), (5, None), (6, "x")]
    assert values(drop_near_duplicates(docs)) == [
        ("kept", "group", "row", *row) for row in expected
    ]
