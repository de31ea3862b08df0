"""Test the toxicity model's exact nearest-neighbour search, held-out accuracy and edge cases. Insults are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_words,
)
from tests.support import values
from watchthrough.llm.block_max import BLOCK_SIZE, BlockMaxIndex
from watchthrough.llm.queries import read, toxicity_scores
from watchthrough.llm.toxicity import fit_toxicity, score_toxicity

INSULTS = ["grumbler", "snarkface", "wretch", "dolt"]


def text(rng: random.Random, n_insults: int = 0, n_words: int = 80) -> str:
    return " ".join(generate_words(rng, n_words) + rng.choices(INSULTS, k=n_insults))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, text(rng, 3 * (doc_id % 5 == 0))) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    duplicate_text = text(rng, 3) + " teapot"
    rows += [(doc_id, duplicate_text) for doc_id in range(400, 440)] + [
        (440, None),
        (441, ""),
        rows[0],
        (None, "wretch"),
    ]
    labels += [(doc_id, 1) for doc_id in range(400, 442)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, rows),
        create_df(spark, labels, doc_id="int64", toxic="int32"),
    )


def test_index_returns_exact_nearest_neighbours():
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 4, (1_000, 40)) * (rng.random((1_000, 40)) < 0.08) / 4
    index = BlockMaxIndex([(np.flatnonzero(row), row[row > 0]) for row in dense], 40)
    for query in dense[:150]:
        scores = dense @ query
        expected_ids = [
            i for i in np.argsort(-scores, kind="stable")[:10] if scores[i] > 0
        ]
        actual_ids, actual_scores = index.nearest(
            (np.flatnonzero(query), query[query > 0]), 10
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_index_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    index = BlockMaxIndex(
        [(np.array([0]), np.array([1.0 + i])) for i in range(100 * BLOCK_SIZE)], 1
    )
    scanned_blocks, score_fn = [], index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda query, blocks: scanned_blocks.extend(blocks) or score_fn(query, blocks),
    )
    index.nearest((np.array([0]), np.array([1.0])), 5)
    assert len(scanned_blocks) <= 4


def test_scores_full_text_of_unseen_documents_and_returns_evidence(spark, model):
    rng = random.Random(2)
    toxic = [
        text(rng, 3),
        text(rng) + ' "WRETCH!",Grumblers',
        text(rng, 2_000, 100_000),
    ]
    clean = [
        text(rng),
        text(rng) + " teapot teapot",
        text(rng, 0, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_by_id(
        score_toxicity(
            create_documents_df(spark, enumerate(toxic + clean)), model
        ).drop("text")
    )
    assert [scored[doc_id].predicted for doc_id in sorted(scored)] == [1] * len(
        toxic
    ) + [0] * len(clean)
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert set(scored[1].evidence_terms) == {"wretch", "wretc*", "grumb*"}
    assert all(doc_id % 5 == 0 for doc_id in scored[0].neighbour_ids)
    assert scored[0].similarities == sorted(scored[0].similarities, reverse=True)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark, model):
    docs = create_documents_df(spark, [(None, "dolt wretch"), (1, None), (1, None)])
    colliding_df = docs.withColumns(
        {"score": F.lit("old"), "predicted": F.lit(9), "toxic": F.lit(1)}
    )
    assert values(
        score_toxicity(colliding_df, model), "doc_id", "predicted", "toxic"
    ) == [(None, 1, 1), *[(1, 0, 1)] * 2]
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
    untrained_model = fit_toxicity(
        docs, create_df(spark, [], doc_id="int64", toxic="int32")
    )
    assert values(score_toxicity(docs, untrained_model), "score") == [0.0] * 3


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
    )
    toxic, predicted, score = np.array(
        [
            tuple(row)
            for row in scored_df.select("toxic", "predicted", "score").collect()
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.01
    assert np.mean((score - toxic) ** 2) < 0.2 * toxic.var()
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.015)
