"""Test fingerprint similarity estimates against the exact generalised Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_words,
)
from tests.support import values
from watchthrough.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    fingerprint_similarity,
)


def test_sample_collision_rate_approximates_weighted_jaccard(spark):
    rng = random.Random(1)
    doc = generate_words(rng, 300)
    long_doc = generate_words(rng, 200_000)
    pairs = [
        (["a"] * 10, ["a"] * 3),
        (["a"] * 9 + ["b"], ["a"] + ["b"] * 9),
        (["a"], ["b"]),
        (doc, doc[::-1]),
        (doc, doc[:200] + generate_words(rng, 100)),
        (doc, generate_words(rng, 300)),
        (long_doc, long_doc[:120_000]),
    ]
    rows = [
        (i, " ".join(left), " ".join(right)) for i, (left, right) in enumerate(pairs)
    ]
    estimate = fingerprint_similarity(
        fingerprint("one", 4_096), fingerprint("other", 4_096)
    )
    actual = sorted(
        create_df(spark, rows, pair="int64", one="string", other="string")
        .select("pair", estimate)
        .collect()
    )
    expected = [
        (Counter(left) & Counter(right)).total()
        / (Counter(left) | Counter(right)).total()
        for left, right in pairs
    ]
    assert [row[1] for row in actual] == pytest.approx(expected, abs=0.025)


def test_fingerprint_depends_only_on_text(spark):
    docs = create_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]]
    ).withColumn("fingerprint", F.lit(1))
    distinct_pairs = set(values(add_fingerprints(docs), "text", "fingerprint"))
    fingerprints = dict(distinct_pairs)
    assert len(distinct_pairs) == len(EDGE_CASE_TEXTS)
    assert fingerprints[None] == fingerprints[""] == fingerprints["\n"] == "0" * 512
    assert fingerprints["one"] == fingerprints["ONE"] != fingerprints[""]
    assert add_fingerprints(create_documents_df(spark, [])).isEmpty()


def test_similarity_is_null_when_either_fingerprint_is_null(spark):
    rows = [("00" * 8, "00" * 7 + "01"), (None, "00" * 8), ("00" * 8, None)]
    assert values(
        create_df(spark, rows, one="string", other="string").select(
            fingerprint_similarity("one", "other").alias("near")
        )
    ) == [
        (None,),
        (None,),
        (0.5,),
    ]
