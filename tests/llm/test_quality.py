"""Test quality rules against pure-Python reference counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_query_plan,
    generate_words,
    tokenize_words,
)
from tests.support import values
from watchthrough.llm.quality import (
    COUNT_COLUMNS,
    STOP_WORDS,
    QualityRule,
    apply_quality_rules,
)
from watchthrough.llm.text import WORD_PATTERN


def reference_counts(text: str | None) -> tuple:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols, n_stop_words = len(re.findall("[#*$%&|<>]", text or "")), sum(
        word.lower() in STOP_WORDS for word in words
    )
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_stop_words,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "é", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\n \n \nx\nx\r",
        " ".join(generate_words(rng, 150_000)),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [" ".join(["w"] * size) for size in (7, 8, 9, 10, 11)]
    result_df = apply_quality_rules(create_documents_df(spark, enumerate(texts)))
    assert values(result_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_flags_violations_and_accepts_boundary_values(spark):
    clean_words = generate_words(random.Random(2), 100)
    distinct_words = [f"word{i}" for i in range(96)]
    cases = [
        (" ".join(clean_words), []),
        (" ".join(clean_words[:50]), []),
        (" ".join(clean_words[:49]), ["too_short"]),
        (None, ["too_short"]),
        (" ".join(["the"] * 50 + distinct_words[:50]), []),
        (" ".join(["the"] * 51 + distinct_words[:50]), ["repeated_phrases"]),
        (" ".join(clean_words) + "#" * 10, []),
        (" ".join(clean_words) + "#" * 11, ["symbols"]),
        (" ".join(clean_words) + "x" * 600, ["word_length"]),
        (" ".join(distinct_words), ["stop_words"]),
        ("\n".join(f"the {word}" for word in distinct_words), ["short_lines"]),
        (" ".join(clean_words) + "\nread more" * 5, ["repeated_lines"]),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert values(result_df, "doc_id", "failed_rules", "kept") == [
        (n, failures, not failures) for n, (_, failures) in enumerate(cases)
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = create_documents_df(spark, [(None, "a b"), (1, "a"), (1, "a")])
    colliding_df = docs.withColumns(
        {"n_words": F.lit("old"), "kept": F.lit(7), "words": F.lit("mine")}
    )
    result_df = apply_quality_rules(
        colliding_df, [QualityRule("pairs_only", "n_words", low=2, high=2)]
    )
    expected = [(None, 2, True, "mine"), (1, 1, False, "mine"), (1, 1, False, "mine")]
    assert values(result_df, "doc_id", "n_words", "kept", "words") == expected
    assert values(apply_quality_rules(docs, []), "kept") == [True] * 3
    assert apply_quality_rules(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="must use counts"):
        QualityRule("misspelt", "n_wrods")


def test_filter_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(
    spark, small_dir, capsys
):
    plan = get_query_plan(
        apply_quality_rules(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        ).filter("kept"),
        capsys,
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
