"""Test common line removal against a pure-Python reference implementation."""

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    get_query_plan,
)
from tests.support import values
from watchthrough.llm.line_dedup import drop_common_lines
from watchthrough.session import scoped_settings


def reference_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add(doc_id)
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if not normalize(line) or len(docs_by_line[normalize(line)]) < min_documents
        ]
        results.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return sorted(results)


def test_matches_reference_on_edge_cases_long_documents_and_skewed_lines(spark, capsys):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Été\nété",
        " été\t",
        "éTé\r\nÉTÉ",
        "twice\ntwice\ntwice",
        "twice",
    ]
    texts += [
        f"own {i}\n\n Accept COOKIES\r\nrare {rng.randrange(1_500)}\n"
        for i in range(3_000)
    ]
    texts += [
        "\n".join(rng.choice(["accept cookies", f"line {i}"]) for i in range(40_000))
    ]
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = drop_common_lines(
            create_documents_df(spark, enumerate(texts)), min_documents=3
        )
        assert values(result_df.drop("text")) == reference_line_dedup(
            list(enumerate(texts)), 3
        )
    assert not re.search("Python|Arrow", get_query_plan(result_df, capsys))


def test_removes_lines_shared_by_at_least_ten_documents(spark):
    rows = [(doc_id, "ten\nnine" if doc_id else "ten") for doc_id in range(10)]
    assert (
        values(drop_common_lines(create_documents_df(spark, rows)), "kept_text")
        == [""] + ["nine"] * 9
    )


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "c\na"), (2, "a"), (None, "b\na")]
    extra_columns = {
        name: F.lit("mine") for name in ("version", "positions", "key", "n_lines")
    }
    result_df = drop_common_lines(
        create_documents_df(spark, rows).withColumns(extra_columns), min_documents=2
    )
    expected = [(None, "b", 2), (1, "b", 2), (1, "b", 2), (1, "c", 2), (2, "", 1)]
    assert values(result_df, "doc_id", "kept_text", "n_lines", "positions") == [
        (*row, "mine") for row in expected
    ]
    assert drop_common_lines(create_documents_df(spark, [])).isEmpty()
