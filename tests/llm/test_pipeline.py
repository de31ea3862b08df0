"""Test the corpus pipeline on synthetic documents with known defects. The insults are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import create_documents_df, create_df, generate_words
from watchthrough.llm.queries import BYTE_BPE_FILE, read, get_tokenizer_path
from watchthrough.sources.workspace import materialize

FOOTER = "\nSubscribe to the newsletter"
EXTRA_COLUMNS = ("kept", "score", "row", "n_words", "kept_text", "length")


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    extra_columns = {"n_chars": F.length("text").cast("long")} | {
        name: F.lit(None).cast("string") for name in EXTRA_COLUMNS
    }
    create_documents_df(spark, rows).withColumns(extra_columns).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, labels, doc_id="int64", toxic="int32").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: " ".join(generate_words(rng, 150 if doc_id else 20_000))
        for doc_id in range(150)
    }
    toxic = {
        doc_id: " ".join(generate_words(rng, 100) + ["grumbler", "wretch"])
        for doc_id in range(200, 240)
    }
    low_quality = {300: None, 301: "", 302: "buy now " * 100}
    duplicates = {400: clean[20], 401: clean[21].upper(), 402: clean[22] + " one more"}
    rows = [(doc_id, text + FOOTER * (doc_id < 15)) for doc_id, text in clean.items()]
    rows += [*toxic.items(), *low_quality.items(), *duplicates.items(), rows[30]]
    data_dir = write_corpus(
        spark, tmp_path, rows, [(doc_id, int(doc_id in toxic)) for doc_id in range(230)]
    )

    docs, removed_ids = read(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert removed_ids == [set(toxic), set(low_quality), set(), set(duplicates)]
    assert sorted((row.doc_id, row.n_chars) for row in docs.collect()) == [
        (n, len(text)) for n, text in clean.items()
    ]

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    for piece in sorted(
        corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    ):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == clean


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_or_null_corpus_produces_no_sequences(spark, tmp_path, rows):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, rows, rows)
    ).isEmpty()
