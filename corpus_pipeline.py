"""Preprocess raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER TARGET``. The data directory contains ``documents.parquet``
and ``labels.parquet``, and ``TOKENIZER_DIR`` points to the directory containing the tokenizer file.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchthrough.llm.line_dedup import drop_common_lines
from watchthrough.llm.near_dedup import drop_near_duplicates
from watchthrough.llm.packing import tokenize_and_split, pack_pieces
from watchthrough.llm.quality import apply_quality_rules
from watchthrough.llm.queries import (
    BYTE_BPE_FILE,
    read,
    get_tokenizer_path,
    toxicity_model,
)
from watchthrough.llm.toxicity import score_toxicity
from watchthrough.session import build_session
from watchthrough.sources.workspace import materialize, working_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in ``sf_dir``. Null and empty texts are kept."""
    model = toxicity_model(spark, sf_dir)
    return _apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule. Null and empty texts are dropped as too short."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df).filter("kept")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in 10+ documents and recompute ``n_chars``. All rows are kept; null text becomes empty."""
    cleaned_df = _apply_preserving_columns(
        docs, lambda df: drop_common_lines(df).withColumn("text", F.col("kept_text"))
    )
    return (
        cleaned_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at similarity >= 0.8, keeping one row with the smallest ID per group. All blank texts are kept."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack pieces, with their ``ids``, into 2,048-token sequences. Empty text yields one EOS token."""
    pieces_df = pack_pieces(tokenize_and_split(docs, get_tokenizer_path(BYTE_BPE_FILE)))
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared storage, so losing an executor does not recompute earlier stages.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily aliasing all columns except ``doc_id`` and ``text`` to avoid overwrites."""
    aliases = [
        name if name in ("doc_id", "text") else f"given_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("target", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with working_space(spark):
        run_pipeline(spark, args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
