"""Predefined corpus queries. Each takes a directory containing the input tables as ``<name>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchthrough.functions.skew import broadcast_if_small
from watchthrough.llm.line_dedup import drop_common_lines
from watchthrough.llm.lm_scoring import cross_entropy_difference
from watchthrough.llm.near_dedup import group_near_duplicates
from watchthrough.llm.packing import tokenize_and_split, pack_pieces
from watchthrough.llm.quality import BASE_RULES, apply_quality_rules
from watchthrough.llm.sentence_pieces import encode_pieces
from watchthrough.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from watchthrough.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    label_by_quality,
)
from watchthrough.sources.tables import Tables

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full Parquet table from ``data_dir``."""
    return spark.read.parquet(Tables(spark, data_dir).path(table_name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {filename}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, filename)


def is_held_out() -> Column:
    """Return a predicate matching the third of ``doc_id`` values whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the held-out set."""
    return fit_toxicity(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").filter(~is_held_out()),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its host's share of good-quality pages."""
    pages = read(spark, data_dir, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"),
        label_by_quality(pages),
        URL_RULES,
        spread_by="page_id",
    )
    return verdicts.drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a shingle similarity of 0.85 and flag the one to keep in each group."""
    return group_near_duplicates(
        read(spark, data_dir, "documents"), threshold=0.85
    ).drop("n_rows")


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using those labelled high quality as the target corpus."""
    target = (
        read(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", F.lit(True).alias("is_good"))
    )
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    flagged = documents.join(broadcast_if_small(target.distinct()), "doc_id", "left")
    return cross_entropy_difference(flagged, F.col("is_good"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_split(
        read(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir),
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(read(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *counts,
        base_failed,
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check that its token ids decode to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    encoded = encode_pieces(read(spark, data_dir, "documents"), model_path, verify=True)
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with its evidence terms and nearest labelled example."""
    scored = score_toxicity(
        read(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.array_join("evidence_terms", " ").alias("evidence"),
        F.get("neighbour_ids", 0).alias("nearest_example"),
        F.get("similarities", 0).alias("similarity"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents and return per-document line counts and a hash of the kept text."""
    cleaned = drop_common_lines(read(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
