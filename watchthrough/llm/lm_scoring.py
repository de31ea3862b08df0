"""Cross-entropy difference (Moore and Lewis, 2010) between a target and a background bigram model.

Both models use the same vocabulary, order and smoothing, and the background counts are scaled to the
target size, so a difference in loss reflects the text rather than how the models were built.

Bigram counts grow with the corpus, so they are never collected on one node. Documents are stored in
chunks of token ids. Each chunk's bigram counts are pre-aggregated and hash-partitioned into shards, which
sum them and return the global totals to each chunk. A frequent bigram thus costs one entry per chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchthrough.llm.batches import (
    clean_text,
    sizes_to_offsets,
    offsets_to_segment_ids,
    share,
    slice_by_size,
    split_words,
)
from watchthrough.sources.workspace import materialize

MIN_WORD_SHARE = 1e-6
SMOOTHING = 200.0
SHARD_TOKENS = 1_500_000

BOUNDARY, UNKNOWN, _FIRST_WORD = range(3)

_CHUNKS_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "in_target": pa.list_(pa.bool_()),
        "tokens": pa.binary(),
    }
)
_SCORES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "in_target": pa.bool_(), "n_tokens": pa.int64()}
    | dict.fromkeys(("target_entropy", "background_entropy", "score"), pa.float64())
)


def cross_entropy_difference(
    documents: DataFrame,
    in_target: Column,
    min_word_share: float = MIN_WORD_SHARE,
    smoothing: float = SMOOTHING,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Score every ``text`` by how much more it resembles the target documents than the corpus as a whole.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus an end token), ``target_entropy`` and
    ``background_entropy`` in bits per token, and their difference as ``score`` (lower is closer to the
    target). The target model is trained on rows where ``in_target`` is true, the background model on all rows.
    Scoring is leave-one-out: a document's own counts are excluded, so target documents get no advantage.

    Text is split on ASCII whitespace and A-Z is lowercased. The vocabulary contains words that occur at
    least twice in the target with a relative frequency of at least ``min_word_share``, so it has at most
    ``1 / min_word_share`` words. All others map to one unknown token. Bigram estimates are smoothed towards
    the add-one unigram estimate with ``smoothing`` pseudo-counts. ``shard_tokens`` only affects task size.

    Null or blank text is scored as just the end token, and long text is not truncated. Each row is a separate
    document, even with a null or duplicate id, and empty input gives empty output. With no target rows, both
    models are uniform and every score is 0. Other columns are ignored.
    """
    if not 1e-8 <= min_word_share <= 1 or smoothing <= 0:
        raise ValueError(
            "min_word_share must be from 1e-8 to 1, and smoothing positive"
        )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        in_target.eqNullSafe(True).alias("in_target"),
        clean_text("text").alias("text"),
    )
    vocabulary = _build_vocabulary(texts, min_word_share)
    n_shards = max(
        ceil(vocabulary.counts[1].sum() / shard_tokens),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    vocabulary_bc = share(texts.sparkSession, vocabulary)
    chunks = materialize(
        _encode_chunks(texts, vocabulary_bc).withColumn(
            "chunk", F.monotonically_increasing_id()
        ),
        "chunks",
    )
    counts_by_shard = _count_bigrams(chunks, vocabulary.key_bits, n_shards).groupBy(
        "shard"
    )
    totals = counts_by_shard.applyInArrow(
        _sum_shard_counts,
        "chunk long, shard long, target array<long>, background array<long>",
    )

    def score_group(chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        sorted_totals = chunk_totals.sort_by("shard")
        counts = [
            pc.list_flatten(sorted_totals[name]).to_numpy()
            for name in ("target", "background")
        ]
        return _score_chunk(_Chunk.of(chunk, 0), counts, vocabulary_bc.value, smoothing)

    return (
        chunks.groupBy("chunk")
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(score_group, from_arrow_schema(_SCORES_SCHEMA))
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted word ``hashes``, their token ids (``numbers``), and target and background ``counts`` per token id."""

    hashes: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray

    @property
    def key_bits(self) -> int:
        return 2 * self.counts.shape[1].bit_length()

    def encode(self, texts: pa.StringArray) -> np.ndarray:
        """Return the concatenated token ids of all texts, with ``BOUNDARY`` after each text."""
        words = split_words(texts)
        hashes = words.hashes().view(np.int64)
        indices = np.searchsorted(self.hashes, hashes)
        is_known = np.searchsorted(self.hashes, hashes, side="right") > indices
        token_ids = np.full(len(hashes), UNKNOWN, np.uint32)
        token_ids[is_known] = self.numbers[indices[is_known]]
        return np.insert(token_ids[words.codes], words.offsets[1:], BOUNDARY)


@dataclass(frozen=True)
class _Chunk:
    """A batch of encoded documents. ``owners`` holds the document index of each entry in ``tokens``."""

    doc_ids: pa.Array
    in_target: np.ndarray
    tokens: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, chunks: pa.Table | pa.RecordBatch, row: int) -> "_Chunk":
        byte_planes = np.frombuffer(
            zstandard.decompress(chunks["tokens"][row].as_py()), np.uint8
        ).reshape(4, -1)
        tokens = byte_planes.T.copy().view(np.uint32).reshape(-1).astype(np.int64)
        doc_indices = offsets_to_segment_ids(
            np.append(0, np.flatnonzero(tokens == BOUNDARY) + 1)
        )
        return cls(
            chunks["doc_ids"][row].values,
            np.asarray(chunks["in_target"][row].values),
            tokens,
            doc_indices,
        )

    def bigrams(self, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct bigram keys and each token's index into them.

        Multiplying by an odd number distributes the keys evenly over their range without collisions.
        """
        pairs = (np.roll(self.tokens, 1) << key_bits // 2 | self.tokens).view(np.uint64)
        hashed_keys = (
            pairs * (0x9E3779B97F4A7C15 >> 64 - key_bits | 1) & (1 << key_bits) - 1
        )
        return np.unique(hashed_keys.view(np.int64), return_inverse=True)


def _build_vocabulary(texts: DataFrame, min_word_share: float) -> _Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"]), 16 << 20):
                words, in_target = split_words(batch["text"][rows]), np.asarray(
                    batch["in_target"][rows]
                )
                target_codes = words.codes[np.repeat(in_target, np.diff(words.offsets))]
                counts = [
                    np.bincount(codes, minlength=len(words.distinct))
                    for codes in (target_codes, words.codes)
                ]
                yield pa.record_batch(
                    [words.hashes().view(np.int64), *counts], column_names
                )
                yield pa.record_batch(
                    [pa.nulls(1, pa.int64()), [in_target.sum()], [len(in_target)]],
                    column_names,
                )

    column_names = ["word", "target", "background"]
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names[1:]
    ]
    partial_counts = texts.mapInArrow(
        count_words, "word long, target long, background long"
    )
    word_counts = materialize(partial_counts.groupBy("word").agg(*sum_exprs), "words")
    totals = word_counts.agg(*sum_exprs).first()
    is_frequent = F.col("target") >= max(2, totals.target * min_word_share)
    vocabulary_rows = word_counts.where(is_frequent | F.col("word").isNull()).toArrow()
    boundary_rows = vocabulary_rows.filter(vocabulary_rows["word"].is_null())
    word_rows = vocabulary_rows.drop_null()
    word_rows = word_rows.sort_by([("background", "descending"), ("word", "ascending")])

    counts = np.zeros((2, _FIRST_WORD + len(word_rows)), np.int64)
    for model_counts, name in zip(counts, column_names[1:]):
        model_counts[BOUNDARY], model_counts[_FIRST_WORD:] = (
            boundary_rows[name].to_numpy().sum(),
            word_rows[name].to_numpy(),
        )
        model_counts[UNKNOWN] = totals[name] - model_counts.sum()
    order = np.argsort(word_rows["word"].to_numpy())
    return _Vocabulary(word_rows["word"].to_numpy()[order], _FIRST_WORD + order, counts)


def _encode_chunks(texts: DataFrame, vocabulary_bc: Broadcast) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"])):
                # Frequent words have low ids, so splitting into byte planes gives long runs of zeros that compress well.
                byte_planes = (
                    vocabulary_bc.value.encode(batch["text"][rows])
                    .view(np.uint8)
                    .reshape(-1, 4)
                    .T
                )
                list_columns = [
                    [batch[name][rows].to_pylist()] for name in ("doc_id", "in_target")
                ]
                yield pa.record_batch(
                    [*list_columns, [zstandard.compress(byte_planes.tobytes(), 1)]],
                    _CHUNKS_SCHEMA,
                )

    return texts.mapInArrow(encode_batches, from_arrow_schema(_CHUNKS_SCHEMA))


def _count_bigrams(chunks: DataFrame, key_bits: int, n_shards: int) -> DataFrame:
    """Return one row per chunk and shard, with its bigram ``keys`` and their partial counts in both models."""
    keys_per_shard = ceil(2**key_bits / n_shards)

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = _Chunk.of(batch, row)
                keys, key_indices = chunk.bigrams(key_bits)
                target_counts = np.bincount(
                    key_indices[chunk.in_target[chunk.owners]], minlength=len(keys)
                ).astype(np.int32)
                shard_ids, sizes = np.unique(keys // keys_per_shard, return_counts=True)
                columns = {
                    "keys": keys,
                    "target": target_counts,
                    "background": np.bincount(key_indices).astype(np.int32),
                }
                list_columns = {
                    name: pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(batch["chunk"][row], len(shard_ids)),
                        "shard": shard_ids,
                    }
                    | list_columns
                )

    schema = "chunk long, shard long, keys array<long>, target array<int>, background array<int>"
    return chunks.mapInArrow(count_per_chunk, schema)


def _sum_shard_counts(sent: pa.Table) -> pa.Table:
    """Replace each partial count in one shard with its key's total across all chunks."""
    _, key_indices = np.unique(
        pc.list_flatten(sent["keys"]).to_numpy(), return_inverse=True
    )
    offsets = sizes_to_offsets(pc.list_value_length(sent["keys"]).to_numpy())
    result = sent.select(["chunk", "shard"])
    for name in ("target", "background"):
        totals = np.bincount(
            key_indices, pc.list_flatten(sent[name]).to_numpy()
        ).astype(np.int64)
        result = result.append_column(
            name, pa.ListArray.from_arrays(offsets, totals[key_indices])
        )
    return result


def _score_chunk(
    chunk: _Chunk,
    bigram_counts: list[np.ndarray],
    vocabulary: _Vocabulary,
    smoothing: float,
) -> pa.Table:
    _, key_indices = chunk.bigrams(vocabulary.key_bits)
    lengths = np.bincount(chunk.owners)
    doc_bigram_counts, doc_word_counts = (
        _count_occurrences(chunk.owners << 32 | ids)
        for ids in (key_indices, chunk.tokens)
    )
    target_sizes = vocabulary.counts[0].sum() - lengths * chunk.in_target

    entropies = []
    for word_counts, bigram_totals, doc_in_model in zip(
        vocabulary.counts, bigram_counts, (chunk.in_target, lengths > 0)
    ):
        scale = (
            target_sizes / np.maximum(word_counts.sum() - lengths * doc_in_model, 1)
        )[chunk.owners]
        token_in_model = doc_in_model[chunk.owners]
        scaled_word_counts = scale * (
            word_counts[chunk.tokens] - doc_word_counts * token_in_model
        )
        scaled_bigram_counts = scale * (
            bigram_totals[key_indices] - doc_bigram_counts * token_in_model
        )
        unigram_probs = (scaled_word_counts + 1) / (target_sizes + len(word_counts))[
            chunk.owners
        ]
        # Every token is a context exactly once: a document's end token is the context of its first word.
        context_counts = np.roll(scaled_word_counts, 1)
        offsets = sizes_to_offsets(lengths)
        context_counts[offsets[:-1]] = scaled_word_counts[offsets[1:] - 1]
        losses = -np.log2(
            (scaled_bigram_counts + smoothing * unigram_probs)
            / (context_counts + smoothing)
        )
        entropies.append(np.bincount(chunk.owners, losses) / lengths)
    return pa.table(
        [
            chunk.doc_ids,
            chunk.in_target,
            lengths,
            *entropies,
            entropies[0] - entropies[1],
        ],
        schema=_SCORES_SCHEMA,
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of times each element occurs in ``values``, aligned with the input."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
