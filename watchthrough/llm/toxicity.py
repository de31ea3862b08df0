"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine similarity.

Spark draws a bounded sample of the labelled documents, counts their terms and vectorizes them.
The resulting small index is broadcast, so scoring a corpus takes one pass and no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from watchthrough.llm.batches import (
    Tokens,
    clean_text,
    map_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    share,
    slice_by_size,
    split_words,
)
from watchthrough.llm.minhash import iter_shingle_sets
from watchthrough.llm.neighbour_votes import (
    ANY_WORD,
    Example,
    KnnClassifier,
    fit_calibration,
)
from watchthrough.sources.workspace import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
NEIGHBOURS = 15
THRESHOLD = 0.7
# Each word is also counted under a prefix of this length, so that forms unseen in training are still recognized.
STEM_CHARS = 5
EVIDENCE_ITEMS = 5

_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence_terms": pa.list_(pa.string()),
        "neighbour_ids": pa.list_(pa.int64()),
        "similarities": pa.list_(pa.float64()),
    }
)


class ToxicityModel:
    """A k-NN classifier and its calibration curve. Term id ``n`` maps to ``vocabulary[n - 1]``."""

    def __init__(
        self, vocabulary: Sequence[str], examples: Sequence[Example], n_neighbours: int
    ):
        self.vocabulary = list(vocabulary)
        self.voters = KnnClassifier(examples, len(vocabulary) + 1, n_neighbours)
        self._curve = fit_calibration(examples, len(vocabulary) + 1, n_neighbours)

    def judge(self, texts: pa.StringArray) -> pa.StructArray:
        rows = []
        for term_ids, counts in count_terms(texts, self.vocabulary):
            vote = self.voters.vote(term_ids, counts)
            weights = (counts * self.voters.idf[term_ids])[1:]
            ranked_term_ids = term_ids[1:][
                np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
            ]
            rows.append(
                (
                    float(np.interp(vote.share, *self._curve)),
                    [
                        self.vocabulary[term_id - 1]
                        for term_id in ranked_term_ids[:EVIDENCE_ITEMS]
                    ],
                    vote.doc_ids[:EVIDENCE_ITEMS],
                    vote.similarities[:EVIDENCE_ITEMS],
                )
            )
        return pa.array(rows, _RESULT_TYPE)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_neighbours: int = NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labels, sampled by hash, and ``max_terms`` terms are used, which bounds the
    model's size. Near-duplicate examples count once, so that ordinary words in a heavily duplicated
    toxic text aren't learned as toxic.

    Blank texts and rows with a null id or label are ignored. An id with multiple labels is toxic if any of
    them is, and an id with multiple texts yields one example. Without toxic examples every score is 0.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    train_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    train_labels = train_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = _deduplicate_examples(
        documents.select("doc_id", "text").join(F.broadcast(train_labels), "doc_id")
    )
    vocabulary = _select_candidate_terms(sample, max_terms)

    def vectorize(texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            map(np.concatenate, count_terms(texts, vocabulary)), pa.list_(pa.int64())
        )

    vectorized = sample.select(
        "doc_id", "toxic", map_texts("text", vectorize, "array<long>").alias("vector")
    )
    table = (
        vectorized.withColumn("order", F.xxhash64("doc_id")).toArrow().sort_by("order")
    )
    columns = (
        table["doc_id"].to_pylist(),
        table["toxic"].to_pylist(),
        table["vector"].to_numpy(),
    )
    examples = [
        Example(doc_id, toxic, *vector.reshape(2, -1))
        for doc_id, toxic, vector in zip(*columns)
    ]
    return ToxicityModel(vocabulary, examples, n_neighbours)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

    Also add the highest-weighted ``evidence_terms`` (stems end in ``*``), and the ``neighbour_ids``
    and ``similarities`` of the nearest examples.

    Scores depend only on the text, which is never truncated, so duplicate rows get identical scores.
    Null or blank text gets no neighbours and the lowest score. Ties between neighbours are broken by the
    index's fixed order. Empty input produces empty output. Input columns are preserved unless an output
    column has the same name.
    """
    model_bc = share(documents.sparkSession, model)
    result = map_texts(
        "text",
        lambda texts: model_bc.value.judge(texts),
        from_arrow_type(_RESULT_TYPE).simpleString(),
    )
    scored = documents.drop(*_RESULT_TYPE.names).select(
        "*", F.inline_outer(F.array(result))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def count_terms(
    texts: pa.StringArray, vocabulary: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's vocabulary term ids and counts, preceded by ``ANY_WORD`` if the text has any words."""
    words = split_words(texts)
    terms = _extract_terms(words)
    term_ids = (
        pc.index_in(terms.distinct, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    occurrences = _encode_occurrences(words, term_ids[terms.codes], terms.offsets)
    keys, counts = np.unique(occurrences, return_counts=True)
    text_offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    for n_words, (start, end) in zip(np.diff(words.offsets), pairwise(text_offsets)):
        term_counts = np.append(n_words, counts[start:end])
        yield np.append(ANY_WORD, keys[start:end] & 0xFFFFFFFF)[
            term_counts > 0
        ], term_counts[term_counts > 0]


def _extract_terms(words: Tokens) -> Tokens:
    """Split each distinct word into lowercase alphanumeric terms, each followed by its stem."""
    parts = pc.split_pattern_regex(pc.utf8_lower(words.distinct), r"[^\pL\pM\pN]+")
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    terms = parts.values.filter(non_empty)
    stems = pc.utf8_replace_slice(terms, STEM_CHARS, 2**31 - 1, "*")
    combined = Tokens.of(
        pa.concat_arrays([terms, stems]),
        2 * sizes_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )
    return Tokens(
        combined.distinct, combined.codes.reshape(2, -1).T.reshape(-1), combined.offsets
    )


def _encode_occurrences(
    words: Tokens, term_ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Pack each occurrence of a positive term id as ``text_index << 32 | term_id``, given ids per distinct word."""
    in_vocab = term_ids > 0
    ids_per_text = words.replaced(
        pa.ListArray.from_arrays(
            sizes_to_offsets(in_vocab)[offsets], term_ids[in_vocab]
        )
    )
    return (
        offsets_to_segment_ids(ids_per_text.offsets.to_numpy()) << 32
        | ids_per_text.values.to_numpy()
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by label and minimum shingle hash, keeping the lowest ``doc_id`` and one row per id."""

    def compute_min_hashes(texts: pa.StringArray) -> pa.Int64Array:
        return pa.array(
            [
                int(hashes[0]) >> 1 if len(hashes) else None
                for hashes in iter_shingle_sets(texts, 5)
            ],
            pa.int64(),
        )

    hashed = materialize(
        examples.withColumn("mark", map_texts("text", compute_min_hashes, "long")),
        "examples",
    )
    canonical_keys = (
        hashed.dropna(subset="mark")
        .groupBy("mark", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    canonical_keys = canonical_keys.groupBy("doc_id").agg(F.min("mark").alias("mark"))
    examples_by_doc = hashed.join(
        F.broadcast(canonical_keys), ["doc_id", "mark"]
    ).groupBy("doc_id", "toxic")
    return materialize(
        examples_by_doc.agg(clean_text(F.min("text")).alias("text")), "examples"
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most specific to toxic examples. ``KnnClassifier`` does the final feature selection."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"])):
                words = split_words(batch["text"][rows])
                terms = _extract_terms(words)
                keys, _ = np.unique(
                    _encode_occurrences(words, terms.codes + 1, terms.offsets),
                    return_counts=True,
                )
                codes = (keys & 0xFFFFFFFF) - 1
                is_toxic = np.asarray(batch["toxic"][rows])[keys >> 32]
                toxic_counts = np.bincount(
                    codes[is_toxic], minlength=len(terms.distinct)
                )
                yield pa.record_batch(
                    {
                        "term": terms.distinct,
                        "examples": np.bincount(codes),
                        "toxic": toxic_counts,
                    }
                )

    counts = (
        sample.mapInArrow(
            count_document_frequencies, "term string, examples long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
    )
    ranked = counts.where("toxic > 1 AND 3 * toxic > examples").orderBy(
        F.expr("-toxic / (examples + 5)"), "term"
    )
    return [row.term for row in ranked.limit(max_terms).collect()]
