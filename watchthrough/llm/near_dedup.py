"""Near-duplicate detection: a multi-index Hamming join of b-bit MinHash signatures, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each signature is split into chunks, and each chunk is indexed once per slot with that slot masked. By
   the pigeonhole principle, any two signatures within the layout's radius then share a bucket.
3. Within each bucket, signatures within the radius are connected into candidate groups.
4. Each candidate's full shingle set is shuffled to its group once for exact Jaccard verification.

Steps 3 and 4 run in bounded tiles and return spanning edges instead of all pairs; see ``linking``.
"""

from fractions import Fraction
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchthrough.functions.graphs import connected_components
from watchthrough.functions.skew import broadcast_if_small, salted_join
from watchthrough.llm.batches import map_texts
from watchthrough.llm.linking import find_spanning_edges
from watchthrough.llm.minhash import (
    MAX_CHUNK_SLOTS,
    SignatureLayout,
    jaccard_at_least,
    iter_shingle_sets,
    compute_signatures,
)
from watchthrough.sources.workspace import materialize

DOCUMENTS_PER_BLOCK = 1_024
# When sizing blocks of full shingle sets, this many shingles count as one additional document.
SHINGLES_PER_DOCUMENT = 256

_CHUNK_BITS = 8 * MAX_CHUNK_SLOTS


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-5,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Group documents into components connected by a Jaccard similarity of at least ``threshold``.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its component),
    ``kept`` (whether it has that id) and ``n_rows``. Text is split on ASCII whitespace and A-Z is
    lowercased. A text with fewer than ``shingle_words`` words is a single shingle.

    There are no false positives. A matching pair is missed only if its signatures fall outside the radius,
    with a probability of at most ``miss_rate`` at the threshold that falls towards zero above it.
    ``block_documents`` bounds the work per task and does not affect the result.

    Null or blank text matches nothing, and long text is not truncated. Rows with the same id are treated as
    one document, using the text with the most shingles and breaking ties by hash. Rows with a null id
    are dropped, empty input gives empty output, and other columns are ignored.
    """
    if not 0.3 <= threshold <= 1 or shingle_words < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "threshold must be from 0.3 to 1, shingle_words positive and miss_rate between 0 and 1"
        )
    layout = SignatureLayout.for_threshold(threshold, miss_rate)
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, layout), "sketches")
    distinct_sketches = materialize(_deduplicate_sketches(sketches), "copies")

    candidate_edges = hamming_join(distinct_sketches, layout, block_documents)
    candidates = _build_candidate_groups(
        connected_components(candidate_edges), distinct_sketches, block_documents
    )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    build_predicate = partial(
        jaccard_at_least,
        numerator=threshold_ratio.numerator,
        denominator=threshold_ratio.denominator,
    )
    components = connected_components(
        find_spanning_edges(
            _add_shingle_sets(texts, candidates, shingle_words), build_predicate
        )
    )

    digest_components = distinct_sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("digest", "size", F.coalesce("component", "doc_id").alias("component"))
    # Give each empty set a unique join key, so blank documents neither match nor skew the join.
    keyed_sketches = sketches.withColumn(
        "digest", F.coalesce("digest", F.unhex(F.hex("doc_id")))
    )
    component_id = F.coalesce("component", "doc_id")
    return salted_join(
        keyed_sketches, digest_components, "digest", "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep only the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows with the same id are deduplicated to one. Blank documents and rows with a null id are all kept.
    """
    groups = group_near_duplicates(documents, threshold)
    duplicates = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"), "duplicates"
    )
    join_condition = documents["doc_id"] == duplicates["doc_id"]
    unique_rows = documents.join(
        broadcast_if_small(duplicates), join_condition, "left_anti"
    )
    if duplicates.filter("kept").isEmpty():
        return unique_rows
    duplicate_id_rows = documents.join(
        broadcast_if_small(duplicates.filter("kept")), join_condition, "left_semi"
    )
    deduplicated_rows = duplicate_id_rows.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    )
    return unique_rows.union(deduplicated_rows.select("row.*"))


def hamming_join(
    signatures: DataFrame,
    layout: SignatureLayout,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return spanning edges that connect all (``doc_id``, ``signature``) rows within the Hamming radius of each other."""
    # Repartition first: a file split of signatures explodes into about 100x as many entries, too many for one task.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = _build_index_entries(
        signatures.repartition(n_partitions, "doc_id"), layout
    )
    buckets = materialize(_find_shared_buckets(entries, signatures, layout), "buckets")
    members = (
        salted_join(entries, buckets, "bucket", "doc_id", size="size", hint="merge")
        .filter("symbol IS DISTINCT FROM covered_symbol")
        .join(
            signatures.select("doc_id", F.col("signature").alias("payload")), "doc_id"
        )
        .withColumn("blocks", F.ceil(F.col("largest") / block_documents))
    )
    return find_spanning_edges(members, layout.within_radius)


def _build_index_entries(signatures: DataFrame, layout: SignatureLayout) -> DataFrame:
    """Return one row per document and slot: its ``symbol`` and a ``bucket`` key packing the slot index and masked chunk."""
    width = layout.width
    chunk_starts = signatures.selectExpr(
        "*", f"explode(sequence(0L, {layout.slots - 1}, {width})) AS start"
    )
    chunk_values = chunk_starts.selectExpr(
        "*",
        f"bigint(conv(hex(substring(signature, start + 1, {width})), 16, 10)) AS chunk",
    )
    slots = chunk_values.selectExpr(
        "*", f"posexplode(sequence({8 * (width - 1)}, 0, -8)) AS (place, bit)"
    )
    return slots.selectExpr(
        "doc_id",
        f"shiftleft(start + place, {_CHUNK_BITS}) | (chunk & ~shiftleft(255L, bit)) AS bucket",
        "shiftright(chunk, bit) & 255 AS symbol",
    )


def _find_shared_buckets(
    entries: DataFrame, signatures: DataFrame, layout: SignatureLayout
) -> DataFrame:
    """Find buckets with at least two members and assign each to a comparison ``group``.

    Near-duplicates collide in dozens of buckets, so redundant work is removed in two steps. First, buckets
    with identical members are deduplicated. Second, buckets of one chunk with the same ``first`` member are
    grouped. They all contain the documents that match that member on the whole chunk, so only one bucket
    needs to emit those. The others record that member's symbol as ``covered_symbol``.
    """
    membership_aggs = [
        F.min("doc_id").alias("first"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    ]
    distinct_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), *membership_aggs)
        .filter("size > 1")
        .groupBy("size", "first", "roster")
        .agg(F.min("bucket").alias("bucket"))
        .withColumn("slot", F.shiftright("bucket", _CHUNK_BITS).cast("int"))
    )
    group_window = Window.partitionBy("first", F.expr(f"slot DIV {layout.width}"))
    first_symbol = "bigint(conv(hex(substring(signature, slot + 1, 1)), 16, 10))"
    return (
        distinct_buckets.join(
            signatures.select(F.col("doc_id").alias("first"), "signature"), "first"
        )
        .withColumns(
            {
                "group": F.min("bucket").over(group_window),
                "largest": F.max("size").over(group_window),
            }
        )
        .selectExpr(
            "bucket",
            "size",
            "group",
            "largest",
            f"if(bucket = group, NULL, {first_symbol}) AS covered_symbol",
        )
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, layout: SignatureLayout
) -> DataFrame:
    """Compute the size, ``digest`` (null if empty) and ``signature`` of the shingle set for each ``doc_id``."""

    def sketch_batch(batch: pa.StringArray) -> pa.StructArray:
        shingle_sets = list(iter_shingle_sets(batch, shingle_words))
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(digests, pa.binary()),
            pa.array(compute_signatures(shingle_sets, layout.slots), pa.binary()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "signature"]
        )

    sketch_col = map_texts(
        "text",
        sketch_batch,
        "struct<n_shingles: long, digest: binary, signature: binary>",
    )
    return (
        texts.select("doc_id", sketch_col.alias("sketch"), "text_hash")
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("sketch", "text_hash")).alias("best"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "n_rows", "best.text_hash", "best.sketch.*")
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the sketch with the smallest ``doc_id`` per non-empty shingle set, adding the document count as ``size``."""
    first_sketch = F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature"))
    return (
        sketches.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(first_sketch.alias("first"), F.count("*").alias("size"))
        .select("digest", "size", "first.*")
    )


def _build_candidate_groups(
    components: DataFrame, distinct_sketches: DataFrame, block_documents: int
) -> DataFrame:
    """Return each candidate document with its ``group`` and the number of ``blocks`` that group needs."""
    members = components.toDF("doc_id", "group").join(distinct_sketches, "doc_id")
    weight = 1 + F.col("n_shingles") / SHINGLES_PER_DOCUMENT
    members = materialize(
        members.select("doc_id", "text_hash", "group", weight.alias("weight")),
        "members",
    )
    group_sizes = members.groupBy("group").agg(
        F.least(F.ceil(F.sum("weight") / block_documents), F.count("*")).alias(
            "blocks"
        ),
        F.count("*").alias("size"),
    )
    candidates = salted_join(members, group_sizes, "group", "doc_id", size="size")
    return materialize(
        candidates.select("doc_id", "text_hash", "group", "blocks"), "candidates"
    )


def _add_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each candidate's full shingle set as ``payload``. Shingles are recomputed only for candidates."""

    def serialize_shingles(batch: pa.StringArray) -> pa.BinaryArray:
        return pa.array(
            [
                shingles.tobytes()
                for shingles in iter_shingle_sets(batch, shingle_words)
            ],
            pa.binary(),
        )

    joined = texts.join(broadcast_if_small(candidates), ["doc_id", "text_hash"])
    return joined.select(
        "doc_id",
        "group",
        "blocks",
        map_texts("text", serialize_shingles, "binary").alias("payload"),
    ).distinct()
