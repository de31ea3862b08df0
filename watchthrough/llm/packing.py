"""Pack tokenized documents into training sequences without splitting any document that fits in one.

``tokenize_and_split`` creates pieces, ``pack_pieces`` bin-packs them, and ``assemble_sequences`` concatenates their ids.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchthrough.llm.batches import clean_text, share, slice_by_size
from watchthrough.llm.byte_bpe import ByteBpe
from watchthrough.session import scoped_settings
from watchthrough.sources.workspace import materialize

CAPACITY = 2_048
# Pieces of the same length are ranked in this many salted partitions, so a common length doesn't become a hot key.
RANKING_PARTITIONS = 1_024

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class Placement(NamedTuple):
    """Assignment of same-length pieces with ranks in [``first_rank``, ``end_rank``) to consecutive bins, ``each`` per bin."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_bin: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Every piece except a document's first has exactly ``capacity`` tokens.

    Null or empty text produces one piece containing only ``end_id``. Each row is a separate document, even
    with a null or duplicate id. Other columns are ignored. The tokenizer file is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_bc = share(documents.sparkSession, ByteBpe(tokenizer_path))

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            token_ids = np.append(
                tokenizer_bc.value.encode(text), np.uint32(end_id)
            ).astype("<u4", copy=False)
            boundaries = [
                0,
                *range(
                    len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
                ),
            ]
            for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                yield doc_id, piece_index, start, end - start, token_ids[
                    start:end
                ].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"])):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(iter_pieces(batch[rows]), pa.struct(_PIECES_SCHEMA))
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), clean_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_batches, from_arrow_schema(_PIECES_SCHEMA))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, both zero-based and contiguous.

    The packing plan is computed for the whole corpus from the ``length`` histogram, which has at most
    ``capacity`` rows. Each piece is then joined to the plan by its rank among pieces of the same length.
    Ties are broken by ``doc_id`` and ``piece``, so the result doesn't depend on the partitioning.

    Duplicate rows are packed separately, and empty input gives empty output. Raises ``ValueError`` if a length
    is null or outside 1 to ``capacity``. Other columns are preserved, unless an added column has the same name.
    """
    # Token ids need an entropy coder to compress well, which the default codec lacks.
    with scoped_settings(
        pieces.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        materialized_pieces = materialize(
            pieces.drop("sequence_id", "offset"), "pieces"
        )
    histogram = dict(materialized_pieces.groupBy("length").count().take(capacity + 1))
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    placements = pa.array(
        pack_length_histogram(histogram, capacity),
        pa.struct(dict.fromkeys(Placement._fields, pa.int64())),
    )
    plan = materialized_pieces.sparkSession.createDataFrame(
        pa.table(pa.RecordBatch.from_struct_array(placements))
    )
    return (
        _rank_within_length(materialized_pieces)
        .join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "given.*",
            "first_bin + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_length_histogram(
    histogram: Mapping[int, int], capacity: int
) -> list[Placement]:
    """Bin-pack a histogram of lengths: pair the large items, then place the rest with best-fit decreasing.

    An item above a third of the capacity shares its bin with at most one other such item, so the
    longest is greedily paired with the longest that still fits. Identical bins are handled as one range, so
    runtime and output size depend on the capacity rather than the number of items.
    """
    state = _PackingState(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths if state.left[longest] > 1 else large_lengths[:-1]
        n_fitting = bisect_right(candidates, capacity - longest)
        pair = [longest, candidates[n_fitting - 1]] if n_fitting else [longest]
        state.open(
            pair, min(state.left[length] // pair.count(length) for length in pair)
        )
        large_lengths = [length for length in large_lengths if state.left[length]]
    for length in sorted(histogram, reverse=True):
        while state.left[length]:
            state.fill_tightest(length)
    return state.placements


class _BinRange(NamedTuple):
    """Consecutive bins with the same free space."""

    gap: int
    first: int
    size: int


class _PackingState:
    """Bin-packing state: the open bins and the number of unplaced items of each length (``left``)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._runs: list[_BinRange] = []

    def open(self, lengths: list[int], n_bins: int) -> None:
        """Open ``n_bins`` bins that each hold one item of every given length."""
        bin_range = _BinRange(self._capacity, self._opened, n_bins)
        self._opened += n_bins
        for length in lengths:
            bin_range = self._put(bin_range, length, 1)
        insort(self._runs, bin_range)

    def fill_tightest(self, length: int) -> None:
        """Fill the bins with the least free space that fits ``length``. Each stays the best fit until it runs out of room."""
        index = bisect_left(self._runs, (length,))
        if index == len(self._runs):
            self.open([], max(1, self.left[length] // (self._capacity // length)))
        bin_range = self._runs.pop(index)
        items_per_bin = min(bin_range.gap // length, self.left[length])
        n_filled = min(bin_range.size, self.left[length] // items_per_bin)
        insort(
            self._runs,
            self._put(bin_range._replace(size=n_filled), length, items_per_bin),
        )
        if n_filled < bin_range.size:
            insort(
                self._runs,
                _BinRange(
                    bin_range.gap, bin_range.first + n_filled, bin_range.size - n_filled
                ),
            )

    def _put(self, bin_range: _BinRange, length: int, items_per_bin: int) -> _BinRange:
        end_rank = self.left[length]
        offset = self._capacity - bin_range.gap
        self.left[length] -= items_per_bin * bin_range.size
        self.placements.append(
            Placement(
                length,
                self.left[length],
                end_rank,
                items_per_bin,
                bin_range.first,
                offset,
            )
        )
        return bin_range._replace(gap=bin_range.gap - items_per_bin * length)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Return each row as the struct ``given``, with its ``length`` and zero-based ``rank`` among rows of that length."""
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANKING_PARTITIONS)).alias(
        "part"
    )
    salted_pieces = pieces.select("length", salt, F.struct("*").alias("given"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    rank_offsets = (
        salted_pieces.groupBy("length", "part")
        .count()
        .select("length", "part", preceding_count.alias("before"))
    )
    rank_window = Window.partitionBy("length", "part").orderBy(
        "given.doc_id", "given.piece"
    )
    rank = F.col("before") + F.row_number().over(rank_window) - 1
    return salted_pieces.join(rank_offsets, ["length", "part"]).select(
        "given", "length", rank.alias("rank")
    )
