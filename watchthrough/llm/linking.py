"""Exact connected components within candidate groups, without enumerating pairs or loading a whole group in a task.

Each group is hash-partitioned into blocks of bounded size. A task compares the documents in a *tile* of at
most two blocks, and emits only one edge per document, to the root of its component in that tile.

Comparing all pairs of blocks would be quadratic for a large group of near-duplicates, so the first pass
compares each block only with block 0, the *anchors*. Documents connected to the anchors' largest component
are *settled*: they are already connected and are never compared with each other again. The second pass
compares only the remaining *unresolved* documents with every block. Connectivity is preserved, and the cost
is linear plus the number of unresolved documents times the group size.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from watchthrough.functions.skew import salted_join
from watchthrough.llm.batches import SLICE_BYTES, slice_by_size
from watchthrough.sources.workspace import materialize

# Returns a boolean mask of which of the given tile members are linked to member ``i``.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
# Builds a LinkPredicate from the payloads of a tile's members.
LinkPredicateFactory = Callable[[Sequence[bytes]], LinkPredicate]

_TILE_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "root": pa.int64(),
        "group": pa.int64(),
        "blocks": pa.int64(),
    }
    | {"settled": pa.bool_(), "payload": pa.binary()}
)
_ROW_BYTES = 200


def find_spanning_edges(
    members: DataFrame, predicate_factory: LinkPredicateFactory
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all linked pairs that share a group.

    ``members`` has one row per ``group`` and ``doc_id``, with the binary ``payload`` to compare and the
    number of ``blocks`` to split the group into so that each block fits in a task.
    """
    block_id = _assign_block(F.col("blocks"))
    non_anchor_blocks = F.sequence(F.lit(1), F.greatest(F.col("blocks") - 1, F.lit(1)))
    anchor_tiles = members.withColumn("leads", block_id == 0).withColumn(
        "tile",
        F.explode(
            F.when(F.col("leads"), non_anchor_blocks).otherwise(F.array(block_id))
        ),
    )
    edges = materialize(
        _search_tiles(anchor_tiles, predicate_factory, _link_to_anchors), "tiles"
    )
    pending_members = edges.where(F.col("payload").isNotNull())
    if not pending_members.where(~F.col("settled")).isEmpty():
        second_pass_edges = _search_tiles(
            _build_unresolved_tiles(pending_members),
            predicate_factory,
            _link_unresolved,
        )
        edges = edges.union(materialize(second_pass_edges, "tiles"))
    return (
        edges.where("doc_id != root").selectExpr("root AS a", "doc_id AS b").distinct()
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Split each group into new blocks, unresolved first, and pair each unresolved block with every other block."""
    n_unresolved_expr = F.ceil(F.max("blocks") * F.avg((~F.col("settled")).cast("int")))
    group_stats = members.groupBy("group").agg(
        n_unresolved_expr.alias("loose"), F.count("*").alias("size")
    )
    n_unresolved = F.col("loose")
    n_settled = F.greatest(F.col("blocks") - F.col("loose"), F.lit(1))
    block_id = F.when(
        F.col("settled"), n_unresolved + _assign_block(n_settled)
    ).otherwise(_assign_block(n_unresolved))
    n_paired_blocks = F.when(F.col("settled"), n_unresolved).otherwise(
        n_unresolved + n_settled
    )
    return (
        salted_join(
            members, group_stats.where(n_unresolved > 0), "group", "doc_id", size="size"
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .where(F.col("partner") != block_id)
        .withColumn(
            "tile",
            F.shiftleft(F.least(block_id, "partner"), 32)
            + F.greatest(block_id, "partner"),
        )
        .withColumn("leads", F.col("settled"))
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), blocks)


def _search_tiles(
    members: DataFrame,
    predicate_factory: LinkPredicateFactory,
    link_fn: Callable[..., Iterator[tuple]],
) -> DataFrame:
    """Apply ``link_fn`` to each partition's tiles one at a time, with rows flagged ``leads`` sorted first."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for (group, _, blocks), tile in groupby(
            _iter_rows(batches), itemgetter(0, 1, 2)
        ):
            *_, lead_flags, doc_ids, payloads = zip(*tile)
            for row in link_fn(
                group,
                blocks,
                sum(lead_flags),
                doc_ids,
                payloads,
                predicate_factory(payloads),
            ):
                buffer.append(row)
                buffer_bytes += _ROW_BYTES + len(row[-1] or b"")
            if buffer_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffer, pa.struct(_TILE_RESULT_SCHEMA))
                )
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(
            pa.array(buffer, pa.struct(_TILE_RESULT_SCHEMA))
        )

    return (
        members.select("group", "tile", "blocks", "leads", "doc_id", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("leads"), "doc_id")
        .mapInArrow(process_partition, from_arrow_schema(_TILE_RESULT_SCHEMA))
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["payload"])):
            yield from zip(
                *(
                    column.to_numpy(zero_copy_only=False).tolist()
                    for column in batch[rows].columns
                )
            )


def _link_to_anchors(
    group: int,
    blocks: int,
    anchors: int,
    doc_ids: Sequence[int],
    payloads: Sequence[bytes],
    linked: LinkPredicate,
) -> Iterator[tuple]:
    """Emit first-pass edges. If the group spans several tiles, non-anchors keep their payloads for the second pass."""
    roots = _find_component_roots(len(doc_ids), linked)
    is_multi_tile = blocks > 2
    anchor_root = (
        roots[np.bincount(_find_component_roots(anchors, linked)).argmax()]
        if is_multi_tile and anchors
        else None
    )
    for member, root in enumerate(roots):
        if is_multi_tile and member >= anchors:
            yield doc_ids[member], doc_ids[
                root
            ], group, blocks, root == anchor_root, payloads[member]
        elif member != root:
            yield doc_ids[member], doc_ids[root], None, None, None, None


def _link_unresolved(
    group: int,
    blocks: int,
    settled: int,
    doc_ids: Sequence[int],
    payloads: Sequence[bytes],
    linked: LinkPredicate,
) -> Iterator[tuple]:
    """Emit second-pass edges, which only unresolved members need."""
    roots = _find_component_roots(len(doc_ids), linked, connected=settled)
    for member in range(settled, len(roots)):
        if member != roots[member]:
            yield doc_ids[member], doc_ids[roots[member]], None, None, None, None


def _find_component_roots(
    n_members: int, linked: LinkPredicate, connected: int = 0
) -> list[int]:
    """Return the lowest index in each member's component, assuming the first ``connected`` members share a component.

    Visited members are never candidates again, so a dense tile takes about one comparison per member.
    """
    roots = np.zeros(n_members, np.int64)
    unvisited = np.arange(connected, n_members)
    frontier = list(range(connected))
    root = 0
    while len(unvisited):
        if frontier:
            is_linked = linked(frontier.pop(), unvisited)
            discovered = unvisited[is_linked]
            unvisited = unvisited[~is_linked]
        else:
            root = unvisited[0]
            discovered = unvisited[:1]
            unvisited = unvisited[1:]
        roots[discovered] = root
        frontier += discovered.tolist()
    return roots.tolist()
