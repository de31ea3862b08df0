"""Test tokenization against the tokenizers library and bin packing against an item-by-item reference."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_words,
)
from tests.support import values
from watchthrough.llm.byte_bpe import ByteBpe
from watchthrough.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    pack_length_histogram,
)
from watchthrough.llm.queries import (
    BYTE_BPE_FILE,
    read,
    sequence_packing,
    get_tokenizer_path,
)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bin_loads(lengths: list[int], capacity: int) -> list[int]:
    large_items = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_items:
        longest = large_items.pop()
        paired_length = max(
            (length for length in large_items if longest + length <= capacity),
            default=0,
        )
        if paired_length:
            large_items.remove(paired_length)
        loads.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


def get_bin_loads(placements) -> list[int]:
    """Return sorted bin loads from (sequence, offset, length) triples, asserting that there are no gaps."""
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_packing_matches_item_by_item_reference(lengths):
    placements, ranks = [], defaultdict(list)
    for run in pack_length_histogram(Counter(lengths), 24):
        ranks[run.length] += range(run.first_rank, run.end_rank)
        for i in range(run.end_rank - run.first_rank):
            sequence, slot = divmod(i, run.each)
            placements.append(
                (
                    run.first_bin + sequence,
                    run.first_offset + slot * run.length,
                    run.length,
                )
            )
    assert get_bin_loads(placements) == reference_bin_loads(lengths, 24)
    assert all(
        sorted(ranks[length]) == list(range(count))
        for length, count in Counter(lengths).items()
    )


def test_token_ids_match_tokenizers_library(library_ids):
    rng = random.Random(1)
    fragments = [
        "a",
        "Z",
        "'s",
        "'",
        "7",
        "é",
        "星",
        "!",
        " ",
        " ",
        "  ",
        "\n",
        " ",
        " ",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "".join(rng.choices(fragments, k=60_000)),
        "ab" * 30_000 + " end",
        " " * 50_000 + "end",
    ]
    encoder = ByteBpe(get_tokenizer_path(BYTE_BPE_FILE))
    for text in texts:
        assert encoder.encode(text).tolist() == library_ids(text)
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe(get_tokenizer_path("word_bpe_49k.json"))


def test_packing_preserves_documents_and_splits_at_sequence_length(spark, library_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (30, 31, 32, 63)),
        " ".join(generate_words(rng, 3_000)),
    ]
    texts += [" ".join(generate_words(rng, rng.randrange(20))) for _ in range(150)]
    packed_df = pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, enumerate(texts)),
            get_tokenizer_path(BYTE_BPE_FILE),
            32,
        ),
        32,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = values(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )

    ids_by_doc = defaultdict(list)
    for doc_id, piece, start, sequence, offset, length in pieces:
        assert start == len(ids_by_doc[doc_id]) and (piece == 0 or length == 32)
        ids_by_doc[doc_id] += sequences[sequence][offset : offset + length].tolist()
    assert ids_by_doc == {
        doc_id: [*library_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert get_bin_loads(row[3:] for row in pieces) == reference_bin_loads(
        [row[-1] for row in pieces], 32
    )


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    pieces_df = create_df(
        spark,
        [(1, 0, 3)] * 4 + [(None, 0, 2)] * 2,
        doc_id="int64",
        piece="int32",
        length="int64",
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: F.lit("mine") for name in ("rank", "part", "offset")}
        ),
        8,
    )
    assert get_bin_loads(
        values(packed_df.filter("rank = 'mine'"), "sequence_id", "offset", "length")
    ) == [8, 8]
    assert pack_pieces(
        tokenize_and_split(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_BPE_FILE)
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 2"):
        pack_pieces(pieces_df, 2)


def test_sample_corpus_packing_is_near_optimal(spark, small_dir, library_ids):
    ids = {
        row.doc_id: [*library_ids(row.text), 0]
        for row in read(spark, small_dir, "documents").collect()
    }
    pieces = sequence_packing(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id], "<u4")[piece.start :][: piece.length]
        )
    loads = get_bin_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert sum(loads) == sum(map(len, ids.values())) and max(loads) <= 2_048
    assert len(loads) <= 1.01 * sum(loads) / 2_048 + 1
