"""Test piece encoding against the sentencepiece library and verify the encode/decode round trip."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_words,
)
from tests.support import values
from watchthrough.llm.queries import (
    PIECE_MODEL_FILE,
    piece_round_trip,
    read,
    get_tokenizer_path,
)
from watchthrough.llm.sentence_pieces import (
    decode_pieces,
    encode_pieces,
    load_decoder,
    load_encoder,
)


@pytest.fixture(scope="module")
def bpe_path() -> str:
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def unigram_path(bpe_path, tmp_path_factory) -> str:
    """Write a unigram model with the BPE vocabulary and synthetic scores that sum exactly in single precision."""
    model = ModelProto.FromString(Path(bpe_path).read_bytes())
    rng = random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 1_024) / 64
    path = tmp_path_factory.mktemp("unigram") / "pieces.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("model", ["bpe_path", "unigram_path"])
def test_encoding_and_decoding_match_sentencepiece(request, model):
    rng = random.Random(2)
    path = request.getfixturevalue(model)
    fragments = [
        *"aaeeinrsthl=-.7é星▁\n",
        " ",
        " ",
        "    ",
        "the",
        "ing",
        "\U0001fae0",
        "</s>",
    ]
    texts = [*EDGE_CASE_TEXTS[1:], *(" " * size + "a" * size for size in range(40))]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_000)
    ]
    reference = SentencePieceProcessor(model_file=path)
    ids = load_encoder(path).encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert load_decoder(path).decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_edge_case_and_long_texts_round_trip(spark, bpe_path):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 100_000)),
        "".join(generate_words(rng, 20_000)),
    ]
    docs = create_documents_df(spark, [(None, text) for text in texts]).withColumns(
        {"ids": F.lit(1), "decoded": F.lit(2)}
    )
    decoded_df = decode_pieces(encode_pieces(docs, bpe_path), bpe_path)
    assert decoded_df.filter("decoded = coalesce(text, '')").count() == len(texts)
    assert decode_pieces(
        encode_pieces(create_documents_df(spark, []), bpe_path), bpe_path
    ).isEmpty()


def test_decoding_skips_control_tokens_and_replaces_invalid_ids(spark, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    word_id = reference.piece_to_id("▁the")
    lead_byte_id = reference.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, [reference.bos_id(), word_id, word_id, reference.eos_id()]),
        (2, [lead_byte_id]),
        (3, [-1, None]),
    ]
    decoded_df = decode_pieces(
        create_df(spark, rows, row="int64", ids=pa.list_(pa.int32())), bpe_path
    )
    assert values(decoded_df, "row", "decoded") == [
        (0, ""),
        (1, "the the"),
        (2, "�"),
        (3, " ⁇  ⁇ "),
    ]


def test_sample_corpus_encoding_matches_sentencepiece(spark, small_dir, bpe_path):
    reference = SentencePieceProcessor(model_file=bpe_path)
    docs_by_id = collect_by_id(read(spark, small_dir, "documents"))
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in piece_round_trip(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: (reference.encode(row.text), True) for doc_id, row in docs_by_id.items()
    }
