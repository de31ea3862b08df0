"""SentencePiece encoding and decoding with an Aho-Corasick automaton and a single Viterbi pass.

The automaton scans a text once. At each position its output links list every piece that ends there,
and each match relaxes the best score for that position. The result at a position depends only on the
preceding characters, so the distinct words of a batch are sorted and each reuses the work done for
its common prefix with the previous word.

A unigram model's scores are log probabilities, so the best path is its segmentation. A BPE model's
scores only rank merges. Its segmentation is the unique path on which every adjacent pair of pieces is
reproduced by running BPE on that pair's text alone, so only those transitions are allowed for BPE models.
In both cases the token ids match those of the ``sentencepiece`` library.
"""

from collections.abc import Iterable, Iterator
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from watchthrough.llm.automaton import build_automaton
from watchthrough.llm.batches import (
    concat_bytes,
    map_texts,
    sizes_to_offsets,
    share,
    slice_by_size,
    split_at,
)

SPACE = "▁"
# Subtracted from the lowest piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0
# Maximum number of piece pairs in a worker's cache of BPE transition checks.
CACHED_STEPS = 500_000
# Bytes of text per encoding batch. Larger batches reuse more work across words but need more memory.
ENCODE_BATCH_BYTES = 6 << 20

_NO_PIECE = -1
_PieceType = ModelProto.SentencePiece.Type


def encode_pieces(
    documents: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Encode each full ``text`` with a SentencePiece model, adding or replacing the ``ids`` column.

    Null and empty texts produce no ids, and control strings such as ``</s>`` are treated as ordinary text.
    Ties between paths are broken in favour of the longer last piece. Rows are encoded independently, so
    other columns and duplicate rows are preserved and empty input produces empty output. The model file
    is read on the machine that submits the job.

    With ``verify``, the same task also decodes the ids, and ``round_trip`` is true if the result equals the text.
    """
    encoder = share(documents.sparkSession, load_encoder(model_path))
    if not verify:
        ids = map_texts(
            "text",
            lambda texts: encoder.value.encode(texts),
            "array<int>",
            ENCODE_BATCH_BYTES,
        )
        return documents.withColumn("ids", ids)
    decoder = share(documents.sparkSession, load_decoder(model_path))

    def encode_and_verify(texts: pa.StringArray) -> pa.StructArray:
        ids = encoder.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(decoder.value.decode(ids), texts)], ["ids", "round_trip"]
        )

    result = map_texts(
        "text",
        encode_and_verify,
        "struct<ids: array<int>, round_trip: boolean>",
        ENCODE_BATCH_BYTES,
    )
    return documents.withColumns({name: result[name] for name in ("ids", "round_trip")})


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, adding or replacing the ``decoded`` column.

    This inverts ``encode_pieces`` up to the model's normalization; in particular, U+2581 decodes to a
    space. A null array decodes to an empty string and control ids are skipped. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    decoder = share(encoded.sparkSession, load_decoder(model_path))

    def decode(ids: pa.Array) -> pa.Array:
        return decoder.value.decode(ids)

    return encoded.withColumn(
        "decoded",
        F.arrow_udf(decode, "string")(F.coalesce("ids", F.array().cast("array<int>"))),
    )


class PieceEncoder:
    """Encodes texts as token ids. ``pieces`` maps each normal piece to its id and score."""

    def __init__(
        self,
        model: bytes,
        pieces: dict[str, tuple[int, float]],
        byte_ids: list[int],
        is_bpe: bool,
    ):
        self._normalizer = SentencePieceProcessor(model_proto=model)
        self._byte_ids = byte_ids
        self._texts = {piece_id: piece for piece, (piece_id, _) in pieces.items()}
        self._merge_scores = (
            {piece: score for piece, (_, score) in pieces.items()} if is_bpe else None
        )
        self._steps: dict[int, bool] = {}
        reachable_pieces = (
            piece for piece in pieces if not is_bpe or self._merged(piece) == [piece]
        )
        automaton = build_automaton(
            {piece: (len(piece), *pieces[piece]) for piece in reachable_pieces}
        )
        unknown = (
            1,
            _NO_PIECE,
            min(score for _, score in pieces.values()) - UNKNOWN_PENALTY,
        )
        outputs = [
            matches if matches and matches[-1][0] == 1 else (*matches, unknown)
            for matches in automaton.outputs
        ]
        self._automaton = automaton._replace(outputs=outputs)

        self._splits_at_words = not any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        )
        # Without byte fallback, a run of unknown characters is a single token, so words must not be split.
        self._never_joined = np.full((256, 256), bool(byte_ids))
        self._never_joined[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, pieces):
            self._never_joined[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words = split_at(
            pa.array(map(self._normalizer.normalize, texts.to_pylist()), pa.string()),
            self._safe_cuts,
        )
        order = pc.sort_indices(words.distinct)
        ids = self._best_paths(
            words.distinct.take(order).to_numpy(zero_copy_only=False)
        )
        return words.replaced(
            pa.array(ids, pa.list_(pa.int32())).take(pc.sort_indices(order))
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return UTF-8 byte offsets that are safe to split at because no piece spans them."""
        split_points = np.flatnonzero(self._never_joined[data[:-1], data[1:]]) + 1
        return (
            np.append(split_points, _find_word_starts(data))
            if self._splits_at_words
            else split_points
        )

    def _best_paths(self, words: Iterable[str]) -> Iterator[tuple[int, ...]]:
        edges, failure_links, outputs = self._automaton
        is_bpe = self._merge_scores is not None
        transition_cache = self._steps
        # One entry per position: (best path score, last piece id, last piece length, automaton state).
        trellis, prev_word = [(0.0, _NO_PIECE, 0, 0)], ""
        for word in words:
            prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_len += 1
            del trellis[prefix_len + 1 :]
            state, prev_word = trellis[-1][3], word
            for char in word[prefix_len:]:
                while state and char not in edges[state]:
                    state = failure_links[state]
                state, best = edges[state].get(char, 0), None
                for length, piece_id, score in outputs[state]:
                    predecessor = trellis[-length]
                    if is_bpe:
                        allowed = transition_cache.get(
                            (predecessor[1] << 32) + piece_id
                        )
                        if (
                            allowed
                            or allowed is None
                            and self._stays_apart(predecessor[1], piece_id)
                        ):
                            best = 0.0, piece_id, length, state
                            break
                    elif best is None or predecessor[0] + score > best[0]:
                        best = predecessor[0] + score, piece_id, length, state
                trellis.append(best)
            yield self._trace_back(word, trellis)

    def _trace_back(self, word: str, trellis: list[tuple]) -> tuple[int, ...]:
        ids, end = [], len(word)
        while end:
            _, piece_id, length, _ = trellis[end]
            end -= length
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(word[end].encode())]
            elif ids[-1:] != [self._normalizer.unk_id()]:
                ids.append(self._normalizer.unk_id())
        return tuple(ids[::-1])

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check whether BPE leaves a pair of pieces unchanged. The start marker and unknown characters never merge."""
        if len(self._steps) >= CACHED_STEPS:
            self._steps.clear()
        pair = [self._texts.get(left), self._texts.get(right)]
        allowed = self._steps[(left << 32) + right] = (
            None in pair or self._merged("".join(pair)) == pair
        )
        return allowed

    def _merged(self, text: str) -> list[str]:
        get_score = self._merge_scores.get
        symbols = list(text)
        pair_scores = [
            get_score(left + right, -inf) for left, right in zip(symbols, symbols[1:])
        ]
        while (best_score := max(pair_scores, default=-inf)) > -inf:
            merge_idx = pair_scores.index(best_score)
            symbols[merge_idx] += symbols.pop(merge_idx + 1)
            del pair_scores[merge_idx]
            for i in range(max(merge_idx - 1, 0), min(merge_idx + 1, len(pair_scores))):
                pair_scores[i] = get_score(symbols[i] + symbols[i + 1], -inf)
        return symbols


class PieceDecoder:
    """Decodes token ids. ``surfaces`` holds each id's bytes; ``has_prefix`` flags a leading space marker."""

    def __init__(self, surfaces: list[bytes], has_prefix: list[bool], unknown_id: int):
        self._surfaces = pa.array(surfaces, pa.binary())
        self._has_prefix = np.array(has_prefix)
        self._unknown_id = unknown_id

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        slices = slice_by_size(pc.list_value_length(id_lists), limit=1 << 19)
        return pa.concat_arrays([self._decode_slice(id_lists[rows]) for rows in slices])

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, piece_offsets = concat_bytes(self._surfaces.take(ids))
        text_offsets = piece_offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        non_empty = np.diff(text_offsets) > 0
        # Skip the dummy prefix space added during encoding. It belongs to the first non-empty piece.
        starts[non_empty] += self._has_prefix[
            ids[np.searchsorted(piece_offsets, starts[non_empty], side="right") - 1]
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(starts, text_offsets[1:])
        )
        return pa.array(texts, pa.string())


def load_encoder(path: str) -> PieceEncoder:
    """Load an encoder from a unigram or BPE model file."""
    model = _read_model(path)
    entries = list(enumerate(model.pieces))
    pieces = {
        entry.piece: (piece_id, entry.score)
        for piece_id, entry in entries
        if entry.type == _PieceType.NORMAL
    }
    byte_ids = [
        piece_id for piece_id, entry in entries if entry.type == _PieceType.BYTE
    ]
    return PieceEncoder(
        model.SerializeToString(),
        pieces,
        byte_ids,
        model.trainer_spec.model_type == TrainerSpec.BPE,
    )


def load_decoder(path: str) -> PieceDecoder:
    """Load a decoder from a unigram or BPE model file."""
    model = _read_model(path)
    special_surfaces = {
        _PieceType.CONTROL: "",
        _PieceType.UNKNOWN: model.trainer_spec.unk_surface,
    }
    surfaces = [
        (
            bytes.fromhex(entry.piece[3:5])
            if entry.type == _PieceType.BYTE
            else special_surfaces.get(
                entry.type, entry.piece.replace(SPACE, " ")
            ).encode()
        )
        for entry in model.pieces
    ]
    has_prefix = [
        model.normalizer_spec.add_dummy_prefix and entry.piece.startswith(SPACE)
        for entry in model.pieces
    ]
    return PieceDecoder(
        surfaces,
        has_prefix,
        [entry.type for entry in model.pieces].index(_PieceType.UNKNOWN),
    )


def _read_model(path: str) -> ModelProto:
    model = ModelProto.FromString(Path(path).read_bytes())
    if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    if any(
        entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError(
            f"{path} has user-defined or unused pieces, which aren't supported"
        )
    return model


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets at which runs of space markers begin."""
    first, second, third = SPACE.encode()
    marker_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_offsets[np.diff(marker_offsets, prepend=-4) != 3]
