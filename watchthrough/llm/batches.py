"""Vectorized helpers for processing Arrow batches of text within a task.

Words repeat often, so each batch is dictionary-encoded first and per-word work runs once per distinct word.
"""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from watchthrough.llm.text import null_to_empty

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens. Text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``, as indexes into ``distinct``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.StringArray, offsets: np.ndarray) -> "Tokens":
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct token, stable across batches."""
        tokens = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )

    def replaced(self, replacements: pa.ListArray) -> pa.ListArray:
        """Flat-map each text's tokens, in order, through ``replacements``, which has one list per distinct token."""
        expanded = replacements.take(self.codes)
        return pa.ListArray.from_arrays(
            expanded.offsets.take(self.offsets), expanded.values
        )


def split_words(texts: pa.StringArray) -> Tokens:
    """Lowercase ASCII letters and split the texts into words on ASCII whitespace."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(split.values).to_numpy() > 0
    return Tokens.of(
        split.values.filter(is_word),
        sizes_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def split_at(
    texts: pa.StringArray, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Tokens:
    """Split the texts losslessly before each offset ``find_boundaries`` returns for their concatenated UTF-8 bytes."""
    data, text_offsets = concat_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_boundaries(data)] = is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(token_offsets) - 1, pa.py_buffer(token_offsets), pa.py_buffer(data)
    )
    return Tokens.of(tokens, np.searchsorted(token_offsets, text_offsets))


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose sizes total about ``limit``, to bound a task's working memory."""
    boundaries = (
        np.flatnonzero(np.diff(sizes_to_offsets(sizes.to_numpy())[:-1] // limit)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def clean_text(text: Column | str) -> Column:
    """Sanitize text for batch processing: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def map_texts(
    text: Column | str,
    batch_fn: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a text column in slices of about ``limit`` bytes. It must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                batch_fn(texts[rows])
                for rows in slice_by_size(pc.binary_length(texts), limit)
            ]
        )

    return F.arrow_udf(apply, result_type)(clean_text(text))


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Each worker caches one copy across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    model: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
