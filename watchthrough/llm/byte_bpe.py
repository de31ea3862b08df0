"""Fast encoding with a byte-level BPE tokenizer file."""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

TEXT_CHUNK_CHARS = 8_192
_SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


class ByteBpe:
    """An encoder that produces the same ids as ``tokenizers`` for a JSON file, with no special tokens added.

    As in that library, a special token that appears literally in a text gets its own id. Merges run in
    ``tiktoken``, which is several times faster. Files for which the two could differ are rejected.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self._definition)
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer with ids in the order of its merges"
            )
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_latin1 = {
            0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
        }
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ranks = {
            token.translate(to_latin1).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token not in special_tokens
        }
        self._fast = tiktoken.Encoding(
            path,
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._sturdy: Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as an array of uint32 token ids."""
        return np.concatenate(
            [self._encode_stretch(chunk) for chunk in _iter_text_chunks(text)]
        )

    def _encode_stretch(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * TEXT_CHUNK_CHARS:
            return self._fast.encode_to_numpy(
                chunk, allowed_special="all", disallowed_special=()
            )
        # Fall back to tokenizers: tiktoken takes quadratic time or overflows its stack on huge words or whitespace runs.
        self._sturdy = self._sturdy or Tokenizer.from_str(self._definition)
        return np.array(
            self._sturdy.encode(chunk, add_special_tokens=False).ids, np.uint32
        )


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks of ``text``, splitting before a space that follows a word so that no token spans two chunks."""
    start = 0
    while boundary := _SPACE_AFTER_WORD.search(text, start + TEXT_CHUNK_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    for token in spec["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
        ):
            return False
    merged_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", [])
    ]
    return (
        spec["normalizer"] is None
        and bool(merged_ids)
        and merged_ids[0] >= 0
        and merged_ids == sorted(set(merged_ids))
    )
