"""Byte-level BPE tokenizers in the format of the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from pulcro.llm.vocabularies import WordEncoder

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger slices contain more repeated words, but a slice needs about ten times its size in memory.
SLICE_BYTES = 8 << 20

# Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@lru_cache(maxsize=2)
def load_byte_bpe(content: bytes) -> WordEncoder:
    """Build an encoder from a tokenizer file's content. It adds no special tokens, but recognizes them in the input."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        or pre_tokenizer.add_prefix_space
        or any(token.rstrip or " " in token.content for token in added_tokens.values())
    ):
        raise ValueError(
            "only plain byte-level BPE, whose tokens never span two words, is supported"
        )

    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        token_byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )

    def tokenize(texts: list[str]) -> Iterator[list[int]]:
        # Encode one text per call so the tokenizer only uses the task's own core.
        return (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    return WordEncoder(_find_pre_token_boundaries, tokenize, token_byte_lengths)


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that follow a visible character. These start a pre-token regardless of context."""
    space_offsets = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets] = True
    after_multibyte = space_offsets[data[space_offsets - 1] > 0x7F]
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES)]
    ] = False
    return is_boundary
