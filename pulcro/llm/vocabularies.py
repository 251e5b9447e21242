"""Broadcast a tokenizer file to the executors and encode each distinct word only once."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pulcro import storage
from pulcro.functions.arrow import get_utf8_buffers
from pulcro.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    strings,
    flatten_list_array,
)
from pulcro.llm.workers import prepare_workers

_WORDS_PER_CALL = 64


def broadcast_vocabulary(path: str | None, default_name: str) -> Broadcast[bytes]:
    """Broadcast the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    Only the driver needs access to the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a tokenizer, or set TOKENIZER_DIR to the folder with {default_name}"
        )
    prepare_workers()
    with storage.open_reader(
        str(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name))
    ) as file:
        return SparkSession.active().sparkContext.broadcast(file.read())


@dataclass(frozen=True)
class EncodedWords:
    """The concatenated token ids of a batch of texts.

    Word ``i`` has byte offsets ``word_bytes[i:i + 2]`` in the texts and token offsets ``word_tokens[i:i + 2]``
    in ``ids``. Text ``j`` spans the word offsets ``text_words[j:j + 2]``.
    """

    ids: np.ndarray
    word_bytes: np.ndarray
    word_tokens: np.ndarray
    text_words: np.ndarray

    @property
    def text_tokens(self) -> np.ndarray:
        """The start and end offsets of the texts in ``ids``."""
        return self.word_tokens[self.text_words]


@dataclass(frozen=True)
class WordEncoder:
    """A tokenizer whose tokens never cross word boundaries, so each distinct word is encoded only once.

    ``find_cuts`` returns a boundary mask over UTF-8 bytes, with one extra entry for the end. ``tokenize``
    returns the token ids of each input string, and ``token_bytes`` maps each id to its length in bytes.
    """

    find_cuts: Callable[[np.ndarray], np.ndarray]
    tokenize: Callable[[list[str]], Iterable[list[int]]]
    token_bytes: np.ndarray

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        """Encode the texts delimited by ``offsets`` in ``data``. Equivalent to encoding each text separately."""
        is_boundary = self.find_cuts(data)
        is_boundary[offsets] = True
        word_bytes = np.flatnonzero(is_boundary)
        words = strings(data, word_bytes).dictionary_encode()
        ids_per_word = to_list_array(
            *self._encode_distinct(*get_utf8_buffers(words.dictionary))
        )
        ids, word_tokens = flatten_list_array(ids_per_word.take(words.indices))
        return EncodedWords(
            ids, word_bytes, word_tokens, np.searchsorted(word_bytes, offsets)
        )

    def _encode_distinct(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Batch adjacent words into one tokenizer call when concatenation preserves the boundary between them.
        is_chunk_start = ~self.find_cuts(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = is_chunk_start[-1] = True
        chunks = strings(data, offsets[is_chunk_start]).to_pylist()
        ids = np.fromiter(chain.from_iterable(self.tokenize(chunks)), np.int32)
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
