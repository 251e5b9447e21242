"""SentencePiece encoding and decoding, with token offsets into the source text."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm.batches import to_list_array, lengths_to_offsets, iter_slices, split
from pulcro.llm.piece_model import SPACE_MARK, WITHOUT_NORMALIZATION, PieceModel
from pulcro.llm.vocabularies import WordEncoder, broadcast_vocabulary

DEFAULT_FILE = "piece_bpe_32k.model"

_SLICE_BYTES = 2 << 20
_ENCODED_SCHEMA = (
    "struct<ids: array<int>, starts: array<int>, ends: array<int>, decoded: string>"
)


def encode_pieces(
    text: ColumnOrName,
    model_path: str | None = None,
    *,
    add_start: bool = False,
    add_end: bool = False,
    round_trip: bool = False,
) -> Column:
    """Encode text as a struct of the sentencepiece library's token ``ids``, with their ``starts`` and ``ends``.

    These are UTF-8 byte offsets into the original text, before normalisation. A token that consumes
    no source text, such as the EOS id or a leading byte of a byte-fallback character, has an empty
    span. With ``round_trip``, ``decoded`` holds the decoded text; otherwise it is null.

    Null is encoded as the empty string, which has no tokens. Texts are never truncated.
    """
    model = broadcast_vocabulary(model_path, DEFAULT_FILE)

    @F.arrow_udf(_ENCODED_SCHEMA)
    def encode_with_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(model.value)
        for batch in batches:
            for texts in iter_slices(batch, _SLICE_BYTES):
                yield codec.encode(texts, add_start, add_end, round_trip)

    return encode_with_spans(as_column(text))


def decode_pieces(ids: ColumnOrName, model_path: str | None = None) -> Column:
    """Decode an array of token ids. Returns null if the array is null or contains a null or out-of-vocabulary id."""
    model = broadcast_vocabulary(model_path, DEFAULT_FILE)

    @F.arrow_udf("string")
    def decode_ids(arrays: pa.Array) -> pa.Array:
        codec = load_codec(model.value)
        texts = (
            codec.decode(row.values.fill_null(-1).to_numpy()) if row.is_valid else None
            for row in arrays
        )
        return pa.array(texts, pa.string(), size=len(arrays))

    return decode_ids(as_column(ids))


class SentencePieceCodec:
    """Normalises text by the model's rules, tokenises it with sentencepiece, and aligns the tokens to the source."""

    def __init__(self, content: bytes) -> None:
        self.model = PieceModel.parse(content)
        self.decoder = SentencePieceProcessor(model_proto=content)
        self.cutter = SentencePieceProcessor(
            model_proto=content + WITHOUT_NORMALIZATION
        )
        self.by_word = WordEncoder(
            _find_word_boundaries,
            lambda texts: map(self.cutter.encode, texts),
            self.model.piece_bytes,
        )

    def encode(
        self, texts: pa.Array, add_start: bool, add_end: bool, round_trip: bool
    ) -> pa.StructArray:
        """See :func:`encode_pieces`."""
        bos_ids = np.array([self.decoder.bos_id()] * add_start, np.int32)
        eos_ids = np.array([self.decoder.eos_id()] * add_end, np.int32)
        normalized, alignments = zip(
            *map(self.model.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        ids, starts, ends = [], [], []
        for (token_ids, byte_lengths), source_offsets in zip(
            self._cut(normalized), alignments
        ):
            bounds = source_offsets[
                lengths_to_offsets(
                    np.concatenate([bos_ids * 0, byte_lengths, eos_ids * 0])
                )
            ]
            ids.append(np.concatenate([bos_ids, token_ids, eos_ids]))
            starts.append(bounds[:-1])
            ends.append(bounds[1:])
        offsets = lengths_to_offsets([len(row) for row in ids])
        decoded = pa.array(
            [self.decode(row) if round_trip else None for row in ids], pa.string()
        )
        columns = [
            to_list_array(np.concatenate(rows), offsets) for rows in (ids, starts, ends)
        ]
        return pa.StructArray.from_arrays(
            [*columns, decoded], ["ids", "starts", "ends", "decoded"]
        )

    def decode(self, ids: np.ndarray) -> str | None:
        """See :func:`decode_pieces`."""
        if not len(ids):
            return ""
        return (
            self.decoder.decode(ids.tolist())
            if 0 <= ids.min() <= ids.max() < len(self.model.piece_bytes)
            else None
        )

    def _cut(self, texts: tuple[bytes, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids of each normalised text and the number of bytes each token covers."""
        if self.model.splits_at_words:
            encoded = self.by_word.encode(
                np.frombuffer(b"".join(texts), np.uint8),
                lengths_to_offsets([*map(len, texts)]),
            )
            for ids in split(encoded.ids, encoded.text_tokens):
                yield ids, self.model.piece_bytes[ids]
            return
        for text in texts:
            pieces = self.cutter.encode_as_pieces(text.decode())
            ids = np.array(
                [self.cutter.piece_to_id(piece) for piece in pieces], np.int32
            )
            surface_lengths = np.array(
                [len(piece.encode()) for piece in pieces], np.int32
            )
            yield ids, np.where(
                ids == self.cutter.unk_id(),
                surface_lengths,
                self.model.piece_bytes[ids],
            )


@lru_cache(maxsize=2)
def load_codec(content: bytes) -> SentencePieceCodec:
    """Return the codec for a serialised model, cached per worker."""
    return SentencePieceCodec(content)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts: every space marker that does not directly follow another."""
    first_byte, second_byte, third_byte = SPACE_MARK
    candidates = np.flatnonzero(data == first_byte)
    marker_starts = candidates[
        (data[candidates + 1] == second_byte) & (data[candidates + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[marker_starts] = True
    is_boundary[marker_starts + len(SPACE_MARK)] = False
    return is_boundary
