"""SentencePiece model parsing and text normalisation with byte-level offset mapping."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁".encode()

# Field numbers and enum values from the model's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_TYPE = 3
_USER_DEFINED = 4
_BYTE = 6
_MODEL_TYPE = 3
_BPE = 2
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_SPACE = 3
_SQUEEZE = 4
_ESCAPE = 5

# Appending this to a serialised model clears the character map and disables the dummy prefix and whitespace collapsing.
_PLAIN_NORMALIZER = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _DUMMY_SPACE << 3, 0, _SQUEEZE << 3, 0]
)
WITHOUT_NORMALIZATION = (
    bytes([_NORMALIZER << 3 | 2, len(_PLAIN_NORMALIZER)]) + _PLAIN_NORMALIZER
)


@dataclass(frozen=True)
class CharacterMap:
    """Precompiled normalisation rules: a double-array trie over UTF-8 whose leaves point into ``replacements``."""

    units: np.ndarray
    replacements: bytes
    protected: re.Pattern[bytes] | None

    @classmethod
    def parse(cls, charsmap: bytes, user_symbols: list[bytes]) -> CharacterMap:
        """Parse a precompiled character map. ``user_symbols`` are never rewritten."""
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        symbol_pattern = b"|".join(
            map(re.escape, sorted(user_symbols, key=len, reverse=True))
        )
        protected = re.compile(b"(?=(%s))" % symbol_pattern) if user_symbols else None
        return cls(
            np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64),
            charsmap[trie_end:],
            protected,
        )

    def rewrite(self, source: bytes) -> tuple[bytes, np.ndarray, int]:
        """Apply the rules using leftmost-longest matching.

        Returns the rewritten text, the source offset of the character or match that produced each
        output byte, and the source offset of the first deletion (``len(source)`` if there is none).
        """
        data = np.frombuffer(source, np.uint8)
        is_char_start = data & 0xC0 != 0x80
        offsets = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        parts = []
        alignments = []
        pos = 0
        first_deletion = len(source)
        for start, (length, replacement) in sorted(
            self._longest_matches(source, data, is_char_start).items()
        ):
            if start >= pos:
                parts += [source[pos:start], replacement]
                alignments += [
                    offsets[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = start + length
                first_deletion = (
                    first_deletion if replacement else min(first_deletion, start)
                )
        return (
            b"".join([*parts, source[pos:]]),
            np.concatenate([*alignments, offsets[pos:]]),
            first_deletion,
        )

    def _longest_matches(
        self, source: bytes, data: np.ndarray, is_char_start: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        matches = {}
        if len(self.units):
            # Vectorised trie traversal: start from every character and advance one byte per iteration.
            starts, length = np.flatnonzero(is_char_start), 0
            nodes = np.full(len(starts), _child_offset(self.units[0]))
            while len(starts):
                labels = data.take(starts + length, mode="clip")
                units = self.units.take(nodes ^ labels, mode="clip")
                has_edge = (units & 0x800000FF == labels) & (
                    starts + length < len(data)
                )
                starts = starts[has_edge]
                nodes = (nodes ^ labels ^ _child_offset(units))[has_edge]
                length = length + 1
                has_leaf = units[has_edge] & 0x100 != 0
                for start, offset in zip(
                    starts[has_leaf].tolist(),
                    (self.units[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
                ):
                    matches[start] = (
                        length,
                        self.replacements[offset : self.replacements.index(0, offset)],
                    )
        if self.protected:
            matches |= {
                match.start(): (len(match[1]), match[1])
                for match in self.protected.finditer(source)
            }
        return matches


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's normalisation settings and the byte length of each piece."""

    rules: CharacterMap
    space: bytes
    prefix: bytes
    suffix: bytes
    squeezes: bool
    piece_bytes: np.ndarray
    splits_at_words: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a serialised SentencePiece model."""
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        user_symbols = [
            piece[_PIECE_TEXT]
            for piece in pieces
            if piece.get(_PIECE_TYPE) == _USER_DEFINED
        ]
        space = SPACE_MARK if normalizer.get(_ESCAPE, True) else b" "
        dummy_space = space if normalizer.get(_DUMMY_SPACE, True) else b""
        has_multiword_pieces = any(
            SPACE_MARK.decode() in piece[_PIECE_TEXT].decode().lstrip("▁")
            for piece in pieces
        )
        return cls(
            rules=CharacterMap.parse(normalizer.get(_CHARACTER_MAP, b""), user_symbols),
            space=space,
            prefix=b"" if trainer.get(_SPACE_AS_SUFFIX) else dummy_space,
            suffix=dummy_space if trainer.get(_SPACE_AS_SUFFIX) else b"",
            squeezes=bool(normalizer.get(_SQUEEZE, True)),
            piece_bytes=np.array(
                [
                    1 if p.get(_PIECE_TYPE) == _BYTE else len(p[_PIECE_TEXT])
                    for p in pieces
                ],
                np.int32,
            ),
            splits_at_words=trainer.get(_MODEL_TYPE) == _BPE
            and bool(trainer.get(_BYTE_FALLBACK))
            and not has_multiword_pieces,
        )

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its source offsets: one per byte, plus the end offset."""
        text, offsets, first_deletion = self.rules.rewrite(source)
        if self.squeezes:
            text, offsets = _collapse_spaces(text, offsets)
        if not (text if self.squeezes else source):
            return b"", np.zeros(1, np.int32)
        widths = 1 + (len(self.space) - 1) * (
            np.frombuffer(text + b"\0", np.uint8) == 0x20
        )
        widths[0] += len(self.prefix)
        offsets = np.repeat(np.append(offsets, np.int32(len(source))), widths)
        offsets[: len(self.prefix)] = min(offsets[0], first_deletion)
        text = self.prefix + text.replace(b" ", self.space)
        end = len(text)
        while self.squeezes and text.endswith(self.space, 0, end):
            end -= len(self.space)
        return text[:end] + self.suffix, np.append(
            offsets[:end], offsets[end].repeat(len(self.suffix) + 1)
        )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse each remaining run to the spaces produced by its first character or rule."""
    data = np.frombuffer(text, np.uint8)
    is_space = data == 0x20
    run_starts = np.maximum.accumulate(np.arange(1, len(data) + 1) * ~is_space)
    keep_mask = ~is_space | (run_starts > 0) & (
        offsets == offsets.take(run_starts, mode="clip")
    )
    return data[keep_mask].tobytes(), offsets[keep_mask]


def _child_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            length, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] > 0x7F:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
