"""Decode bytes and restrict text to a character set, dropping invalid bytes and unencodable characters."""

from __future__ import annotations

import codecs
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column, character_ranges

_LATIN_1 = "ISO-8859-1"

# Bytes are matched as Latin-1 text. In each pattern, group 1 captures valid sequences; other matches are malformed.
_CONTINUATION_BYTE = r"[\x80-\xbf]"
_UTF_8 = (
    rf"([\xc2-\xdf]{_CONTINUATION_BYTE}|(?:\xe0[\xa0-\xbf]|\xed[\x80-\x9f]|[\xe1-\xec\xee\xef]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
    rf"|(?:\xf0[\x90-\xbf]|\xf4[\x80-\x8f]|[\xf1-\xf3]{_CONTINUATION_BYTE}){_CONTINUATION_BYTE}{_CONTINUATION_BYTE})|[\x80-\xff]"
)
_UTF_16 = {
    "UTF-16LE": r"(?s)((?:.[^\xd8-\xdf])++|.[\xd8-\xdb].[\xdc-\xdf])|..?",
    "UTF-16BE": r"(?s)((?:[^\xd8-\xdf].)++|[\xd8-\xdb].[\xdc-\xdf].)|..?",
}


def decode_bytes(
    payload: ColumnOrName, charset: ColumnOrName, accepted: Collection[str]
) -> Column:
    """Decode each payload using its ``charset`` (case-insensitive). Charsets not in ``accepted`` return null.

    Malformed sequences are removed first, since Spark's ``decode`` either fails on them or replaces them
    with U+FFFD, which is indistinguishable from a U+FFFD in the source. UTF-8, UTF-16 and all single-byte
    charsets are decoded in the JVM. A Python UDF is used only if another charset, such as Shift JIS, is accepted.
    """
    codec_names = {name.lower(): _resolve_codec_name(name) for name in accepted}
    if unknown := [name for name, codec in codec_names.items() if codec is None]:
        raise ValueError(f"unknown character sets: {unknown}")
    text = F.lit(None).cast("string")
    for name, codec in codec_names.items():
        matches_charset = as_column(charset).rlike(rf"(?i)\A\Q{name}\E\z")
        text = F.when(
            matches_charset, _decode_with_codec(as_column(payload), codec)
        ).otherwise(text)
    return text


def _decode_with_codec(payload: Column, codec: str) -> Column:
    match codec:
        case "utf-8":
            return F.coalesce(
                F.try_validate_utf8(payload.cast("string")),
                _drop_invalid_bytes(payload, _UTF_8).cast("string"),
            )
        case "utf-16-le" | "utf-16-be":
            charset = f"UTF-16{codec[-2:].upper()}"
            return F.decode(_drop_invalid_bytes(payload, _UTF_16[charset]), charset)
        case "utf-16":
            bom = F.substring(payload, 1, 2)
            body = F.substr(payload, F.lit(3))
            le_body = F.when(bom == F.lit(codecs.BOM_UTF16_LE), body).otherwise(payload)
            is_big_endian = bom == F.lit(codecs.BOM_UTF16_BE)
            return F.when(
                is_big_endian, _decode_with_codec(body, "utf-16-be")
            ).otherwise(_decode_with_codec(le_body, "utf-16-le"))
    if _is_single_byte(codec):
        char_map = {
            chr(byte): bytes([byte]).decode(codec, "ignore") for byte in range(256)
        }
        # Sort undefined bytes last so that ``translate`` has no replacement for them and drops them.
        remapped = sorted(
            (c for c in char_map if char_map[c] != c), key=lambda c: not char_map[c]
        )
        text = F.decode(payload, _LATIN_1)
        return (
            F.translate(text, "".join(remapped), "".join(map(char_map.get, remapped)))
            if remapped
            else text
        )

    @F.arrow_udf("string")
    def decode_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if p is None else p.decode(codec, "ignore")
                for p in payloads.to_pylist()
            ],
            pa.string(),
        )

    return decode_batch(payload)


def _drop_invalid_bytes(payload: Column, pattern: str) -> Column:
    return F.encode(
        F.regexp_replace(F.decode(payload, _LATIN_1), pattern, "$1"), _LATIN_1
    )


def _is_single_byte(codec: str) -> bool:
    decoder = codecs.getincrementaldecoder(codec)
    return all(
        len(decoder("replace").decode(bytes([byte]))) == 1 for byte in range(256)
    )


def restrict_charset(text: ColumnOrName, charset: str) -> Column:
    """Drop characters that cannot be encoded in ``charset``. An unknown ``charset`` leaves the text unchanged."""
    text = as_column(text)
    codec = _resolve_codec_name(charset)
    if codec is None or codec.startswith("utf"):
        return text
    if _is_single_byte(codec):
        allowed_chars = bytes(range(256)).decode(codec, "ignore")
        # Java checks character class ranges sequentially, so test ASCII first as a fast path.
        ascii_ranges = character_ranges(filter(str.isascii, allowed_chars))
        return F.regexp_replace(
            text, f"[[^{ascii_ranges}]&&[^{character_ranges(allowed_chars)}]]", ""
        )

    @F.arrow_udf("string")
    def drop_unencodable(texts: pa.Array) -> pa.Array:
        return pa.array(
            (t and t.encode(codec, "ignore").decode(codec) for t in texts.to_pylist()),
            pa.string(),
        )

    return drop_unencodable(text)


def _resolve_codec_name(charset: str) -> str | None:
    """Return Python's canonical codec name for a text encoding, or ``None`` if it is unknown."""
    try:
        "".encode(charset)
    except LookupError:
        return None
    return codecs.lookup(charset).name
