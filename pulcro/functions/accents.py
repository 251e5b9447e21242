"""Accent removal in the JVM: canonical decomposition (NFD) without the non-spacing marks.

Spark has no Unicode normalizer, so the lookup tables are derived from Python's Unicode data.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.functions.columns import character_ranges

# Hangul syllables decompose algorithmically into a leading consonant, a vowel and an optional trailing consonant.
_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TAILS = range(0x11A8, 0x11C3)

# These ranges cover all other decomposable characters and non-spacing marks.
_OTHER_CODE_POINTS = (
    range(0x80, _SYLLABLES.start),
    range(0xF900, 0x30000),
    range(0xE0000, 0xE1000),
)


def remove_diacritics(text: str) -> str:
    """Normalize ``text`` to NFD and drop non-spacing marks. Used to build the lookup tables."""
    return "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"
    )


def drop_accents(text: Column) -> Column:
    """Remove accents and non-spacing marks: ``ñ`` becomes ``n``, while ``ß`` and ``ø`` are unchanged.

    Characters that expand to multiple base characters are handled by :func:`decompose_characters`.
    """
    replacements = {
        old: new for old, new in _build_replacement_map().items() if len(new) == 1
    }
    deletions = [old for old, new in _build_replacement_map().items() if not new]
    return F.translate(
        text, "".join([*replacements, *deletions]), "".join(replacements.values())
    )


def decompose_characters(text: Column) -> Column:
    """Decompose characters that expand to multiple base characters (only Hangul and a few other scripts)."""
    fast_path_pattern, decompose_sql = _build_decomposition_patterns()
    decomposed = F.array_join(
        F.call_function("transform", F.split(text, ""), F.expr(decompose_sql)), ""
    )
    return F.when(text.rlike(fast_path_pattern), text).otherwise(decomposed)


@cache
def _build_replacement_map() -> dict[str, str]:
    candidates = (
        c
        for c in map(chr, chain(*_OTHER_CODE_POINTS))
        if unicodedata.decomposition(c) or unicodedata.category(c) == "Mn"
    )
    return {
        c: normalized for c in candidates if (normalized := remove_diacritics(c)) != c
    }


@cache
def _build_decomposition_patterns() -> tuple[str, str]:
    decompositions = {
        old: new for old, new in _build_replacement_map().items() if len(new) > 1
    }
    char_ranges = character_ranges(
        [*decompositions, *map(chr, _SYLLABLES)], bridge=0x1000
    )
    leads, vowels, tails = (
        "".join(map(chr, code_points)) for code_points in (_LEADS, _VOWELS, _TAILS)
    )
    index = f"(ascii(letter) - {_SYLLABLES.start})"
    tail_count = len(tails) + 1
    source_chars = "".join(decompositions)
    replacements = ",".join(decompositions.values())
    decompose_sql = f"""letter -> CASE
        WHEN {index} >= 0 AND {index} < {len(_SYLLABLES)} THEN concat(
            substr('{leads}', 1 + {index} div {tail_count * len(vowels)}, 1),
            substr('{vowels}', 1 + {index} div {tail_count} % {len(vowels)}, 1),
            trim(substr(' {tails}', 1 + {index} % {tail_count}, 1)))
        WHEN contains('{source_chars}', letter) THEN split_part('{replacements}', ',', instr('{source_chars}', letter))
        ELSE letter END"""
    return rf"\A[^{char_ranges}]*+\z", decompose_sql
