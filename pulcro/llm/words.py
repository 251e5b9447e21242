"""Vectorized word hashing and shingling for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pulcro.llm.batches import lengths_to_offsets, iter_slices, split

SLICE_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def tokenize_and_hash(
    texts: pa.Array, strip_chars: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on whitespace and return the hashes of the lowercased words, with each text's offsets.

    ``strip_chars`` are trimmed from both ends of each word, and words left empty are dropped.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), strip_chars)
    indices = encoded.indices.to_numpy()
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[indices]
    return (
        hash_strings(normalized)[indices[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one element."""
    return hashes * _GOLDEN + next_values


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects all output bits."""
    hashes = (hashes ^ hashes >> 30) * _FIRST
    hashes = (hashes ^ hashes >> 27) * _SECOND
    return hashes ^ hashes >> 31


def sort_and_mark_distinct(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each list in place and return a mask of each value's first occurrence within its list."""
    for sublist in split(values, offsets):
        sublist.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the set offsets.

    A text with fewer than ``width`` words yields one shingle of all its words; a text without words yields none.
    """
    sets = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for chunk in iter_slices(texts, SLICE_BYTES):
        word_hashes, word_offsets = tokenize_and_hash(chunk)
        n_words = np.diff(word_offsets)
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            window_hashes = extend_hashes(
                window_hashes, padded[shift : shift + len(window_hashes)]
            )
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        offsets = lengths_to_offsets(n_shingles)
        shifts = np.repeat(
            word_offsets[:-1] + np.arange(len(chunk)) * (width - 1) - offsets[:-1],
            n_shingles,
        )
        shingles = mix_hash_bits(window_hashes[shifts + np.arange(offsets[-1])])
        is_first = sort_and_mark_distinct(shingles, offsets)
        sets.append(shingles[is_first])
        sizes.append(np.diff(lengths_to_offsets(is_first)[offsets]))
    return np.concatenate(sets), lengths_to_offsets(np.concatenate(sizes))
