"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulcro.functions.columns import ColumnOrName, as_column
from pulcro.llm.batches import lengths_to_offsets, find_run_offsets, iter_slices
from pulcro.llm.frames import unnest_rows, nest_rows
from pulcro.llm.workers import prepare_workers

UNDETERMINED = "und"

# The row index and hash bucket are packed into one 32-bit sort key.
_BUCKET_BITS = 18
_SLICE_ROWS = 1 << 13
_SLICE_BYTES = 1 << 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: language labels, their log priors, and a language-by-bucket matrix of log probabilities."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability, for up to a few thousand texts."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows, buckets, counts = count_ngrams(texts)
            log_likelihoods = [
                np.bincount(rows, log_probs[buckets] * counts, len(texts))
                for log_probs in self.log_probabilities
            ]
            # Each letter is counted once per n-gram length, so scale down to avoid overconfident posteriors.
            log_joint = (
                np.stack(log_likelihoods, axis=1) / _MAX_NGRAM_LENGTH + self.log_priors
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ][has_letters]
            scores[has_letters] = (
                1
                / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)[
                    has_letters
                ]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_docs: DataFrame,
    text: ColumnOrName = "text",
    label: ColumnOrName = "lang",
    *,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model from per-label n-gram counts, without sampling or truncating the texts.

    Rows are ignored if the label is null or the text is null or has no letters. Rows are not
    deduplicated. If no valid rows remain, the model has no languages. Counts are aggregated per
    partition and only totals by language and bucket are shuffled, so a dominant language does not
    cause skew. The model uses 1 MB per language. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    prepare_workers(labelled_docs.sparkSession)
    rows = labelled_docs.select(
        as_column(text).alias("text"), as_column(label).cast("string").alias("label")
    )
    rows = rows.where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    label_counts = dict(sorted(rows.groupBy("label").count().take(max_languages + 1)))
    if len(label_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    languages = tuple(label_counts)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(_NUM_BUCKETS, np.int64)
        )
        for batch in batches:
            for language in pc.unique(batch["label"]):
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for text_slice in iter_slices(texts, _SLICE_BYTES, _SLICE_ROWS):
                    np.add.at(totals[language.as_py()], *count_ngrams(text_slice)[1:])
        for language, bucket_counts in totals.items():
            buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * _NUM_BUCKETS + buckets,
                    "n": bucket_counts[buckets],
                }
            )

    sparse_counts = (
        rows.mapInArrow(count_partition_ngrams, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()

    # Skip buckets not observed in any language: they carry no signal, and smoothing them
    # would favour the language with the least training data.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    doc_counts = np.array(list(label_counts.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, from 0 to 1, to every row, based only on the text column.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken by language name in ascending order. Requires no shuffle.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_model.value.predict(text_slice)
                for text_slice in iter_slices(texts, _SLICE_BYTES, _SLICE_ROWS)
            ]
        )

    # Mark the UDF nondeterministic so that pushing down a filter on its result does not evaluate it twice.
    prediction = predict_language.asNondeterministic()(as_column(text))
    return unnest_rows(
        nest_rows(docs, guess=prediction),
        lang_pred=F.col("guess.lang_pred"),
        score=F.col("guess.score"),
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram counts as a sparse matrix in COO format: (rows, buckets, counts).

    Letters are lowercased. Text boundaries and runs of non-letters each become a single separator.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = _build_letter_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[starts] = True
    code_points = code_points[keep_mask]
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS,
        np.add.reduceat(keep_mask, starts, dtype=int),
    )

    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
        n_windows = len(code_points) - offset
        hashes = (hashes[:n_windows] + code_points[offset:]) * _HASH_MULTIPLIER
        keys.append(
            (row_bits[:n_windows] | hashes >> (32 - _BUCKET_BITS))[
                row_bits[:n_windows] == row_bits[offset:]
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(sorted_keys)
    distinct_keys = sorted_keys[run_offsets[:-1]].astype(np.int64)
    return (
        distinct_keys >> _BUCKET_BITS,
        distinct_keys & (_NUM_BUCKETS - 1),
        np.diff(run_offsets),
    )


@cache
def _build_letter_table() -> np.ndarray:
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ],
        np.uint32,
    )
