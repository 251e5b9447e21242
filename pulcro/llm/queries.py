"""End-to-end jobs over a directory of corpus tables. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulcro.llm.chosen_path import cluster_by_jaccard
from pulcro.llm.credentials import STRONG_PATTERNS, scan_secrets
from pulcro.llm.host_paths import extract_main_text
from pulcro.llm.language import fit_language_model, identify_language
from pulcro.llm.packing import chunk_documents, pack_chunks
from pulcro.llm.projection_passes import find_near_duplicate_vectors
from pulcro.llm.sentence_pieces import encode_pieces
from pulcro.llm.tables import read_corpus
from pulcro.session import ensure_min_partitions


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count, component and keep flag, at a cosine similarity of 0.98 within its label."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids, including the EOS id, and of the decoded text.

    ``n_source_bytes`` is the end offset of the last token in the source text.
    """
    docs = ensure_min_partitions(read_corpus(spark, data_dir).select("doc_id", "text"))
    encoded = docs.select(
        "doc_id", encode_pieces("text", add_end=True, round_trip=True).alias("pieces")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(pieces.ids)) AS n_tokens",
        "sha2(array_join(CAST(pieces.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(pieces.decoded, 256) AS decoded_sha256",
        "bigint(element_at(pieces.ends, -1)) AS n_source_bytes",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        ensure_min_partitions(read_corpus(spark, data_dir, "pages"))
    )
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_consensus"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens and return the position of each chunk."""
    return pack_chunks(
        chunk_documents(
            ensure_min_partitions(read_corpus(spark, data_dir).select("doc_id", "text"))
        )
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, plus all spans as ``kind:start:end``.

    A strong finding spans its whole match, so an assignment starts at its keyword. A weak one spans its value.
    """

    def adjust_start(span: Column) -> Column:
        start = F.when(span["strong"], span["match_start"]).otherwise(span["start"])
        return span.withField("start", start)

    def format_spans(spans: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(spans, adjust_start))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scan_secrets(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count_findings(pattern.name) for pattern in STRONG_PATTERNS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["strong"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents.

    The other 20%, chosen by the CRC-32 of the id, are ``held_out`` for evaluation. Null ids are held out.
    """
    docs = ensure_min_partitions(
        read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    )
    docs = docs.withColumn(
        "held_out", F.expr("nvl(crc32(string(doc_id)) % 5 = 0, true)")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at a Jaccard similarity of 0.8 on five-word shingles."""
    return cluster_by_jaccard(
        ensure_min_partitions(read_corpus(spark, data_dir).select("doc_id", "text"))
    ).drop("text_hash")
