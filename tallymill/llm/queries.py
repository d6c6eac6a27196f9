"""Queries that run each operator on its full table in a data directory and return one summary row per input row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe import BytePairCodec, encode_texts
from tallymill.llm.decontamination import find_contamination
from tallymill.llm.embeddings import group_similar_vectors
from tallymill.llm.extraction import extract_main_text
from tallymill.llm.language import fit_language_model, identify_languages
from tallymill.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.secret_examples import generate_synthetic_findings
from tallymill.llm.secret_scan import fit_forest, scan_secrets
from tallymill.sources.tables import read_table


def load_word_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the lowercasing word BPE codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, along with its redacted text."""
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"),
        fit_forest(generate_synthetic_findings(spark)),
        path="source",
    )
    return scanned.selectExpr(
        "doc_id",
        "n_candidates",
        "bigint(size(findings)) AS n_secrets",
        "findings",
        "redacted",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "has_template"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = F.expr("int(score >= 0.7) AS predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        load_word_codec(tokenizer_dir),
        round_trip=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9 and its near-duplicate group."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.8 on 4-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, with a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")
