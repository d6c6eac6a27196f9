"""Corpus preprocessing pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
Every stage except the last preserves the columns of ``docs``. Each stage's output is written as
Parquet to shared storage before the next stage reads it, so losing an executor requires
recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.bpe import encode_texts
from tallymill.llm.columns import limit_arrow_batch_size
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.language import fit_language_model, filter_by_language
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.queries import load_word_codec
from tallymill.llm.secret_examples import generate_synthetic_findings
from tallymill.llm.secret_scan import fit_forest, redact_secrets
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop documents in no known language.

    Texts that are null, empty or contain no letters are dropped. A null label alone does not cause
    a document to be dropped, and labels are not modified.
    """
    limit_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates (5-word shingles, similarity >= 0.8), keeping the smallest id in each cluster.

    Exact duplicate rows are reduced to one. Texts with no words never match another text and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages. Null texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. All rows and null texts are preserved."""
    redacted = redact_secrets(
        docs, fit_forest(generate_synthetic_findings(spark)), path="source"
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, lang, source, n_tokens, token_ids`` for every row. Null or empty texts have no tokens."""
    limit_arrow_batch_size(spark)
    return encode_texts(docs, load_word_codec()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    snapshot = None
    for _, stage in STAGES:
        result = Snapshot(stage(spark, docs, sf_dir))
        snapshot = snapshot.replaced_by(result) if snapshot else result
        docs = snapshot.df
    return docs
