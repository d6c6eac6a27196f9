"""Synthetic text generators and brute-force reference helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for two synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pa vi du".split(),
    "bb": "sch ung ber ein ach zw öl pf icht erz".split(),
}


def generate_words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(generate_words(seed, count, language))


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id bigint, text string")


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[key])


def reference_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
