"""An inverted index from words to pages, for keyword search without rescanning the documents.

The index consists of two tables: postings (``word, url, occurrences``) and a lexicon (``word, n_urls``).
Postings are hash-partitioned by word and both tables are sorted by word, so a search reads one
partition per word and skips most of the data in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import words
from tallymill.operators.joins import lookup_join
from tallymill.operators.partitioning import hash_bucket
from tallymill.plans.sizing import measure_size
from tallymill.sources.layouts import write_buckets
from tallymill.sources.tables import write_table

_POSTINGS_SCHEMA = "word string, url string, occurrences bigint, bucket_no int"
_LEXICON_SCHEMA = "word string, n_urls bigint, n_buckets int"


@dataclass(frozen=True)
class InvertedIndex:
    """An inverted index stored as Parquet tables."""

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        n_buckets: int = 16,
        *,
        overwrite: bool = False,
    ) -> InvertedIndex:
        """Index ``url, contents`` rows. Duplicate rows count once; all distinct contents of a URL are indexed."""
        pages = documents.select("url", "contents").dropna().distinct()
        counts = pages.select(
            F.explode(words("contents")).alias("word"), "url"
        ).groupBy("word", "url")
        counts = counts.agg(F.expr("count(*) AS occurrences"))
        postings = write_buckets(
            counts,
            f"{path}/postings",
            "word",
            n_buckets,
            sort_by_key=True,
            overwrite=overwrite,
        )
        lexicon = (
            postings.groupBy("word")
            .agg(F.expr("count(*) AS n_urls"))
            .sortWithinPartitions("word")
        )
        lexicon = lexicon.withColumn("n_buckets", F.lit(n_buckets))
        return cls(
            postings, write_table(lexicon, f"{path}/lexicon", overwrite=overwrite)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> InvertedIndex:
        """Load the index that ``build`` wrote to ``path``."""
        return cls(
            spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings"),
            spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon"),
        )

    def entries(self) -> DataFrame:
        """Return ``word, url, occurrences, n_urls`` for the whole index."""
        return lookup_join(
            self.postings.drop("bucket_no"),
            measure_size(self.lexicon.select("word", "n_urls")),
            "word",
        )

    def postings_of(self, search_words: Sequence[str]) -> DataFrame:
        """Return ``word, url, occurrences`` for the given words, reading only their partitions."""
        bucket_config = self.lexicon.select("n_buckets").first()
        normalized_words = [word.lower() for word in search_words]
        buckets = (
            [
                hash_bucket([F.lit(word)], bucket_config.n_buckets)
                for word in normalized_words
            ]
            if bucket_config
            else []
        )
        return self.postings.where(
            F.col("bucket_no").isin(buckets) & F.col("word").isin(normalized_words)
        ).drop("bucket_no")

    def search(self, search_words: Sequence[str]) -> DataFrame:
        """Return ``url, occurrences`` for the pages that contain all the given words."""
        matches = self.postings_of(search_words).groupBy("url")
        matches = matches.agg(
            F.expr("count(*) AS n_words"), F.expr("sum(occurrences) AS occurrences")
        )
        return matches.where(
            F.col("n_words") == len({word.lower() for word in search_words})
        ).drop("n_words")
