"""Reports and exports over the ``web_documents``, ``web_ranks`` and ``web_visits`` tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.rendering import render_record
from tallymill.operators import partitioning
from tallymill.operators.aggregates import aggregate
from tallymill.operators.joins import anti_join, join_pairs, semi_join
from tallymill.operators.ordering import sort_partitions
from tallymill.operators.relational import union_all
from tallymill.plans.scratch import scratch_path
from tallymill.plans.sizing import measure_size
from tallymill.plans.snapshot import Snapshot
from tallymill.sources.delimited import read_delimited, write_delimited
from tallymill.sources.layouts import with_file_positions, write_buckets, write_sorted
from tallymill.sources.tables import read_table, write_table
from tallymill.sources.text import print_records, write_records
from tallymill.text.inverted_index import InvertedIndex
from tallymill.web import audience, pages, ranks, searches, traffic, unvisited, visitors
from tallymill.web.schemas import DOCUMENTS_SCHEMA, RANKS_SCHEMA, VISITS_SCHEMA


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_documents", DOCUMENTS_SCHEMA)


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_ranks", RANKS_SCHEMA)


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_visits", VISITS_SCHEMA)


def unvisited_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-ranking pages that contain "editors" and "oscillations" and had no visits in 2007."""
    return unvisited.find_unvisited_pages(
        _read_documents(spark, data_dir),
        _ranks(spark, data_dir),
        _read_visits(spark, data_dir),
    )


def visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum and min/max aggregates over all visits."""
    return traffic.compute_visit_totals(_read_visits(spark, data_dir))


def revenue_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad revenue per visitor network and year."""
    return traffic.compute_revenue_by_network(_read_visits(spark, data_dir))


def daily_visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits and revenue for every day from 2005 through 2009."""
    return traffic.build_daily_calendar(
        _read_visits(spark, data_dir), "2005-01-01", "2009-12-31"
    )


def top_pages_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most visited pages per country."""
    return traffic.get_top_pages_per_country(_read_visits(spark, data_dir))


def country_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit, duration and revenue statistics per country, with a grand total."""
    return audience.profile_countries(_read_visits(spark, data_dir))


def printed_audience(
    spark: SparkSession, data_dir: str, to_error: bool = False
) -> DataFrame:
    """Print the visit count and total duration per country and language, and return the printed lines."""
    report = Snapshot(audience.build_audience_report(_read_visits(spark, data_dir))).df
    print_records(report, to_error=to_error)
    return report.select(render_record(report).alias("rendered"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly cohort retention table and return it."""
    return audience.run_retention(
        spark, f"{data_dir}/web_visits.parquet", scratch_path(spark, "retention")
    )


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate visits across all columns."""
    visits = _read_visits(spark, data_dir)
    # distinct() uses an arbitrary column order in the shuffle. Rows compress better with
    # fixed-length strings first and the visitor columns adjacent.
    visitor_columns = ["country_code", "language_code", "user_agent", "source_ip"]
    grouped = visits.groupBy(
        "visit_date", *visitor_columns, "search_word", "url", "ad_revenue", "duration_s"
    )
    return grouped.count().select(visits.columns)


def page_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per page."""
    return pages.summarise_pages(_read_visits(spark, data_dir))


def latest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest visit for each page."""
    return pages.get_latest_visits(_read_visits(spark, data_dir))


def typical_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed mean visit duration per page."""
    return pages.compute_trimmed_mean_durations(_read_visits(spark, data_dir))


def visit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive days on which a page was visited."""
    return pages.find_visit_streaks(_read_visits(spark, data_dir))


def visitor_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each visitor's visits in order and add a running total of duration."""
    return visitors.build_visitor_histories(_read_visits(spark, data_dir))


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 visitors by revenue in 2007."""
    return visitors.get_top_visitors(
        _read_visits(spark, data_dir), _ranks(spark, data_dir), year=2007
    )


def returns_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that the same visitor revisited in the following year."""
    return visitors.find_return_visits(_read_visits(spark, data_dir))


def visits_from_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits from the blocks 10.16.0.0/12 and 192.0.2.0/24."""
    visits = partitioning.ensure_min_parallelism(
        _read_visits(spark, data_dir).select("source_ip", "url", "visit_date")
    )
    return visitors.filter_by_cidr_blocks(visits, ["10.16.0.0/12", "192.0.2.0/24"])


def visitor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity summary per visitor."""
    return visitors.summarise_visitor_activity(_read_visits(spark, data_dir))


def estimated_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per country and year, and estimate distinct visitors from the stored sketches."""
    sketches = visitors.build_visitor_sketches(_read_visits(spark, data_dir))
    return visitors.estimate_visitors(
        write_table(sketches, scratch_path(spark, "visitor-sketches"))
    )


def page_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the visits and ranks that match on normalised URL."""
    return ranks.aggregate_by_page_key(
        _read_visits(spark, data_dir), _ranks(spark, data_dir)
    )


def reconciled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ranks and visits by URL."""
    return ranks.reconcile_ranks_and_visits(
        _ranks(spark, data_dir), _read_visits(spark, data_dir)
    )


def crawled_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranks whose URL has a crawled document."""
    return semi_join(_ranks(spark, data_dir), _read_documents(spark, data_dir), "url")


def unranked_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits whose URL has no match in the ranks table."""
    visits = _read_visits(spark, data_dir).select("source_ip", "url", "visit_date")
    return anti_join(visits, _ranks(spark, data_dir), "url", 1)


def best_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages that are Pareto-optimal on rank and duration."""
    return ranks.find_pareto_optimal_pages(_ranks(spark, data_dir))


def search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a visited page contains the visit's search term."""
    return searches.match_searches(
        _read_visits(spark, data_dir),
        partitioning.ensure_min_parallelism(_read_documents(spark, data_dir)),
    )


def index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of the documents and return its entries."""
    return InvertedIndex.build(
        _read_documents(spark, data_dir), scratch_path(spark, "index")
    ).entries()


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and search it for pages containing both "editors" and "oscillations"."""
    index = InvertedIndex.build(
        _read_documents(spark, data_dir), scratch_path(spark, "index")
    )
    return index.search(["editors", "oscillations"])


def url_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the URLs of all three tables, keeping duplicates and tagging each with its source table."""
    origins = ["documents", "ranks", "visits"]
    tables = [
        read_table(spark, data_dir, f"web_{origin}", "url string") for origin in origins
    ]
    return union_all(
        *[
            df.select(F.lit(origin).alias("origin"), "url")
            for origin, df in zip(origins, tables)
        ]
    )


def rank_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ranks to visits on URL, export the pairs as nested tuple text, and return that text."""
    sized_ranks = measure_size(_ranks(spark, data_dir))
    visits = _read_visits(spark, data_dir)
    # Salting a hot key hashes entire rows, so Spark cannot prune unused columns automatically.
    pairs = join_pairs(
        sized_ranks,
        visits.select("source_ip", "url", "visit_date", "duration_s"),
        "url",
        "url",
    )
    pairs = pairs.withColumn(
        "second", F.struct("second.source_ip", "second.visit_date", "second.duration_s")
    )
    rendered = pairs.select(render_record(pairs).alias("rendered"))
    if not sized_ranks.fits_broadcast:
        # The result is used twice. A broadcast join is cheap to recompute, but a shuffle join is not.
        rendered = Snapshot(rendered).df
    write_records(rendered, scratch_path(spark, "rank-visit-pairs"))
    # Tuple text is not escaped, so a value containing a newline could not be read back from the files.
    return rendered


def reimported_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through comma-delimited text files."""
    output = scratch_path(spark, "documents")
    write_delimited(_read_documents(spark, data_dir).select("url", "contents"), output)
    return read_delimited(spark, output, DOCUMENTS_SCHEMA).accepted


def sorted_visit_files(
    spark: SparkSession, data_dir: str, n_files: int = 8
) -> DataFrame:
    """Write the visits sorted by URL, date and source IP, and return each row with its file position."""
    columns = ["url", "visit_date", "source_ip"]
    table = write_sorted(
        _read_visits(spark, data_dir).select(columns),
        scratch_path(spark, "sorted-visits"),
        [F.asc_nulls_last(column) for column in columns],
        n_files,
        tiebreak=F.col("_metadata.row_index"),
    )
    return with_file_positions(table)


def visit_buckets(spark: SparkSession, data_dir: str, n_buckets: int = 16) -> DataFrame:
    """Write the visits bucketed by URL, and return the row count per URL and bucket."""
    table = write_buckets(
        _read_visits(spark, data_dir),
        scratch_path(spark, "visit-buckets"),
        "url",
        n_buckets,
    )
    return aggregate(table, ["url", "bucket_no"], n_rows=F.count("*"))


def locally_sorted_ranks(
    spark: SparkSession, data_dir: str, n_partitions: int = 8
) -> DataFrame:
    """Rebalance the ranks and sort within each partition by descending page rank."""
    order = [F.desc_nulls_last("page_rank"), F.asc_nulls_last("url")]
    return sort_partitions(
        partitioning.rebalance(_ranks(spark, data_dir), n_partitions), order
    )


def rebalanced_visits(
    spark: SparkSession, data_dir: str, n_partitions: int = 16
) -> DataFrame:
    """Hash-partition the visits by country, rebalance them, and return the row count per partition."""
    by_country = partitioning.partition_by_hash(
        _read_visits(spark, data_dir), "country_code", n_partitions, packed=True
    )
    # Without the observations, Spark collapses consecutive repartitions and prunes the columns from the shuffle.
    by_country = by_country.observe(Observation(), F.expr("count(*) AS n_rows"))
    rebalanced = partitioning.rebalance(by_country, n_partitions).observe(
        Observation(), F.expr("bit_xor(xxhash64(*))")
    )
    return partitioning.count_per_partition(rebalanced, n_partitions)


def country_layout_profile(
    spark: SparkSession, data_dir: str, n_partitions: int = 64
) -> DataFrame:
    """Measure partition skew when the visits are partitioned by country."""
    return partitioning.profile_key_distribution(
        _read_visits(spark, data_dir), "country_code", n_partitions
    )
