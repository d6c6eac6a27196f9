from collections import Counter, defaultdict
from datetime import date

import pytest

from tallymill.web import pages, queries, ranks, searches, traffic, visitors
from tallymill.web.schemas import DOCUMENTS_SCHEMA, RANKS_SCHEMA, VISITS_SCHEMA
from tallymill.web.sql import DATED, DAYS
from tallymill.web.unvisited import run_weblog_analysis
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    get_executed_plan,
    rows,
    run_sql,
    collect_shuffle_metrics,
    make_df,
    write_text_file,
    read_output_lines,
)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


def create_visits_df(spark, *visits):
    return make_df(spark, list(visits), VISITS_SCHEMA)


def test_weblog_job(spark, tmp_path, any_scale):
    matching_text = "a editors b oscillations c"
    documents = [
        f"u1|{matching_text}",
        f"u1|{matching_text}",
        f"u2|{matching_text}",
        f"u3|{matching_text}",
        f"u4|{matching_text[2:]}",
    ]
    documents.append("u5|a editors oscillations c")
    rank_lines = ["41|u1|None", "90|u2|8", "40|u3|9", "90|u4|1", "50|u5|2", "high|u5|2"]
    visits = [("u1", "2006-12-31"), ("u2", "2007-01-01"), ("u5", "2007-02-30")]
    write_text_file(tmp_path / "out/part-old", "stale")
    n_rejected = run_weblog_analysis(
        spark,
        write_text_file(tmp_path / "documents", *documents),
        write_text_file(tmp_path / "ranks", *rank_lines),
        write_text_file(
            tmp_path / "visits",
            *(f"ip|{url}|{day}|0.5|agent|XA|xa|None|3" for url, day in visits),
        ),
        f"{tmp_path}/out",
    )
    assert (
        sorted(read_output_lines(tmp_path / "out"))
        == ["41|u1|None", "41|u1|None", "50|u5|2"]
        and n_rejected == 1
    )


def test_page_summaries_take_ip_and_user_agent_from_same_visit(spark, tables):
    sql = f"""WITH {DAYS} SELECT url, count(*) AS visits, sum(ad_revenue) AS revenue,
        min(duration_s) AS min_duration, max(duration_s) AS max_duration,
        min(visit_day) AS first_day, max(visit_day) AS last_day FROM days GROUP BY url"""
    summaries = queries.page_summaries(spark, tables)
    assert_matches_sql(summaries.drop("source_ip", "user_agent"), sql, tables)
    input_rows = set(
        rows(run_sql("SELECT url, source_ip, user_agent FROM web_visits", tables))
    )
    assert set(rows(summaries.select("url", "source_ip", "user_agent"))) <= input_rows


def test_latest_visits_take_all_columns_from_same_input_row(spark, tables):
    sql = f"""WITH {DATED} SELECT url, visit_day, duration_s, source_ip FROM dated WHERE url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY visit_day DESC, duration_s DESC, source_ip) = 1"""
    latest = queries.latest_visits(spark, tables)
    assert_matches_sql(latest.drop("ad_revenue", "user_agent"), sql, tables)
    input_rows = run_sql(
        f"WITH {DATED} SELECT {', '.join(latest.columns)} FROM dated", tables
    )
    assert set(rows(latest)) <= set(rows(input_rows))


def test_visit_files_are_globally_sorted(spark, tables):
    sql = """SELECT row_number() OVER (ORDER BY url, visit_date, source_ip) AS row_no, url, visit_date, source_ip
        FROM web_visits"""
    result = queries.sorted_visit_files(spark, tables)
    assert_matches_sql(result.drop("file_no"), sql, tables)
    file_nos = [row.file_no for row in result.orderBy("row_no").collect()]
    assert file_nos == sorted(file_nos) and set(file_nos) == set(range(8))


def test_visit_buckets_are_balanced_with_one_bucket_per_url(spark, tables):
    result = queries.visit_buckets(spark, tables)
    assert_matches_sql(
        result.drop("bucket_no"),
        "SELECT url, count(*) AS n_rows FROM web_visits GROUP BY 1",
        tables,
    )
    bucket_sizes = Counter(row.bucket_no for row in result.collect())
    assert (
        set(bucket_sizes) == set(range(16))
        and max(bucket_sizes.values()) <= bucket_sizes.total() / 8
    )


def test_ranks_are_sorted_within_partitions(spark, tables):
    result = queries.locally_sorted_ranks(spark, tables)
    assert_matches_sql(result.drop("partition_no", "row_no"), "FROM web_ranks", tables)
    partitions = defaultdict(list)
    for row in result.orderBy("row_no").collect():
        sort_key = (
            row.page_rank is None,
            -(row.page_rank or 0),
            row.url is None,
            row.url or "",
        )
        partitions[row.partition_no].append(sort_key)
        assert row.row_no == len(partitions[row.partition_no])
    assert set(partitions) == set(range(8)) and all(
        keys == sorted(keys) for keys in partitions.values()
    )


def test_partition_profiles(spark, tables):
    sql = "SELECT sum(n)::BIGINT, count(*) FROM (SELECT count(*) AS n FROM web_visits GROUP BY country_code)"
    [(n_rows, n_keys)] = rows(run_sql(sql, tables))
    balanced = queries.rebalanced_visits(spark, tables)
    assert (
        "hashpartitioning(country_code" in get_executed_plan(balanced)
        and balanced.count() == 16
    )
    assert all(
        total == n_rows and abs(n - n_rows / 16) <= 16
        for _, n, total in balanced.collect()
    )
    skewed = rows(queries.country_layout_profile(spark, tables))
    assert len(skewed) == 64 and {row[3:] for row in skewed} == {(n_rows, n_keys)}
    assert (sum(row[1] for row in skewed), sum(row[2] for row in skewed)) == (
        n_rows,
        n_keys,
    )


def test_skewed_country_shuffle_uses_fewer_bytes_than_round_robin(spark, tmp_path):
    # Synthetic visits, 90% of them from a single country.
    spark.range(0, 40_000, 1, 2).selectExpr(
        "concat('192.0.2.', pmod(hash(id, 1), 250)) AS source_ip",
        "concat('http://site.example/', pmod(hash(id, 2), 2000)) AS url",
        "string(date_add('2006-01-01', pmod(hash(id, 3), 900))) AS visit_date",
        "pmod(hash(id, 4), 500) / 100 AS ad_revenue",
        "concat('Agent/', pmod(hash(id, 5), 90)) AS user_agent",
        "if(id % 10 = 0, concat('X', id % 7), 'XAA') AS country_code",
        "'qaa' AS language_code",
        "string(NULL) AS search_word",
        "pmod(hash(id, 6), 300) AS duration_s",
    ).write.parquet(str(tmp_path / "web_visits.parquet"))
    balanced = queries.rebalanced_visits(spark, str(tmp_path))
    shuffles = collect_shuffle_metrics(balanced)
    [country_bytes] = [
        n_bytes
        for partitioning, _, n_bytes in shuffles
        if "country_code" in partitioning
    ]
    [round_robin_bytes] = [
        n_bytes for partitioning, _, n_bytes in shuffles if "RoundRobin" in partitioning
    ]
    assert country_bytes < round_robin_bytes / 3
    assert all(
        total == 40_000 and abs(n - 2500) <= 16 for _, n, total in balanced.collect()
    )


def test_visitor_estimates_are_within_tolerance(spark):
    sql = f"""WITH {DATED} SELECT country_code, period, count(*), count(DISTINCT source_ip)
        FROM (SELECT *, unnest([visit_date[:4], 'all']) AS period FROM dated)
        WHERE source_ip IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL"""
    exact_rows = rows(run_sql(sql, data_dir("sf0.1")))
    for estimate, exact in zip(
        rows(queries.estimated_visitors(spark, data_dir("sf0.1"))),
        exact_rows,
        strict=True,
    ):
        assert (
            estimate[:3] == exact[:3]
            and abs(estimate[3] - exact[3]) <= 0.05 * exact[3] + 2
        )


def test_scan_prunes_unused_columns(spark, tables):
    assert "ReadSchema: struct<url:string,country_code:string>" in get_executed_plan(
        queries.top_pages_per_country(spark, tables)
    )


def test_cidr_filter_matches_only_canonical_ipv4_addresses_in_range(spark):
    matching_ips = ["10.16.0.0", "10.31.255.255", "192.0.2.7"]
    excluded_ips = [
        "10.15.255.255",
        "10.32.0.0",
        "10.016.0.1",
        "10.16.0.256",
        " 10.16.0.1",
        "10.16.0.1\n",
        "10.16.1",
    ]
    excluded_ips += [
        "10.16.0.١",
        "10.16.0.+1",
        "10.16.0.1/32",
        "10.16.0.1\0",
        "::ffff:10.16.0.1",
        "",
        None,
    ]
    visits = create_visits_df(
        spark, *({"source_ip": address} for address in matching_ips + excluded_ips)
    )
    result = visitors.filter_by_cidr_blocks(visits, ["10.16.0.0/12", "192.0.2.0/24"])
    assert sorted(row.source_ip for row in result.collect()) == matching_ips


def test_trimmed_mean_handles_ties_at_the_cutoff():
    assert pages.trimmed_mean(iter([(0, 3), (10, 16), (1000, 1)]), 20) == 150 / 16
    assert pages.trimmed_mean(iter([(1, 8), (100, 1)]), 9) == 12


def test_streaks_span_month_boundaries_and_exclude_single_days(spark):
    days = [
        "2008-02-28",
        "2008-02-29",
        "2008-02-29",
        "2008-03-01",
        "2008-03-03",
        "2008-3-4",
    ]
    visits = create_visits_df(
        spark, *({"url": url, "visit_date": day} for day in days for url in ("u", None))
    )
    assert rows(pages.find_visit_streaks(visits)) == [
        ("u", date(2008, 2, 28), date(2008, 3, 1), 3, 4)
    ]


def test_pages_with_equal_scores_do_not_dominate_each_other(spark, any_scale):
    pareto_front = [(5, "a", 1), (5, "b", 1), (3, "c", 9)]
    excluded = [(5, "d", 0), (4, "e", 1), (2, "f", 9), (9, None, 9), (None, "g", 99)]
    assert_rows_equal(
        ranks.find_pareto_optimal_pages(
            make_df(spark, pareto_front * 2 + excluded, RANKS_SCHEMA)
        ),
        pareto_front,
    )


def test_searches_match_whole_words_case_insensitively(spark, any_scale):
    terms = [f"w{i}" for i in range(20)]
    visits = create_visits_df(
        spark, *({"url": "u", "search_word": word} for word in [*terms, "W0", "", None])
    )
    documents = make_df(
        spark, [("u", "W0 w0 w1,"), ("u", "w0"), ("u", None)], DOCUMENTS_SCHEMA
    )
    expected = [("u", "w0", 4, 4, 6), *(("u", term, 2, 0, 0) for term in terms[1:])]
    assert_rows_equal(searches.match_searches(visits, documents), expected)


def test_match_searches_counts_billions_of_pairs_without_materializing_them(spark):
    visits = spark.range(60_000).selectExpr("'u' AS url", "string(id) AS search_word")
    documents = spark.range(60_000).selectExpr(
        "'u' AS url", "concat_ws(' ', id, id, 0) AS contents"
    )
    totals = searches.match_searches(visits, documents).groupBy().sum()
    assert rows(totals) == [(60_000**2, 119_999, 180_000)]


def test_empty_visits_return_no_totals_and_zero_filled_calendar(spark):
    assert rows(traffic.compute_visit_totals(create_visits_df(spark))) == []
    calendar = traffic.build_daily_calendar(
        create_visits_df(spark), "2008-02-29", "2008-03-01"
    )
    assert rows(calendar) == [
        (0, date(2008, 2, 29), 0, 0.0),
        (1, date(2008, 3, 1), 0, 0.0),
    ]


def test_distinct_visits_shuffles_fewer_bytes_than_builtin_distinct(spark, tables):
    [(_, n_rows, n_bytes)] = collect_shuffle_metrics(
        queries.distinct_visits(spark, tables)
    )
    [(_, baseline_rows, baseline_bytes)] = collect_shuffle_metrics(
        spark.read.parquet(f"{tables}/web_visits.parquet").distinct()
    )
    assert n_rows == baseline_rows and n_bytes < baseline_bytes


def test_distinct_visits_compares_every_column_exactly(spark, tmp_path):
    edge_cases = {
        "string": ["", "a", "A", "a ", "\u00e9", "e\u0301"],
        "double": [0.0, -0.0, float("nan")],
        "int": [0],
    }
    records = [
        {},
        *(
            {name: value}
            for name, dtype in create_visits_df(spark).dtypes
            for value in edge_cases[dtype]
        ),
    ]
    visits = create_visits_df(spark, *records * 3)
    visits.write.parquet(f"{tmp_path}/odd/web_visits.parquet")
    result = queries.distinct_visits(spark, f"{tmp_path}/odd")
    assert (
        result.dtypes == visits.dtypes and result.count() == len(records) - 1
    )  # 0.0 and -0.0 compare equal.
    assert sorted(map(repr, rows(result))) == sorted(map(repr, rows(visits.distinct())))
    create_visits_df(spark).write.parquet(f"{tmp_path}/empty/web_visits.parquet")
    assert queries.distinct_visits(spark, f"{tmp_path}/empty").isEmpty()


def test_rank_visit_pairs_preserves_nulls_and_newlines(spark, tmp_path):
    make_df(spark, [(41, "u", None), (1, None, 1)], RANKS_SCHEMA).write.parquet(
        f"{tmp_path}/web_ranks.parquet"
    )
    visits = create_visits_df(
        spark, {"url": "u", "source_ip": "a\nb", "duration_s": 9}, {"source_ip": "c"}
    )
    visits.write.parquet(f"{tmp_path}/web_visits.parquet")
    assert rows(queries.rank_visit_pairs(spark, str(tmp_path))) == [
        ("((41, u, None), (a\nb, None, 9))",)
    ]


def run_rank_visit_pairs(spark, base_dir, monkeypatch, rank_rows, visits):
    make_df(spark, rank_rows, RANKS_SCHEMA).write.parquet(
        f"{base_dir}/web_ranks.parquet"
    )
    create_visits_df(spark, *visits).write.parquet(f"{base_dir}/web_visits.parquet")
    monkeypatch.setattr(queries, "scratch_path", lambda *_: f"{base_dir}/out")
    return queries.rank_visit_pairs(spark, str(base_dir))


def test_rank_visit_pairs_does_not_recompute_shuffle_join(
    spark, tmp_path, monkeypatch, cluster_scale
):
    result = run_rank_visit_pairs(
        spark, tmp_path, monkeypatch, [(41, "u", 2)], [{"url": "u"}]
    )
    assert "Join" not in get_executed_plan(result)
    assert (
        [line for (line,) in rows(result)]
        == read_output_lines(tmp_path / "out")
        == ["((41, u, 2), (None, None, None))"]
    )


def test_rank_visit_pairs_handles_duplicates_nulls_and_hot_key(
    spark, tmp_path, monkeypatch, any_scale
):
    rank_rows = [
        (41, "u", None),
        (41, "u", None),
        (None, "", 1),
        (1, None, 1),
        (2, "unvisited", 2),
    ]
    visits = [{"url": "u", "duration_s": n % 7} for n in range(60)]
    visits += [
        {"url": "", "source_ip": "a\nb", "visit_date": ""},
        {"source_ip": "c"},
        {"url": "U"},
    ]
    expected = [f"((41, u, None), (None, None, {n % 7}))" for n in range(60)] * 2 + [
        "((None, , 1), (a\nb, , None))"
    ]
    assert_rows_equal(
        run_rank_visit_pairs(spark, tmp_path, monkeypatch, rank_rows, visits),
        zip(expected),
    )
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(
        "\n".join(expected).split("\n")
    )


@pytest.mark.parametrize(
    "visits", [[], [{"source_ip": "c"}]], ids=["no visits", "no urls"]
)
def test_rank_visit_pairs_is_empty_without_matches(
    spark, tmp_path, monkeypatch, any_scale, visits
):
    assert (
        rows(run_rank_visit_pairs(spark, tmp_path, monkeypatch, [(41, "u", 2)], visits))
        == []
    )
    assert read_output_lines(tmp_path / "out") == []


def test_weblog_job_parses_empty_numbers_as_null_and_filters_ranks_before_staging(
    spark, tmp_path, written
):
    documents_path = write_text_file(tmp_path / "documents", "u| editors oscillations ")
    ranks_path = write_text_file(tmp_path / "ranks", "41|u|", "|u|1", "40|u|1")
    visits_path = write_text_file(tmp_path / "visits", "|" * 8)
    assert (
        run_weblog_analysis(
            spark, documents_path, ranks_path, visits_path, f"{tmp_path}/out"
        )
        == 0
    )
    assert read_output_lines(tmp_path / "out") == ["41|u|None"]
    assert [table.n_rows for table in written if "page_rank" in table.df.columns] == [1]
