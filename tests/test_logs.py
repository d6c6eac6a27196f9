"""Tests for access log processing. All log lines in this file are synthetic."""

import bisect
import itertools
import operator
import random
import zlib
from collections import Counter
from datetime import datetime, timedelta
from functools import reduce

import pytest

from tallymill.logs import queries
from tallymill.logs.checksum import compute_checksum
from tallymill.logs.estimates import estimate_frequent_urls
from tallymill.logs.loading import load_requests
from tallymill.logs.parsing import parse_requests
from tallymill.logs.sequences import (
    SEQUENCE_DIALECT,
    SEQUENCES_SCHEMA,
    mine_sequences,
    run_page_sequences,
)
from tallymill.logs.sessions import count_transitions, sessionize
from tallymill.logs.sql import LOADED_REQUESTS
from tallymill.logs.targets import count_routes, decode_paths, extract_query_parameters
from tallymill.logs.url_counts import (
    run_url_counts,
    run_url_counts_merge,
    read_url_counts,
)
from tallymill.plans.snapshot import Snapshot
from tallymill.sources import store
from tallymill.sources.delimited import read_delimited
from tests.support import (
    LOG_START,
    assert_rows_equal,
    data_dir,
    make_lines_df,
    log_line,
    rows,
    run_sql,
    settings,
    make_df,
    write_text_file,
    read_output_lines,
)


def timestamp_at(seconds):
    return LOG_START + timedelta(seconds=seconds)


def parse_valid_requests(spark, lines):
    return parse_requests(make_lines_df(spark, lines), carry=["line_id"]).accepted


def test_url_count_job_sorts_by_hits_descending_and_does_not_overwrite_output(
    spark, tmp_path
):
    lines = [log_line(url=url) for url in ("/b c", "/a", "/a?x=1")]
    log_path = write_text_file(
        tmp_path / "log",
        *lines,
        '"POST /a HTTP',
        'h - - "GET /no-protocol" 200 1',
        "junk",
        "",
    )
    run_url_counts(spark, log_path, f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        run_url_counts(spark, log_path, f"{tmp_path}/out")
    assert read_output_lines(tmp_path / "out") == ["(/a,2)", "(/a?x=1,1)", "(/b c,1)"]


def test_timestamps_are_parsed_to_utc_regardless_of_session_time_zone(spark):
    lines = [
        'h[1] - - [01/Mar/2011:02:00:00 +0530] "GET /a" 1 HTTP/1.1" 404 999999999999',
        'h u v [29/Feb/2012:23:59:59 -1800] "" 007 -',
        'h - - [31/Dec/1969:23:59:59 -0000] "-" 200 0',
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        assert rows(parse_valid_requests(spark, lines)) == [
            (0, "h[1]", datetime(2011, 2, 28, 20, 30), '/a" 1', 404, 999_999_999_999),
            (1, "h", datetime(2012, 3, 1, 17, 59, 59), None, 7, None),
            (2, "h", datetime(1969, 12, 31, 23, 59, 59), None, 200, 0),
        ]


def test_load_partitions_by_day_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = log_line()
    corruptions = [
        ("22/Feb", "29/Feb"),
        ("22/Feb", "00/Feb"),
        ("Feb", "Foo"),
        ("2011", "0000"),
        (":00:00:00", ":24:00:00"),
        (":00:00:00", ":00:00:60"),
        ("+0000", "+1801"),
        ("+0000", "+0060"),
        (" 200 ", " 20 "),
        (" 10", " 1234567890123"),
        (" 10", " 10 "),
        ("- -", "-"),
    ]
    malformed_lines = [
        "",
        *(valid_line.replace(*corruption) for corruption in corruptions),
    ]
    paths = f"{tmp_path}/table", f"{tmp_path}/quarantine"
    load_requests(make_lines_df(spark, [log_line(10**6), "old"]), *paths)
    result = load_requests(
        make_lines_df(
            spark, [*malformed_lines, valid_line, valid_line.replace("+0000", "+0001")]
        ),
        *paths,
    )
    assert (result.rows.count(), result.n_rejected) == (2, len(malformed_lines))
    assert sorted(
        partition.name for partition in (tmp_path / "table").glob("day=*")
    ) == ["day=2011-02-21", "day=2011-02-22"]
    assert_rows_equal(
        spark.read.parquet(paths[1]).select("line_id", "line"),
        enumerate(malformed_lines),
    )


def test_sessionize_splits_on_gaps_over_30_minutes(spark):
    line_without_url = log_line(5401).replace(" HTTP/1.1", "").replace(" 10", " -")
    lines = [
        log_line(3600, "/y"),
        log_line(3600, "/x"),
        log_line(0, "/in"),
        log_line(1800),
        line_without_url,
    ]
    assert rows(
        sessionize(parse_valid_requests(spark, [*lines, log_line(1, host="other")]))
    ) == [
        ("h", timestamp_at(0), timestamp_at(3600), 4, 40, "/in", "/x"),
        ("h", timestamp_at(5401), timestamp_at(5401), 1, 0, None, None),
        ("other", timestamp_at(1), timestamp_at(1), 1, 10, "/a", "/a"),
    ]


def test_count_transitions_with_skewed_host(spark, any_scale):
    lines = [log_line(i // 7, f"/{i % 3}") for i in range(91)]
    lines += [
        log_line(12 + 1800, "/0"),
        log_line(12 + 3601, "/late"),
        log_line(5, "/alone", host="other"),
    ]
    expected = [
        ("/0", "/0", 1, 1 / 31),
        ("/0", "/1", 30, 30 / 31),
        ("/1", "/2", 30, 1.0),
        ("/2", "/0", 30, 1.0),
    ]
    assert_rows_equal(count_transitions(parse_valid_requests(spark, lines)), expected)


def test_merge_skips_processed_files_and_recovers_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    logs_path = f"{tmp_path}/logs"
    counts_path = f"{tmp_path}/counts"
    write_text_file(tmp_path / "logs/1.log", log_line(), log_line())
    write_text_file(tmp_path / "logs/without-urls.log", "junk")
    assert run_url_counts_merge(spark, logs_path, counts_path) == 2

    write_text_file(tmp_path / "logs/2.log", log_line(), log_line(url="/b"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "create_marker", lambda *_: 1 / 0)
        run_url_counts_merge(spark, logs_path, counts_path)
    assert rows(read_url_counts(spark, counts_path)) == [("/a", 2, 1)]

    assert [run_url_counts_merge(spark, logs_path, counts_path) for _ in range(2)] == [
        1,
        0,
    ]
    assert rows(read_url_counts(spark, counts_path)) == [("/a", 3, 2), ("/b", 1, 1)]


def test_merge_counts_files_with_same_name_in_different_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallymill.logs.url_counts._FILES_PER_COMMIT", 2)
    for server in "a", "b", "c d", "e":
        write_text_file(tmp_path / "logs" / server / "access.log", log_line())
    input_globs = [f"{tmp_path}/logs/{server_pattern}" for server_pattern in "a**"]
    assert [
        run_url_counts_merge(spark, input_glob, f"{tmp_path}/counts")
        for input_glob in input_globs
    ] == [1, 3, 0]
    assert rows(read_url_counts(spark, f"{tmp_path}/counts")) == [("/a", 4, 4)]


def test_parse_requests_accepts_unicode_line_separators(spark):
    lines_df = make_lines_df(
        spark, [log_line(url=f"/a{separator}b") for separator in "\x85\u2028\u2029"]
    )
    assert parse_requests(lines_df).accepted.count() == 3


def test_page_sequences_match_brute_force(spark, tmp_path, any_scale):
    rng = random.Random(3)
    sessions = [rng.choices("aabcd", k=rng.randint(1, 7)) for _ in range(40)]
    lines = [
        log_line(
            9000 * (session_id % 4) + 1800 * (step // 2),
            f"/{page}",
            f"h{session_id // 4}",
        )
        for session_id, pages in enumerate(sessions)
        for step, page in enumerate(pages)
    ]
    session_subsequences = [
        {s for n in range(1, 8) for s in itertools.combinations(pages, n)}
        for pages in sessions
    ]
    support_counts = Counter(itertools.chain(*session_subsequences))
    expected = [
        ("\n".join(f"/{page}" for page in s), len(s), n, n / 40)
        for s, n in support_counts.items()
        if n >= 40 * 0.15
    ]
    line_without_url = log_line(7200, host="h0").replace(" HTTP/1.1", "")
    run_page_sequences(
        spark,
        write_text_file(tmp_path / "log", "junk", line_without_url, *lines),
        f"{tmp_path}/out",
        0.15,
    )
    assert_rows_equal(
        read_delimited(
            spark, f"{tmp_path}/out", SEQUENCES_SCHEMA, SEQUENCE_DIALECT
        ).strict(),
        expected,
    )


def create_requests_df(spark, records):
    return make_df(
        spark,
        records,
        "host string, requested_at timestamp, line_id bigint, url string",
    )


def test_page_sequences_do_not_rescan_requests_for_each_length(spark, monkeypatch):
    snapshot_files = []
    read_counts = Counter()
    original_init = Snapshot.__init__

    def spy_init(snapshot, df, **metrics):
        read_counts.update(df.inputFiles())
        original_init(snapshot, df, **metrics)
        snapshot_files.extend(snapshot.df.inputFiles() if snapshot.n_rows else [])

    monkeypatch.setattr(Snapshot, "__init__", spy_init)
    records = [
        (f"h{n}", timestamp_at(step), step, url)
        for n in range(10)
        for step, url in enumerate([*"abcde", f"rare{n}"])
    ]
    assert mine_sequences(create_requests_df(spark, records), 0.5).count() == 2**5 - 1
    assert max(read_counts[file] for file in snapshot_files) <= 3


def test_page_sequences_handle_nulls_duplicate_ids_and_revisits_across_blocks(
    spark, any_scale
):
    duplicate_ids = [
        ("h1", timestamp_at(0), 1, "a"),
        ("h1", timestamp_at(0), 1, "a"),
        ("h1", timestamp_at(0), 1, "b"),
    ]
    null_id_first = [
        ("h2", timestamp_at(0), 2, "a"),
        ("h2", timestamp_at(0), None, "b"),
    ]
    rare_page_session = [
        ("h3", timestamp_at(0), 3, "a"),
        ("h3", timestamp_at(1800), 4, "rare"),
        ("h3", timestamp_at(3600), 5, "b"),
    ]
    revisits = [
        (host, timestamp_at(step), step, url)
        for host in ("h4", "h5")
        for step, url in enumerate("aaba")
    ]
    incomplete = [
        (None, timestamp_at(0), 6, "a"),
        ("h6", None, 7, "a"),
        ("h7", timestamp_at(0), 8, None),
    ]
    requests_df = create_requests_df(
        spark, duplicate_ids + null_id_first + rare_page_session + revisits + incomplete
    )
    support_counts = {
        "a": 5,
        "b": 5,
        "aa": 2,
        "ab": 3,
        "ba": 3,
        "aaa": 2,
        "aab": 2,
        "aba": 2,
        "aaba": 2,
    }
    expected = [
        ("\n".join(urls), len(urls), n, n / 7) for urls, n in support_counts.items()
    ]
    assert_rows_equal(mine_sequences(requests_df.repartition(4), 0.25), expected)
    assert (
        mine_sequences(requests_df, 1.5).isEmpty()
        and mine_sequences(create_requests_df(spark, [])).isEmpty()
    )


def test_extracts_paths_routes_and_query_parameters(spark):
    urls = ["/a%2520b+%zz%4?x", "/%C3%a9/12?a=1&&a=&b&=c=d?", "/%ff/٣7"]
    lines_df = make_lines_df(spark, [*(log_line(url=url) for url in urls), "junk?a=b"])
    assert rows(decode_paths(lines_df)) == [
        (0, "/a%2520b+%zz%4", "/a%20b+%zz%4"),
        (1, "/%C3%a9/12", "/é/12"),
        (2, "/%ff/٣7", None),
        (3, None, None),
    ]
    assert {row.route for row in count_routes(lines_df).collect()} == {
        "/a%#b+%zz%#",
        "/%C#%a#/#",
        "/%ff/٣#",
    }
    expected = [
        (0, 1, "x", None),
        (1, 1, "a", "1"),
        (1, 2, "a", ""),
        (1, 3, "b", None),
        (1, 4, "", "c=d?"),
    ]
    assert rows(extract_query_parameters(lines_df)) == expected


def test_checksum(spark):
    assert rows(compute_checksum(make_lines_df(spark, ["123456789"]))) == [
        (1, 9, 3421780262, 3421780262)
    ]
    assert rows(compute_checksum(make_lines_df(spark, []))) == []
    lines = [
        line.encode()
        for (line,) in rows(run_sql("SELECT line FROM access_log", data_dir("sf0.01")))
    ]
    checksums = list(map(zlib.crc32, lines))
    expected = (
        len(lines),
        sum(map(len, lines)),
        reduce(operator.xor, checksums),
        sum(checksums) % 2**32,
    )
    assert rows(queries.log_checksum(spark, data_dir("sf0.01"))) == [expected]


def test_preview_returns_distinct_input_rows(spark):
    preview_rows = rows(queries.preview(spark, data_dir("sf0.001")))
    assert len(set(preview_rows)) == 100 and set(preview_rows) <= set(
        rows(run_sql("FROM access_log", data_dir("sf0.001")))
    )


def test_finds_heavy_hitters_when_url_cardinality_far_exceeds_counters(spark):
    url_expr = """CASE WHEN id % 500 = 0 THEN 'edge' WHEN id % 1100 = 1 THEN 'light'
                  WHEN id % 4 = 2 THEN 'top' ELSE string(id) END"""
    lines_df = spark.range(400_000).selectExpr(
        f"'\"GET ' || {url_expr} || ' HTTP' AS line"
    )
    estimates = {row.url: row for row in estimate_frequent_urls(lines_df).collect()}
    assert set(estimates) == {"edge", "top"} and estimates["top"].total_hits == 400_000
    assert (
        abs(estimates["edge"].estimated_hits - 800) <= 400
        and abs(estimates["top"].estimated_hits - 100_000) <= 400
    )
    assert estimate_frequent_urls(make_lines_df(spark, ["junk"])).collect() == []


def test_response_size_percentiles_are_within_rank_error_bound(spark):
    sql = f"SELECT status, list(n_bytes ORDER BY n_bytes) FROM ({LOADED_REQUESTS}) WHERE n_bytes >= 0 GROUP BY 1"
    sizes_by_status = dict(rows(run_sql(sql, data_dir("sf0.1"))))
    actual = rows(queries.response_size_percentiles(spark, data_dir("sf0.1")))
    assert {row[:2] for row in actual} == {
        (status, p) for status in sizes_by_status for p in (50, 90, 99)
    }
    for status, percentile, n, n_bytes in actual:
        assert n == len(sizes_by_status[status]) and n_bytes in sizes_by_status[status]
        assert (
            bisect.bisect_left(sizes_by_status[status], n_bytes)
            <= (percentile / 100 + 0.002) * n + 1
        )
        assert (
            bisect.bisect_right(sizes_by_status[status], n_bytes)
            >= (percentile / 100 - 0.002) * n - 1
        )
