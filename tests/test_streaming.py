"""Test streaming jobs on synthetic input. Creating a new job instance on the same path simulates a restart."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.sources import store
from tallymill.streaming.arrivals import read_text_stream, read_file_stream
from tallymill.streaming.counts import HourlyTraffic, UrlCounts, WordCounts
from tallymill.streaming.item_pairs import FrequentPairs
from tallymill.streaming.orders import OrderRevenue
from tallymill.streaming.sessions import HostSessions
from tallymill.streaming.visits import DistinctVisits, UnvisitedPages
from tallymill.web.schemas import DOCUMENTS_SCHEMA, RANKS_SCHEMA
from tests.support import (
    LOG_START,
    assert_rows_equal,
    make_line_item,
    log_line,
    make_order_line,
    get_executed_plan,
    rows,
    make_df,
    write_text_file,
)

VISITS_SCHEMA = "source_ip string, url string, visit_date string"


class FileStreamSource:
    def __init__(self, spark, input_dir, schema=None):
        input_dir.mkdir()
        self.folder = input_dir
        self.numbers = itertools.count()
        path = str(input_dir)
        self.stream = (
            read_file_stream(spark, path, schema, "csv", 1)
            if schema
            else read_text_stream(spark, path, 1)
        )

    def deliver(self, *lines):
        write_text_file(self.folder / f"{next(self.numbers)}.txt", *lines)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def path(tmp_path):
    return f"{tmp_path}/job"


def timestamp_at(seconds):
    return LOG_START + timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "is_marker_written", [False, True], ids=["before the commit", "after the commit"]
)
def test_failed_batch_is_counted_exactly_once(
    spark, inbox, path, monkeypatch, is_marker_written
):
    def failing_create_marker(*args, original_create_marker=store.create_marker):
        if is_marker_written:
            original_create_marker(*args)
        raise RuntimeError("stopped for the test")

    UrlCounts(spark, path).catch_up(inbox.deliver(log_line(), "junk"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store, "create_marker", failing_create_marker)
        UrlCounts(spark, path).catch_up(inbox.deliver(log_line(), log_line(url="/b")))
    UrlCounts(spark, path).catch_up(inbox.deliver(log_line()))
    assert rows(UrlCounts(spark, path).result()) == [("/a", 3), ("/b", 1)]


def test_running_job_updates_result_after_each_batch(spark, inbox, path):
    job = WordCounts(spark, path)
    assert rows(job.result()) == []
    [query] = job.start(inbox.deliver("a A b"), every="0 seconds")
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [("a", 2, 1), ("b", 1, 1)]
    finally:
        query.stop()
    inbox.deliver("")
    job.catch_up(inbox.deliver("b", "c b"))
    assert rows(job.result()) == [("a", 2, 1), ("b", 3, 3), ("c", 1, 1)]


def test_very_late_event_updates_its_hourly_window(spark, inbox, path):
    HourlyTraffic(spark, path).catch_up(
        inbox.deliver(log_line(0), log_line(3600 * 500))
    )
    HourlyTraffic(spark, path).catch_up(
        inbox.deliver(log_line(3599, status=400).replace(" 10", " -"))
    )
    assert_rows_equal(
        HourlyTraffic(spark, path).result(),
        [(timestamp_at(0), 2, 1, 10), (timestamp_at(3600 * 500), 1, 0, 10)],
    )


def test_late_events_extend_and_merge_sessions(spark, inbox, path, any_scale):
    def run_batch(*seconds):
        job = HostSessions(spark, path)
        job.catch_up(inbox.deliver(*map(log_line, seconds)))
        return sorted(row[1:] for row in rows(job.result()))

    assert run_batch(2000, 5600, 9000) == [
        (timestamp_at(t), timestamp_at(t), 1) for t in (2000, 5600, 9000)
    ]
    assert run_batch(3800, 3800) == [
        (timestamp_at(2000), timestamp_at(5600), 4),
        (timestamp_at(9000), timestamp_at(9000), 1),
    ]
    assert run_batch(200, 2100, 10_801) == [
        (timestamp_at(200), timestamp_at(5600), 6),
        (timestamp_at(9000), timestamp_at(9000), 1),
        (timestamp_at(10_801), timestamp_at(10_801), 1),
    ]


def test_visits_are_deduplicated_across_restarts(spark, tmp_path, path):
    source = FileStreamSource(spark, tmp_path / "visits", VISITS_SCHEMA)
    DistinctVisits(spark, path).catch_up(
        source.deliver(*["i,u,2007-01-01"] * 3, ",u,2007-01-01", "i,u,2007-02-30")
    )
    DistinctVisits(spark, path).catch_up(
        source.deliver("i,u,2007-01-01", "i,u,2005-01-01")
    )
    assert rows(DistinctVisits(spark, path).result()) == [
        ("i", "u", date(2005, 1, 1)),
        ("i", "u", date(2007, 1, 1)),
    ]


def test_visited_pages_stay_excluded_across_restarts(spark, tmp_path, path):
    source = FileStreamSource(spark, tmp_path / "visits", VISITS_SCHEMA)
    documents = make_df(
        spark, [(url, " editors oscillations ") for url in "aabcd"], DOCUMENTS_SCHEMA
    )
    ranks = make_df(
        spark,
        [(41, "a", 1), (50, "a", 1), (60, "b", 1), (70, "c", 1), (40, "d", 1)],
        RANKS_SCHEMA,
    )

    def create_job():
        return UnvisitedPages(spark, path, documents, ranks)

    assert rows(create_job().result()) == [("a", 50), ("b", 60), ("c", 70)]
    for batch in (
        ["i,b,2007-05-05", "i,a,2006-12-31"],
        ["i,c,2007-01-01", "i,a,2007-13-01"],
        ["i,b,2007-05-05"],
    ):
        create_job().catch_up(source.deliver(*batch))
    assert rows(create_job().result()) == [("a", 50)]


def test_orders_and_line_items_join_regardless_of_arrival_order(spark, tmp_path, path):
    orders = FileStreamSource(spark, tmp_path / "orders")
    items = FileStreamSource(spark, tmp_path / "items")

    def create_job():
        return OrderRevenue(spark, path, "F", "1996-01-01", "1996-12-31")

    assert (
        create_job().catch_up(
            orders.deliver(make_order_line(1), "cut"),
            items.deliver(make_line_item(2, 5), make_line_item(3, 9)),
        )
        == 1
    )
    assert rows(create_job().result()) == []
    late_orders = orders.deliver(
        make_order_line(2), make_order_line(2), make_order_line(3, status="O")
    )
    assert (
        create_job().catch_up(
            late_orders,
            items.deliver(
                make_line_item(1, 0.1), make_line_item(1, 0.2), make_line_item(1, "N/A")
            ),
        )
        == 1
    )
    assert rows(create_job().result()) == [(1, 2, 0.3), (2, 2, 10.0)]
    reasons = create_job().rejected().select("input", "reason")
    assert rows(reasons) == [
        ("lineitem_tbl", "bad_value"),
        ("orders_tbl", "field_count"),
    ]


def test_frequent_pairs_are_exact_after_each_batch_as_item_support_changes(
    spark, tmp_path, path, any_scale
):
    source = FileStreamSource(spark, tmp_path / "till", "bid bigint, item bigint")
    rng = random.Random(9)
    baskets = defaultdict(set)
    for popular_items, n_baskets, n_rows in (
        ([1, 2, 3], 30, 90),
        ([4, 5, 1], 50, 150),
        ([5, 6], 120, 300),
        ([6], 9, 3),
    ):
        records = [
            (rng.randrange(n_baskets), rng.choice([*popular_items, rng.randrange(10)]))
            for _ in range(n_rows)
        ]
        job = FrequentPairs(spark, path, support=0.15)
        job.catch_up(
            source.deliver(*(f"{bid},{item}" for bid, item in records), "999,", ",1")
        )
        for bid, item in records:
            baskets[bid].add(item)
        pair_counts = Counter(
            pair
            for basket in baskets.values()
            for pair in itertools.combinations(sorted(basket), 2)
        )
        expected = [
            (*pair, n, n / len(baskets))
            for pair, n in pair_counts.items()
            if n >= len(baskets) * 0.15
        ]
        assert expected
        assert_rows_equal(job.result(), expected)


def test_small_late_batch_pushes_down_basket_range_filter(
    spark, tmp_path, path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "till", "bid bigint, item bigint")
    FrequentPairs(spark, path).catch_up(
        source.deliver(*(f"{bid},{bid % 2}" for bid in range(100)))
    )
    reads, original_read = [], store.TableStore.read

    def spy_read(table_store, name, *prefilter):
        table = original_read(table_store, name, *prefilter)
        reads.append((name, table))
        return table

    monkeypatch.setattr(store.TableStore, "read", spy_read)
    FrequentPairs(spark, path).catch_up(source.deliver("3,0", "96,1"))
    (members,) = [table for name, table in reads if name == "members"]
    assert {bid for bid, _ in rows(members)} == {
        3,
        96,
    } and "PushedFilters: [Or(" in get_executed_plan(members)
    assert rows(FrequentPairs(spark, path).result()) == [(0, 1, 2, 0.02)]
