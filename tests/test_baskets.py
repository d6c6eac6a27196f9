import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.baskets import grouping, mining, queries
from tallymill.baskets.candidates import join_candidates, prune_candidates
from tallymill.baskets.containment import containment_join, support_of_sets
from tallymill.baskets.drill_down import drill_down, most_common_items
from tallymill.baskets.mining import closed_itemsets, estimate_itemsets, mine_itemsets
from tallymill.baskets.missing_item import MissingItemModel
from tallymill.baskets.neighbours import item_neighbours
from tallymill.baskets.report import run_mining
from tallymill.baskets.rules import recommend, single_item_rules
from tallymill.baskets.segments import SegmentModel
from tallymill.sources.quarantine import BadLineError
from tallymill.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    data_dir,
    rows,
    run_sql,
    make_df,
    write_text_file,
    read_output_lines,
)


def generate_baskets(seed, n_baskets, n_items, max_size):
    rng = random.Random(seed)
    weights = [1 / (item + 1) for item in range(n_items)]
    return [
        set(rng.choices(range(n_items), weights, k=rng.randint(1, max_size)))
        for _ in range(n_baskets)
    ]


def make_baskets_df(spark, baskets, id_column="bid"):
    """Create a DataFrame with one row per basket item, plus duplicate rows and rows with nulls."""
    valid_rows = [(bid, item) for bid, items in enumerate(baskets) for item in items]
    null_rows = [(None, 0), (0, None), (-1, None), (None, None)]
    return make_df(
        spark,
        valid_rows + valid_rows[::7] + null_rows,
        f"{id_column} bigint, item bigint",
    )


def brute_force_itemsets(baskets, min_support):
    counts = Counter(
        subset
        for b in baskets
        for size in range(len(b))
        for subset in itertools.combinations(sorted(b), size + 1)
    )
    return {
        subset: n for subset, n in counts.items() if n >= len(baskets) * min_support
    }


@pytest.fixture(scope="module")
def sample_baskets():
    sql = "SELECT bid, list(item) FROM basket_items WHERE bid IS NOT NULL AND item IS NOT NULL GROUP BY bid"
    return {bid: set(items) for bid, items in rows(run_sql(sql, data_dir("sf0.01")))}


def test_mining_job_writes_itemset_and_rule_reports(spark, tmp_path):
    baskets = {1: "123", 2: "12", 3: "13", 4: "2344", 5: "1235"}
    input_path = write_text_file(
        tmp_path / "till",
        *(f"{bid}\t{item}" for bid in baskets for item in baskets[bid]),
        "6\t",
    )
    itemsets = [
        "[1] from  k-1 list $ with frequence 4",
        "[2] from  k-1 list $ with frequence 4",
        "[3] from  k-1 list $ with frequence 4",
        "[4] from  k-1 list $ with frequence 2",
        "[1, 2] from  k-1 list [1] with frequence 3",
        "[1, 3] from  k-1 list [1] with frequence 3",
        "[2, 3] from  k-1 list [2] with frequence 3",
        "[1, 2, 3] from  k-1 list [1, 2] with frequence 2",
    ]
    rules = [
        f"{rule} with confidence 0.75" for rule in ("[1] -> 2", "[1] -> 3", "[2] -> 3")
    ]
    run_mining(spark, input_path, f"{tmp_path}/out", threshold=0.4)
    assert read_output_lines(tmp_path / "out.txt") == itemsets
    assert read_output_lines(tmp_path / "out_assoc.txt") == [
        *rules,
        "[1, 2] -> 3 with confidence 0.6666666666666666",
    ]

    run_mining(spark, input_path, f"{tmp_path}/out", threshold=0.4, max_size=2)
    assert (
        read_output_lines(tmp_path / "out.txt") == itemsets[:-1]
        and read_output_lines(tmp_path / "out_assoc.txt") == rules
    )
    run_mining(spark, input_path, f"{tmp_path}/out", threshold=0.4, max_size=1)
    assert (
        read_output_lines(tmp_path / "out.txt") == itemsets[:4]
        and read_output_lines(tmp_path / "out_assoc.txt") == []
    )
    with pytest.raises(BadLineError):
        run_mining(
            spark, write_text_file(tmp_path / "bad", "1\t2", "1 2"), f"{tmp_path}/out"
        )


def test_itemsets_rules_and_recommendations_match_brute_force(spark, any_scale):
    baskets = generate_baskets(1, 150, 11, 14)
    expected = brute_force_itemsets(baskets, 0.08)
    df = make_baskets_df(spark, baskets)
    itemsets = mine_itemsets(df, 0.08)
    assert max(map(len, expected)) >= 4 and itemsets.n_baskets == 150
    assert_rows_equal(itemsets.df, expected.items())

    superset_counts = {
        s: [n for other, n in expected.items() if set(s) < set(other)] for s in expected
    }
    assert_rows_equal(
        closed_itemsets(itemsets),
        [
            (s, n, not superset_counts[s])
            for s, n in expected.items()
            if n not in superset_counts[s]
        ],
    )

    rules = [
        (s[:i] + s[i + 1 :], s[i], n)
        for s, n in expected.items()
        if len(s) > 1
        for i in range(len(s))
    ]
    rules = [
        (a, c, n, n / 150, n / expected[a], n / expected[a] * 150 / expected[c,])
        for a, c, n in rules
    ]
    assert_rows_equal(
        single_item_rules(itemsets, 0.5), [rule for rule in rules if rule[4] >= 0.5]
    )

    recommendations = []
    rules_by_confidence = sorted(rules, key=lambda rule: rule[4])
    for bid, basket in enumerate(baskets):
        scores = {
            c: p
            for a, c, _, _, p, _ in rules_by_confidence
            if basket >= set(a) and c not in basket
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:3]
        recommendations += [
            (bid, rank, item, scores[item]) for rank, item in enumerate(top_items, 1)
        ]
    assert_rows_equal(recommend(df, itemsets), recommendations)


@pytest.mark.parametrize("estimate", [1, 1000])
def test_inaccurate_basket_count_estimate_does_not_affect_results(
    spark, monkeypatch, estimate
):
    monkeypatch.setattr(mining, "_estimate_baskets", lambda df: estimate)
    baskets = generate_baskets(1, 60, 8, 6) + [{100 + offset} for offset in range(20)]
    itemsets = mine_itemsets(make_baskets_df(spark, baskets), 0.1)
    assert itemsets.n_baskets == 80
    assert {
        tuple(items): frequency for items, frequency in itemsets.df.collect()
    } == brute_force_itemsets(baskets, 0.1)


def test_mine_itemsets_supports_string_items(spark):
    baskets = [{"é", "a\nb", "", "z"}] * 3 + [{"é", "q"}]
    df = make_df(
        spark,
        [(str(i), item) for i, b in enumerate(baskets) for item in b],
        "bid string, item string",
    )
    assert_rows_equal(
        mine_itemsets(df, 0.5).df, brute_force_itemsets(baskets, 0.5).items()
    )


def test_no_baskets_returns_empty_results(spark):
    df = make_baskets_df(spark, [])
    assert mine_itemsets(df).df.collect() == []
    for job in (grouping.largest_basket, grouping.frequent_items, estimate_itemsets):
        assert job(df).collect() == []


def test_largest_basket_breaks_ties_by_lowest_id(spark):
    df = spark.sql(
        "VALUES (2, 12), (2, 3), (2, 3), (3, 1), (3, 2), (3, 4), (1, 9), (4, NULL) AS t(bid, item)"
    )
    assert rows(grouping.largest_basket(df)) == [(2, 3, "[3, 3, 12]", 3)]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_candidate_generation_and_pruning(spark, any_scale, size):
    itemset_counts = {
        s: n
        for s, n in brute_force_itemsets(generate_baskets(2, 100, 12, 10), 0.05).items()
        if len(s) == size
    }
    frequent_df = make_df(
        spark, list(itemset_counts.items()), "items array<bigint>, frequency bigint"
    )
    expected_candidates = [
        a + b[-1:]
        for a, b in itertools.combinations(sorted(itemset_counts), 2)
        if a[:-1] == b[:-1]
    ]
    upper_bounds = {
        c: min(
            itemset_counts.get(subset, 0) for subset in itertools.combinations(c, size)
        )
        for c in expected_candidates
    }
    candidates_df = join_candidates(frequent_df)
    assert_rows_equal(candidates_df, [(c,) for c in expected_candidates])
    assert_rows_equal(
        prune_candidates(candidates_df, frequent_df),
        [(c, n) for c, n in upper_bounds.items() if n],
    )


def test_containment_join_matches_brute_force(spark, any_scale):
    baskets = [*generate_baskets(3, 100, 30, 10), set(range(30)), {77}]
    sets = [*generate_baskets(4, 600, 32, 4), set(range(30)), {0}, {0}]
    expected_matches = [
        (bid, i, len(s), len(b))
        for bid, b in enumerate(baskets)
        for i, s in enumerate(sets)
        if s <= b
    ]
    input_dfs = make_baskets_df(spark, baskets), make_baskets_df(spark, sets, "set_id")
    assert_rows_equal(containment_join(*input_dfs), expected_matches)
    counts = Counter(set_id for _, set_id, _, _ in expected_matches)
    expected_support = [
        (i, tuple(sorted(s)), counts[i], counts[i] >= 102 * 0.05)
        for i, s in enumerate(sets)
    ]
    assert_rows_equal(support_of_sets(*input_dfs), expected_support)


@pytest.mark.parametrize(
    "n_long", [0, 3, 70], ids=["no giants", "few giants", "more giants than mask bits"]
)
def test_item_neighbours_are_exact_with_oversized_baskets(spark, cluster_scale, n_long):
    rng = random.Random(5)
    baskets = generate_baskets(6, 120, 90, 5) + [
        set(rng.sample(range(100), 70)) for _ in range(n_long)
    ]
    bids_by_item = {
        item: {i for i, b in enumerate(baskets) if item in b}
        for item in set().union(*baskets)
    }
    expected = []
    for item, bids in bids_by_item.items():
        scores = [
            (
                -len(bids & other_bids) / len(bids | other_bids),
                other,
                len(bids & other_bids),
            )
            for other, other_bids in bids_by_item.items()
            if other != item
        ]
        top_scores = sorted(score for score in scores if score[2])[:3]
        expected += [
            (item, rank, other, n, -score)
            for rank, (score, other, n) in enumerate(top_scores, 1)
        ]
    assert_rows_equal(
        item_neighbours(make_baskets_df(spark, baskets), count=3), expected
    )


def test_estimated_supports_are_deterministic_and_within_error_bound(spark):
    df = spark.range(300_000).selectExpr(
        "id AS bid", "explode(filter(array(1, 2, 3, 50), i -> id % i = 0)) AS item"
    )
    estimates = rows(estimate_itemsets(df, support=0.1, error=0.02))
    assert {items for items, _ in estimates} == set(
        brute_force_itemsets([{1, 2, 3}], 1)
    )
    errors = [abs(support - 1 / np.prod(items)) for items, support in estimates]
    assert 0 < max(errors) <= 0.02
    assert (
        rows(estimate_itemsets(df.repartition(3), support=0.1, error=0.02)) == estimates
    )


def test_estimate_itemsets_meets_error_bounds_with_default_parameters(spark):
    probabilities = {1: 0.061, 2: 0.039, 3: 0.5, 4: 0.13}
    item_exprs = ", ".join(
        f"if(pmod(hash(id, {item}), 1000) < {1000 * p}, {item}, NULL)"
        for item, p in probabilities.items()
    )
    df = spark.range(400_000).selectExpr(
        "id AS bid", f"explode(array({item_exprs}, 9)) AS item"
    )
    exact = {
        items: frequency / 400_000
        for items, frequency in rows(mine_itemsets(df, 0.04).df)
    }
    estimated = dict(rows(estimate_itemsets(df)))
    assert (
        {items for items in exact if exact[items] >= 0.06}
        <= set(estimated)
        <= set(exact)
    )
    assert 0 < max(abs(estimated[items] - exact[items]) for items in estimated) <= 0.01


def test_containment_join_processes_many_sets_in_slices(
    spark, cluster_scale, monkeypatch, written
):
    monkeypatch.setattr("tallymill.baskets.containment._MIN_SLICE_BYTES", 1000)
    baskets_df = spark.range(30).selectExpr(
        "id AS bid", "explode(sequence(id, id + 3)) AS item"
    )
    sets_df = spark.range(50).selectExpr(
        "id AS set_id", "explode(array(id, id + 2)) AS item"
    )
    assert_rows_equal(
        containment_join(baskets_df, sets_df),
        [(bid, bid + n, 2, 4) for bid in range(30) for n in (0, 1)],
    )
    assert (
        len([table for table in written if {"bid", "set_id"} <= set(table.df.columns)])
        == 3
    )


def test_drill_down_filters_to_baskets_containing_given_items(spark, any_scale):
    baskets = {
        1: [1, 2, 3, 3],
        2: [1, 2, 4],
        3: [1, 3],
        4: [2, 5, None],
        5: [None],
        None: [1, 2, 9],
    }
    df = make_df(
        spark,
        [(bid, item) for bid, items in baskets.items() for item in items],
        "bid bigint, item bigint",
    )
    assert most_common_items(df, 3) == [1, 2, 3]
    assert_rows_equal(
        drill_down(df, [2, 1, 2]), [(3, 1, 2, 0.5, 1.0), (4, 1, 1, 0.5, 2.0)]
    )
    assert_rows_equal(drill_down(df, [3, 4]), [])


def test_segment_model_logs_non_convergence_at_max_iterations(spark, caplog):
    SegmentModel.fit(
        read_table(spark, data_dir("sf0.01"), "basket_items"), max_iterations=1
    )
    assert "still moving" in caplog.text


def test_missing_item_model_outperforms_baseline_on_held_out_baskets(
    spark, tmp_path, sample_baskets
):
    items_df = read_table(spark, data_dir("sf0.01"), "basket_items")
    MissingItemModel.fit(items_df.where("bid % 5 != 0"), f"{tmp_path}/model")
    model = MissingItemModel.load(spark, f"{tmp_path}/model")
    evaluation = model.evaluate(items_df.where("bid % 5 = 0"))

    test_baskets = {
        bid: basket
        for bid, basket in sample_baskets.items()
        if bid % 5 == 0 and len(basket) > 1
    }
    train_counts = Counter(
        item for bid, basket in sample_baskets.items() if bid % 5 for item in basket
    )
    popular_items = sorted(train_counts, key=lambda item: (-train_counts[item], item))
    baseline_hits = [
        max(b) in [item for item in popular_items if item not in b - {max(b)}][:5]
        for b in test_baskets.values()
    ]
    cases = rows(evaluation.cases)
    assert sorted(case[0] for case in cases) == sorted(test_baskets)
    for bid, held_out_item, suggestions, is_hit in cases:
        assert held_out_item == max(test_baskets[bid]) and is_hit == (
            held_out_item in suggestions
        )
        assert (
            len(
                set(suggestions)
                & train_counts.keys() - (test_baskets[bid] - {held_out_item})
            )
            == len(suggestions)
            <= 5
        )
    assert evaluation.baseline_hit_rate == pytest.approx(np.mean(baseline_hits))
    assert evaluation.hit_rate == pytest.approx(np.mean([case[3] for case in cases]))
    assert evaluation.hit_rate > 2 * evaluation.baseline_hit_rate

    masked_rows = [
        (bid, 10**9 if item == max(b) else item)
        for bid, b in test_baskets.items()
        for item in b
    ]
    masked_evaluation = model.evaluate(
        make_df(spark, masked_rows, "bid bigint, item bigint")
    )
    assert rows(masked_evaluation.cases.select("bid", "suggestions")) == [
        (case[0], case[2]) for case in cases
    ]
    query_rows = rows(queries.hidden_item_predictions(spark, data_dir("sf0.01")))
    assert query_rows == [
        (bid, held_out_item, str(list(suggestions)), is_hit)
        for bid, held_out_item, suggestions, is_hit in cases
    ]


def test_segments_have_lower_inertia_than_splitting_on_top_three_items(
    spark, tmp_path, sample_baskets
):
    counts = Counter(item for basket in sample_baskets.values() for item in basket)
    features = sorted(
        (i for i in counts if counts[i] >= len(sample_baskets) * 0.05),
        key=lambda i: (-counts[i], i),
    )
    vectors = {
        bid: tuple(item in basket for item in features)
        for bid, basket in sample_baskets.items()
    }

    def compute_inertia(assignments):
        clusters = defaultdict(list)
        for bid, segment in assignments.items():
            clusters[segment].append(vectors[bid])
        return sum(
            np.var(cluster, axis=0).sum() * len(cluster)
            for cluster in clusters.values()
        )

    actual = rows(queries.basket_segments(spark, data_dir("sf0.01")))
    assert {bid: n for bid, n, _ in actual} == {
        bid: sum(vector) for bid, vector in vectors.items()
    }
    assert {segment for *_, segment in actual} == set(range(8))
    assert len({(vectors[bid], segment) for bid, _, segment in actual}) == len(
        set(vectors.values())
    )
    assert compute_inertia(
        {bid: segment for bid, _, segment in actual}
    ) < compute_inertia({bid: v[:3] for bid, v in vectors.items()})

    items_df = read_table(spark, data_dir("sf0.01"), "basket_items").repartition(5)
    SegmentModel.fit(items_df).save(spark, f"{tmp_path}/model")
    loaded_model = SegmentModel.load(spark, f"{tmp_path}/model")
    assert rows(loaded_model.assign(items_df)) == actual
    assert dict(enumerate(s.size for s in loaded_model.segments)) == Counter(
        segment for *_, segment in actual
    )


def test_identical_or_featureless_baskets_form_single_segment(spark):
    identical_df = make_baskets_df(spark, [{1, 2}] * 3)
    featureless_df = make_baskets_df(spark, [{item} for item in range(30)])
    assert rows(SegmentModel.fit(identical_df).assign(identical_df)) == [
        (bid, 2, 0) for bid in range(3)
    ]
    assert_rows_equal(
        SegmentModel.fit(featureless_df).assign(featureless_df),
        [(bid, 0, 0) for bid in range(30)],
    )
