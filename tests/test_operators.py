"""Tests comparing the generic operators with brute-force results on skewed and edge-case inputs."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import asc, col, desc, floor, spark_partition_id

from tests.builders import make_df
from tests.helpers import values
from tillhouse.operators import components, cooccurrence, ordered
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.skew import HotKeys
from tillhouse.queries import reports
from tillhouse.queries.sql import get_duckdb_sql


def test_ranks_and_running_totals_continue_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [
        (row_id, rng.choice([5, 5, 5, rng.randint(1, 99)])) for row_id in range(500)
    ]
    ranked_df = ordered.with_rank_and_running_total(
        make_df(spark, rows, id="int", amount="int"),
        [desc("amount"), asc("id")],
        "amount",
    )
    rows.sort(key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(amount for _, amount in rows))
    assert values(ranked_df, "rank", "id", "running_total", "grand_total") == [
        (i + 1, row[0], totals[i], totals[-1]) for i, row in enumerate(rows)
    ]


def test_median_is_exact_when_middle_values_span_buckets(spark):
    rng = random.Random(4)
    groups = {
        n: [Decimal(rng.randint(-300, 900)) / 20 for _ in range(n)]
        for n in range(1, 30)
    }
    groups[0] = [Decimal("0.01")] * 500 + [Decimal("90")] * 500
    rows = [(key, value) for key, group in groups.items() for value in group]
    prices_df = make_df(spark, rows, key="int", price="decimal(10,2)")
    assert values(ordered.exact_median(prices_df, "key", "price", bucket_width=5)) == [
        (key, len(group), statistics.median(group))
        for key, group in sorted(groups.items())
    ]


def test_previous_value_carries_across_chunks_and_gaps(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), event_time, rng.randrange(9))
        for event_time in range(0, 900, 7)
    ]
    last_seen, expected = {}, []
    for key, event_time, value in rows:
        expected.append((event_time, last_seen.get(key)))
        last_seen[key] = value
    events_df = make_df(spark, rows, key="int", at="int", value="int")
    result_df = ordered.with_previous_value(
        events_df, "key", ["at"], floor(col("at") / 30), "value"
    )
    assert values(result_df, "at", "previous") == expected


def test_as_of_join_never_matches_future_rows(spark):
    facts_df = make_df(
        spark, [(1, 1), (1, 2), (1, 3), (1, 3), (1, 9), (2, 5)], key="int", day="int"
    )
    prices_df = make_df(
        spark, [(1, 2, 20), (1, 4, 40)], key="int", day="int", price="int"
    )
    joined_df = ordered.as_of_join(facts_df, prices_df, "key", "day")
    effective_prices = [
        row[2] for row in values(joined_df, "key", "day", "in_force.price")
    ]
    assert effective_prices == [None, 20, 20, 20, 40, None]


def test_connected_components_handle_long_chains_and_hot_labels(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(-2000, 2000), 1500)
    groups = [
        nodes[:300],
        nodes[300:1400],
        nodes[1400:1402],
        *([n] for n in nodes[1402:]),
    ]
    labels = defaultdict(lambda: [None])
    for src, dst in [*pairwise(groups[0]), groups[2]]:
        labels[src].append(f"link {src}")
        labels[dst].append(f"link {src}")
    for node in groups[1]:
        labels[node].append("placeholder")

    nodes_df = make_df(
        spark, [(n, labels[n]) for n in nodes], id="bigint", codes="array<string>"
    )
    assert values(components.group_by_shared_label(nodes_df, "id", "codes")) == sorted(
        (node, min(group), len(group)) for group in groups for node in group
    )


def solve_pagerank_exactly(edges):
    """Solve the PageRank linear system and return each node's degree, weighted degree and score."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return [
        (node, np.count_nonzero(row), row.sum(), pytest.approx(score, rel=0.001))
        for node, row, score in zip(nodes, weights, scores, strict=True)
    ]


def test_pagerank_is_accurate_on_star_and_path_graphs_with_skewed_weights(spark):
    star_edges = [(0, leaf, 1 + leaf % 7) for leaf in range(1, 400)]
    path_edges = [(node, node + 1, 10 ** (node % 5)) for node in range(1000, 1060)]
    edges = [*star_edges, *path_edges, (2000, 2001, 10**6)]
    ranks_df = pagerank(make_df(spark, edges, a="bigint", b="bigint", weight="bigint"))
    assert values(ranks_df) == solve_pagerank_exactly(edges)


def test_product_pagerank_matches_exact_solution_on_sample(spark, sample, duck):
    pairs = duck.sql(get_duckdb_sql("shared/product_pairs")).filter("shared_carts >= 2")
    edges = pairs.select("product_a, product_b, shared_carts").fetchall()
    assert values(reports.product_pagerank(spark, sample)) == solve_pagerank_exactly(
        edges
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, rows, basket="bigint", item="bigint")


def test_frequent_itemsets_match_brute_force_with_mixed_basket_sizes(spark):
    rng = random.Random(7)
    baskets = [{0, *rng.sample(range(25), rng.randint(0, 12))} for _ in range(80)]
    baskets += [{*range(100, 108), 200 + i} for i in range(3)]
    support_counts = Counter(
        subset
        for items in baskets
        for n in (2, 3, 4)
        for subset in combinations(sorted(items), n)
    )
    itemsets_df = cooccurrence.frequent_sets(
        make_basket_items_df(spark, baskets), 3, max_size=4, small_basket=5
    )
    assert values(itemsets_df) == sorted(
        (list(items), n) for items, n in support_counts.items() if n >= 3
    )


def test_very_large_basket_is_counted_without_enumerating_all_pairs(spark):
    size = 60_000
    baskets = [range(size), *((item, item + 1) for item in range(0, size, 2))]
    pairs_df = cooccurrence.find_frequent_pairs(make_basket_items_df(spark, baskets), 2)
    assert values(pairs_df) == [(item, item + 1, 2) for item in range(0, size, 2)]


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_pair_counts_are_exact_for_rare_and_common_items_in_large_baskets(
    spark, min_baskets
):
    rng = random.Random(11)
    baskets = [
        {*rng.sample(range(3), 2), *rng.sample(range(150), 9)} for _ in range(60)
    ]
    support_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    pairs_df = cooccurrence.find_frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, small_basket=4
    )
    assert values(pairs_df) == sorted(
        (*pair, n) for pair, n in support_counts.items() if n >= min_baskets
    )


def test_large_baskets_overlapping_by_one_item_generate_no_candidate_pairs(
    spark, monkeypatch
):
    original_propose = cooccurrence._FrequentPairMiner._propose
    candidate_counts = []

    def spy_propose(*args):
        candidates_df = original_propose(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(cooccurrence._FrequentPairMiner, "_propose", spy_propose)
    basket_pairs = list(combinations(range(100), 2))
    baskets = [
        [item for item, pair in enumerate(basket_pairs) if basket_id in pair]
        for basket_id in range(100)
    ]
    assert (
        values(
            cooccurrence.find_frequent_pairs(make_basket_items_df(spark, baskets), 2)
        )
        == []
    )
    assert candidate_counts == [0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    spark, setting, how
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "nullif(id * (id % 2), 1) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")

    joined_df = HotKeys(skewed_df, "key").join(skewed_df, lookup_df, "key", how)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    key_partitions = values(joined_df.select("key", spark_partition_id().alias("task")))
    assert max(Counter(key_partitions).values()) < 750
