"""Test the skew-resistant operators against brute force, with thresholds low enough to force every split."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, rand

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    to_sorted_rows,
)
from tests.rows import read_rows
from turnmart.operators.cooccurrence import frequent_pairs
from turnmart.operators.deduplicate import deduplicate_staged_turns
from turnmart.operators.graph import connected_components, reachable_pairs
from turnmart.operators.hierarchy import roll_up
from turnmart.operators.ordered import (
    find_consecutive_runs,
    find_gaps,
    with_preceding_aggregate,
)
from turnmart.operators.quantiles import exact_percentiles
from turnmart.plans.queries import deduplicate_turns
from turnmart.reports.knowledge_base import content_history
from turnmart.reports.queries import document_content_history
from turnmart.schema import TURN_KEY
from turnmart.sources.datasets import daily_load
from turnmart.statements import get_sql_statement


@pytest.fixture
def dice():
    return random.Random(7)


def table(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def group_consecutive(numbers):
    islands = groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0])
    return [[number for _, number in island] for _, island in islands]


@pytest.mark.parametrize("max_sorted_rows", [3, 1_000_000])
def test_percentiles_are_exact(spark, dice, max_sorted_rows):
    groups = {
        "crowded": [1000 + dice.random() * 1e-6 for _ in range(300)] + [1000.5],
        "neighbours": [1.0, math.nextafter(1.0, 2)] * 10,
        "extreme": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e300],
        "equal": [7.0] * 50,
        None: [dice.gauss(0, 1) for _ in range(100)],
    }
    rows = [
        (key, value, dice.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = []
    for group in groups:
        values = sorted(
            value for key, value, weight in rows if key == group for _ in range(weight)
        )
        ranks = (
            math.ceil(Fraction(percentile, 100) * len(values))
            for percentile in percentiles.values()
        )
        expected.append((group, len(values), *(values[rank - 1] for rank in ranks)))
    weighted_df = table(spark, [*rows, ("only null", None, 1)], "key", "x", "times")
    actual_df = exact_percentiles(
        weighted_df, ["key"], "x", percentiles, "times", max_sorted_rows
    )
    assert_rows_equal(actual_df, expected)


def test_runs_and_gaps_span_block_boundaries(spark, dice):
    groups = {
        "dense": dice.sample(range(1, 200), 170),
        "sparse": dice.sample(range(1, 200), 20),
        None: list(range(1, 40)),
    }
    df = table(
        spark, [(key, n, n) for key in groups for n in groups[key]], "key", "n", "total"
    )
    shifted_df = df.withColumn("n", col("n") - 100)
    assert_rows_equal(
        find_consecutive_runs(shifted_df, ["key"], "n", {"total": F.sum}, block_bits=2),
        [
            (key, run[0] - 100, run[-1] - 100, len(run), sum(run))
            for key, numbers in groups.items()
            for run in group_consecutive(numbers)
        ],
    )
    assert_rows_equal(
        find_gaps(df.union(df), ["key"], "n", block_bits=2),
        [
            (key, run[0], run[-1])
            for key, numbers in groups.items()
            for run in group_consecutive(set(range(1, max(numbers))) - set(numbers))
        ],
    )


@pytest.mark.parametrize("levels", [1, 2])
def test_running_totals_span_block_boundaries(spark, dice, levels):
    rows = [
        (key, n, n % 11 - 5) for key in ("a", None) for n in dice.sample(range(99), 40)
    ]
    expected = []
    for key, position, amount in rows:
        preceding = [value for group, n, value in rows if group == key and n < position]
        expected.append((key, position, amount, sum(preceding) if preceding else None))
    amounts_df = table(spark, rows, "key", "n", "amount")
    block = floor(col("n") / 4) * 1000
    window_options = {"order": "n", "block": block, "keys": ["key"], "levels": levels}
    totals_df = with_preceding_aggregate(
        amounts_df, "before", F.sum, col("amount"), **window_options
    )
    assert_rows_equal(totals_df, expected)


def test_content_history_matches_sql_with_low_hot_key_threshold(spark, folders):
    history_df = content_history(daily_load(spark, folders["awkward"]), popular_above=5)
    statement = get_sql_statement(document_content_history)
    assert_matches_sql(
        history_df.toArrow(), statement, connect_duckdb(folders["awkward"])
    )


def reference_reachability(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    reachable = {}
    for start in list(adjacency):
        reachable[start], frontier = {start}, {start}
        while (
            frontier := set().union(*(adjacency[node] for node in frontier))
            - reachable[start]
        ):
            reachable[start] |= frontier
    return reachable


@pytest.fixture
def edges(dice):
    chain = list(pairwise(dice.sample(range(100), 70)))
    star = [(leaf, 150) for leaf in range(100, 180)]
    cycle = list(pairwise([200, 201, 202, 203, 200]))
    random_edges = [
        (dice.randrange(300, 340), dice.randrange(300, 340)) for _ in range(45)
    ]
    return chain + star + cycle + random_edges + cycle


def test_connected_components_in_chains_stars_and_cycles(spark, edges):
    reachable = reference_reachability(edges + [(b, a) for a, b in edges])
    expected = [
        (node, min(component))
        for node, component in reachable.items()
        if len(component) > 1
    ]
    assert_rows_equal(connected_components(table(spark, edges, "a", "b")), expected)


def test_reachability_in_chains_stars_and_cycles(spark, edges):
    expected = [
        (a, b)
        for a, targets in reference_reachability(edges).items()
        for b in targets - {a}
    ]
    assert_rows_equal(reachable_pairs(table(spark, edges, "a", "b")), expected)


def test_roll_up_counts_each_descendant_once(spark, dice, edges):
    single_parent_edges = [(node, dice.randrange(400, 500)) for node in range(400, 500)]
    long_cycle = [(600 + step, 600 + (step + 7) % 45) for step in range(45)]
    all_edges = [
        *edges,
        *single_parent_edges,
        *long_cycle,
        (599, 620),
        (310, 50),
        (310, 420),
    ]
    nodes = {node for edge in all_edges for node in edge}
    reachable = reference_reachability(all_edges)
    expected = []
    for node in nodes:
        descendants = [
            other for other in reachable if other != node and node in reachable[other]
        ]
        expected.append((node, node, len(descendants), node + sum(descendants)))
    weights_df = table(spark, [(node, node) for node in nodes], "node", "weight")
    assert_rows_equal(
        roll_up(table(spark, all_edges, "node", "parent"), weights_df), expected
    )


def test_roll_up_when_every_node_has_multiple_parents(spark):
    edges_df = table(
        spark, [(a, b) for a in range(3) for b in range(3)], "node", "parent"
    )
    weights_df = table(spark, [(node, 1) for node in range(3)], "node", "weight")
    assert_rows_equal(
        roll_up(edges_df, weights_df), [(node, 1, 2, 3) for node in range(3)]
    )


@pytest.mark.parametrize("min_overlap", [Fraction(0), Fraction(1, 10)])
def test_pruning_preserves_all_frequent_pairs(spark, dice, min_overlap):
    baskets = [
        [int(dice.paretovariate(0.6)) for _ in range(dice.randrange(6))]
        for _ in range(300)
    ]
    baskets += [[-1, -2]] * 2 + [[-1, None]] * 18
    itemsets = [sorted(set(basket) - {None}) for basket in baskets]
    item_counts = Counter(item for items in itemsets for item in items)
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (a, b, support, item_counts[a], item_counts[b], float(jaccard))
        for (a, b), support in pair_counts.items()
        if support >= 2
        and (jaccard := Fraction(support, item_counts[a] + item_counts[b] - support))
        >= min_overlap
    ]
    baskets_df = table(spark, [(basket,) for basket in [*baskets, None]], "items")
    assert_rows_equal(frequent_pairs(baskets_df, 2, min_overlap), expected)


def test_deduplication_keeps_latest_row_intact_regardless_of_input_order(
    spark, data_dir
):
    def get_recency_key(row):
        return [
            (row[name] is not None, row[name])
            for name in ("timestamp_start", "timestamp_end")
        ]

    rows_by_key = defaultdict(list)
    for row in read_rows(data_dir, "daily_load"):
        rows_by_key[tuple(row[name] for name in TURN_KEY)].append(row)
    staging_df = daily_load(spark, data_dir)
    deduplicated_rows = (
        deduplicate_staged_turns(staging_df.orderBy(rand(1))).toArrow().to_pylist()
    )

    expected = []
    for row in deduplicated_rows:
        key = tuple(row[name] for name in TURN_KEY)
        copies = row.pop("copies")
        candidates = rows_by_key.pop(key)
        assert row in candidates and copies == len(candidates)
        assert get_recency_key(row) == max(map(get_recency_key, candidates))
        array_sizes = (
            len(row[name] or ()) for name in ("retrieved_docs", "evaluations")
        )
        timestamps = (row["timestamp_start"], row["timestamp_end"])
        expected.append(
            (
                *key,
                *timestamps,
                copies,
                row["graph_version"],
                row["response"],
                *array_sizes,
            )
        )
    assert not rows_by_key
    assert to_sorted_rows(deduplicate_turns(spark, data_dir)) == to_sorted_rows(
        expected
    )
