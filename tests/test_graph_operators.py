"""Compare graph and pairwise operators with brute-force results, with and without broadcasts."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cabinreel.operators.components import connected_components
from cabinreel.operators.coverage import greedy_cover
from cabinreel.operators.dense_core import dense_core
from cabinreel.operators.neighbours import nearest_neighbours
from cabinreel.operators.overlap import count_cooccurrences
from cabinreel.operators.random_walk import random_walk_with_restart
from cabinreel.operators.set_similarity import find_similar_sets
from tests.support import assert_rows, create_df
from tests.usage import measured

EDGE_SCHEMA = "a bigint, b bigint"


def random_edges(seed, num_samples, num_left, num_right):
    """Generate distinct edges, skewed heavily towards low IDs on both sides."""
    rng = random.Random(seed)
    return sorted(
        {
            (int(num_left * rng.random() ** 2), int(num_right * rng.random() ** 2))
            for _ in range(num_samples)
        }
    )


def build_adjacency_sets(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(sorted(adjacency.items()))


def test_connected_components_on_chain_star_pair_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(2**62, -leaf) for leaf in range(1, 40)]
    edges = create_df(
        spark, EDGE_SCHEMA, [*chain, *star, (500, 501), (501, 500), (600, 600)]
    )
    expected = [
        *((n, 0, 151) for n in range(151)),
        *((n, -39, 40) for n in (2**62, *range(-39, 0))),
        (500, 500, 2),
        (501, 500, 2),
    ]
    assert_rows(connected_components(edges, "a", "b"), expected)


@pytest.mark.parametrize(
    ("at_least", "crowded_above"), [(1, 0), (3, 0), (3, 12), (3, 1000)]
)
def test_cooccurrences_are_exact_for_any_hot_key_threshold(
    strained_spark, at_least, crowded_above
):
    edges = random_edges(at_least, 400, 30, 40)
    item_keys = build_adjacency_sets(edges)
    overlaps = (
        (a, b, len(item_keys[a] & item_keys[b])) for a, b in combinations(item_keys, 2)
    )
    actual = count_cooccurrences(
        create_df(strained_spark, EDGE_SCHEMA, edges),
        "a",
        ["b"],
        at_least,
        crowded_above=crowded_above,
    )
    assert_rows(actual, [row for row in overlaps if row[2] >= at_least])


@pytest.mark.parametrize("crowded_above", [0, 1000])
def test_cooccurrences_within_time_window(spark, crowded_above):
    rng = random.Random(5)
    times = {edge: rng.randrange(-30, 30) for edge in random_edges(5, 900, 25, 30)}
    cooccurrences = Counter(
        (a, b)
        for (a, key_a), (b, key_b) in combinations(times, 2)
        if key_a == key_b and abs(times[a, key_a] - times[b, key_b]) <= 3
    )
    df = create_df(
        spark,
        f"{EDGE_SCHEMA}, time bigint",
        [(*edge, time) for edge, time in times.items()],
    )
    actual = count_cooccurrences(
        df, "a", ["b"], 3, within=("time", 3), crowded_above=crowded_above
    )
    assert_rows(
        actual, [(*pair, count) for pair, count in cooccurrences.items() if count >= 3]
    )


def test_cooccurrences_avoid_self_join_on_keys_shared_by_all_items(spark):
    # A self-join on these four keys would produce 80 billion rows.
    hot_key_df = spark.range(800_000).selectExpr("id div 4 AS a", "id % 4 AS b")
    df = hot_key_df.union(create_df(spark, EDGE_SCHEMA, [(1, 9), (2, 9)]))
    assert_rows(count_cooccurrences(df, "a", ["b"], 5), [(1, 2, 5)])


def test_cooccurrences_on_hot_keys_with_jittered_times(spark):
    times = np.random.default_rng(1).integers(0, 200, (600, 6))
    cooccurrences = (np.abs(times[:, None] - times) <= 60).sum(axis=2)
    events = [(*edge, time) for edge, time in np.ndenumerate(times)]
    one_off_events = [(-n, n % 6, 99) for n in range(1, 900)]
    df = create_df(spark, f"{EDGE_SCHEMA}, time bigint", events + one_off_events)
    expected = [
        (a, b, cooccurrences[a, b])
        for a, b in np.argwhere(np.triu(cooccurrences, 1) >= 5)
    ]
    assert_rows(count_cooccurrences(df, "a", ["b"], 5, within=("time", 60)), expected)


def brute_force_nearest_neighbours(edges, min_overlap, top_k):
    item_keys = build_adjacency_sets(edges)
    for item, keys in item_keys.items():
        candidates = (
            (len(keys & item_keys[b]), len(keys | item_keys[b]), b)
            for b in item_keys
            if b != item
        )
        ranked = sorted(
            (-n / union_size, b, n)
            for n, union_size, b in candidates
            if n >= min_overlap
        )
        for rank, (neg_similarity, neighbour, overlap) in enumerate(
            ranked[:top_k], start=1
        ):
            yield item, rank, neighbour, overlap, -neg_similarity


@pytest.mark.parametrize("crowded_above", [0, 15, 1000])
def test_nearest_neighbours_are_exact_for_any_hot_key_threshold(spark, crowded_above):
    edges = [(2**62 - a, b) for a, b in random_edges(7, 1100, 70, 90)]
    actual = nearest_neighbours(
        create_df(spark, EDGE_SCHEMA, edges), "a", "b", 3, 2, crowded_above, 6
    )
    assert_rows(actual, brute_force_nearest_neighbours(edges, 3, 2))


def test_nearest_neighbours_with_200_hot_keys(strained_spark):
    rng = random.Random(1)
    hot_key_edges = [
        (item, -key) for key in range(1, 201) for item in rng.sample(range(300), 40)
    ]
    edges = hot_key_edges + random_edges(2, 3000, 300, 900)
    actual = nearest_neighbours(
        create_df(strained_spark, EDGE_SCHEMA, edges), "a", "b", 5, 10, 39, 80
    )
    assert_rows(actual, brute_force_nearest_neighbours(edges, 5, 10))


def test_nearest_neighbours_avoid_self_join_on_keys_shared_by_all_items(spark):
    # A self-join on these six keys would produce 15 billion rows.
    hot_key_df = spark.range(300_000).selectExpr("id div 6 AS a", "id % 6 AS b")
    df = hot_key_df.union(create_df(spark, EDGE_SCHEMA, [(0, 9), (7, 9)]))
    actual = (
        nearest_neighbours(df, "a", "b", 5, 1, first_block=4).groupBy("partner").count()
    )
    assert_rows(actual, [(0, 1), (7, 1), (2, 1), (1, 49_997)])


@pytest.mark.parametrize(("session", "passes"), [("spark", 5), ("strained_spark", 7)])
def test_nearest_neighbours_limit_input_scans(request, session, passes):
    spark = request.getfixturevalue(session)
    edges = random_edges(3, 12_000, 20, 4000) + [(item, -1) for item in range(20)]
    with measured(spark) as usage:
        actual = nearest_neighbours(
            create_df(spark, EDGE_SCHEMA, edges), "a", "b", 3, 2, 15
        ).toArrow()
    assert_rows(actual, brute_force_nearest_neighbours(edges, 3, 2))
    assert usage.read_rows < passes * len(edges)


@pytest.mark.parametrize("crowded_above", [0, 3, 512, 1000])
def test_nearest_neighbours_never_match_null_items_or_keys(spark, crowded_above):
    edges = [(item, key) for item in (1, 2, None) for key in (1, 2, None)]
    df = create_df(
        spark, EDGE_SCHEMA, [*edges, (3, 1), (3, None), (4, None), (None, 3)]
    )
    actual = nearest_neighbours(df, "a", "b", 2, 5, crowded_above)
    assert_rows(actual, [(1, 1, 2, 2, 0.5), (2, 1, 1, 2, 0.5)])


def test_nearest_neighbours_count_duplicate_rows_on_non_hot_keys(spark):
    df = create_df(spark, EDGE_SCHEMA, [(1, 1), (1, 1), (1, 2), (2, 1), (2, 3)])
    actual = nearest_neighbours(df, "a", "b", 2, 5)
    assert_rows(actual, [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3)])


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_sets_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    templates = [rng.sample(range(60), size) for size in (4, 5, 10, 20, 40)]
    edges = [
        (set_id, member)
        for set_id in range(70)
        for member in rng.choice(templates)[rng.randrange(3) :]
        + [set_id] * rng.randrange(2)
    ]
    sets = {
        set_id: members
        for set_id, members in build_adjacency_sets(edges).items()
        if len(members) >= 4
    }
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    actual = find_similar_sets(
        create_df(spark, EDGE_SCHEMA, edges * 2), "a", "b", threshold, min_size=4
    )
    assert_rows(actual, [row for row in scored_pairs if row[3] >= threshold])


def test_dense_core_prunes_until_convergence(spark):
    cycle = [(0, 0), (0, 1), (1, 0), (1, 1)]
    tail = [edge for n in range(1, 9) for edge in ((n + 1, n), (n + 1, n + 1))]
    core = dense_core(create_df(spark, EDGE_SCHEMA, cycle + tail), "a", 2, "b", 2)
    assert_rows(core.select("a", "b"), cycle)


def test_dense_core_matches_brute_force_pruning(strained_spark):
    edges = core_edges = random_edges(3, 500, 70, 70)
    for _ in edges:
        left_degrees, right_degrees = (Counter(side) for side in zip(*core_edges))
        core_edges = [
            (a, b)
            for a, b in core_edges
            if left_degrees[a] >= 5 and right_degrees[b] >= 4
        ]
    core = dense_core(create_df(strained_spark, EDGE_SCHEMA, edges), "a", 5, "b", 4)
    assert_rows(core.select("a", "b"), core_edges)


@pytest.mark.parametrize(("picks", "safe_leaders"), [(500, 16), (12, 3)])
def test_greedy_cover_matches_naive_greedy_selection(spark, picks, safe_leaders):
    edges = random_edges(4, 900, 150, 400)
    sets, covered, expected = build_adjacency_sets(edges), set(), []
    while len(expected) < picks and any(members - covered for members in sets.values()):
        best_id = max(sets, key=lambda set_id: len(sets[set_id] - covered))
        gain = len(sets[best_id] - covered)
        covered |= sets[best_id]
        expected.append((len(expected) + 1, best_id, gain, len(covered)))
    assert_rows(
        greedy_cover(
            create_df(spark, EDGE_SCHEMA, edges), "a", "b", picks, safe_leaders
        ),
        expected,
    )


def test_random_walk_matches_power_iteration(spark):
    edges = [*random_edges(6, 60, 12, 12), (12, 12)]
    adjacency = np.zeros((13, 13))
    adjacency[tuple(zip(*edges))] = 1
    forward, backward = (
        m / np.maximum(m.sum(axis=1, keepdims=True), 1)
        for m in (adjacency, adjacency.T)
    )
    scores = restart_vector = np.array([0.5, 0.5] + [0.0] * 11)
    for _ in range(3):
        scores = 0.8 * scores @ forward @ backward + 0.2 * restart_vector
    seeds = create_df(spark, "a bigint", [(0,), (1,), (1,), (99,)])
    actual = random_walk_with_restart(
        create_df(spark, EDGE_SCHEMA, edges), "a", "b", seeds, 3, 0.2
    )
    assert_rows(
        actual, [(n, score, n < 2) for n, score in enumerate(scores) if score > 0]
    )
