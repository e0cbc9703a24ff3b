"""SimHash tests: fingerprints against a Python reference, tree links against brute force."""

import numpy as np
import pytest
import xxhash

from cabinreel.llm.hamming_links import TreeConfig, link_fingerprints
from cabinreel.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from cabinreel.llm.vantage_tree import VantageTree, build_level_masks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_sample_table,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_rows, final_plan, create_df, collect_rows


def fingerprint(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(points, max_distance):
    points = np.array(points, np.uint64)
    return np.argwhere(
        np.bitwise_count(points[:, None] ^ points) <= max_distance
    ).tolist()


def label_connected_components(num_nodes, edges):
    labels, (left, right) = np.arange(num_nodes), np.reshape(edges, (-1, 2)).T
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
    return labels.tolist()


def expected_groups(rows):
    """Compute the expected near-duplicate groups. `rows` must be sorted by ID."""
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = label_connected_components(
        len(rows), find_pairs_within_distance(fingerprints, 4)
    )
    return [
        (doc_id, f"{simhash:016x}", rows[label][0], labels.count(label))
        for (doc_id, _), simhash, label in zip(rows, fingerprints, labels)
    ]


def generate_edge_case_points(seed):
    """Generate random points, chains with steps near the distance limit, and a dense cluster."""
    rng = np.random.default_rng(seed)
    points = [rng.integers(0, 2**64, 600, np.uint64)]
    for flips in (3, 4, 4, 5):
        bits = np.uint64(1) << rng.integers(0, 64, (flips, 600), np.uint64)
        points.append(points[-1] ^ np.bitwise_xor.reduce(bits))
    cluster = rng.integers(0, 2**64, 1000, np.uint64) & np.uint64(0x8421_8421_8421_8421)
    return np.unique(
        np.concatenate([*points, cluster, np.array([0, 2**64 - 1], np.uint64)])
    )


@pytest.mark.parametrize(
    ("levels", "reach"), [(1, 4), (3, 4), (10, 4), (64, 4), (10, 0), (10, 9)]
)
def test_tree_finds_every_near_pair_in_at_least_one_direction(levels, reach):
    tree = VantageTree(
        generate_edge_case_points(levels), build_level_masks(levels), leaf_size=4
    )
    match_batches = tree.neighbours(
        tree.points, np.zeros(len(tree.points), np.int8), True, reach
    )
    actual = {
        frozenset(pair)
        for batch in match_batches
        for pair in np.transpose(batch).tolist()
    }
    assert actual == set(map(frozenset, find_pairs_within_distance(tree.points, reach)))


def test_additive_bounds_prune_more_than_full_distance_bounds():
    points = np.random.default_rng(1).integers(0, 2**64, 2**19, np.uint64)

    def count_leaf_visits(levels):
        tree = VantageTree(points, build_level_masks(levels), leaf_size=8)
        visit_batches = tree.leaves(points[:100], np.zeros(100, np.int8), True, 4)
        return sum(len(batch.query) for batch in visit_batches)

    assert count_leaf_visits(17) < count_leaf_visits(1) / 3


def test_sharded_links_yield_same_components_as_brute_force(strained_spark):
    points = generate_edge_case_points(1)
    signed = points.view(np.int64).tolist()
    fingerprints_df = create_df(strained_spark, "fingerprint bigint", zip(signed))
    links = collect_rows(
        link_fingerprints(fingerprints_df, 4, TreeConfig(128, 128, leaf_size=8))
    )
    node_index = {value: i for i, value in enumerate(signed)}
    pairs = find_pairs_within_distance(points, 4)
    actual = label_connected_components(
        len(points), [[node_index[node] for node in link] for link in links]
    )
    assert (
        actual == label_connected_components(len(points), pairs)
        and len(links) < len(pairs) / 4
    )


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "one two THREE", long_text, f"{long_text} more"]),
        (None, "one"),
    ]
    rows += [(None, "nameless")] * 2
    assert_rows(
        find_near_duplicates(with_conflicting_columns(documents(spark, rows))),
        expected_groups(rows),
    )


def test_sample_groups_match_brute_force(spark, medium_dir):
    expected = expected_groups(sorted(read_sample_table(medium_dir)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows(near_duplicate_groups(spark, medium_dir), expected)


def test_deduplication_keeps_exactly_one_row_per_group(strained_spark):
    text = generate_text(1, 3000)
    expected = [
        (3, text.upper(), "de"),
        (3, "same id, other text", "en"),
        (None, None, None),
    ]
    duplicates = [
        (3, text.upper(), "en"),
        (4, f"{text} again", "en"),
        (None, text, "en"),
        *expected * 200,
    ]
    docs = with_conflicting_columns(documents(strained_spark, duplicates + expected))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    text_side_plan = final_plan(deduplicated_df).partition("LocalTableScan")[0]
    assert text_side_plan.count("Exchange") == 1
    assert_rows(deduplicated_df.select("doc_id", "text", "lang"), expected)


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
