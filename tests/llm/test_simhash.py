import random

import pytest

from tallyweir.llm.components import component_roots
from tallyweir.llm.simhash import SimHashSettings, build_fingerprint_edges
from tests.helpers import assert_rows_equal, create_df, collect_sorted_rows
from tests.llm import brute_force


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashSettings(bucket_rows=40),
        SimHashSettings(max_distance=1, n_pivots=1),
        SimHashSettings(max_distance=6),
    ],
)
def test_edges_give_same_components_as_all_pairs_search_with_skewed_buckets(
    spark, simhash
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(1, 64, 2), rng.randrange(7)))
        for _ in range(500)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    signed_rows = [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints]
    edges_df = build_fingerprint_edges(
        create_df(spark, signed_rows, "node bigint"), simhash
    )
    edges = {(a % 2**64, b % 2**64) for a, b in collect_sorted_rows(edges_df)}
    expected = brute_force.connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= simhash.max_distance
    )
    assert (
        brute_force.connected_components(
            fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
        )
        == expected
    )


def test_component_root_is_min_node_for_long_chains_and_star_graphs(spark):
    shuffled_nodes = random.Random(0).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(999, leaf) for leaf in range(500, 700)],
    ]
    expected_roots = {
        node: min(component)
        for component in (range(201), shuffled_nodes, [*range(500, 700), 999])
        for node in component
    }
    roots_df = component_roots(
        create_df(spark, [*edges, *edges[:9], (-1, -1)], "node bigint, other bigint")
    )
    assert_rows_equal(
        roots_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )
