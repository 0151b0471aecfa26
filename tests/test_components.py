from random import Random

import pytest

from airledger.operators.components import connected_components
from tests.comparison import assert_same_rows


def find_expected_roots(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]


def build_test_graphs():
    rng = Random(0)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    chain_edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    random_edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    hub_edges = [(999, n) for n in range(400, 900)]
    return {
        "long chains": chain_edges,
        "tangle, hub, loops and repeats": [
            *random_edges,
            *hub_edges,
            (7, 7),
            *random_edges,
        ],
        "nothing": [],
    }


@pytest.mark.parametrize("edges", build_test_graphs().values(), ids=build_test_graphs())
def test_connected_components_match_reference_implementation(spark, edges):
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")),
        find_expected_roots(edges),
    )
