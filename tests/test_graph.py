"""Tests for link chain resolution and connected components against Python references."""

import random
from collections import defaultdict

import pytest

from cupel.operators.graph import connected_components, resolve_link_chains
from cupel.plans.identity.contacts import cluster_customers
from tests.support import make_df, collect_sorted


def test_resolve_link_chains_finds_terminal_nodes_and_detects_cycles(spark):
    rng = random.Random(3)
    links = {node: node + 1 for node in range(300)}
    links |= {1000 + n: 1000 + (n + 1) % 16 for n in range(16)} | {2000: 2000}
    links |= {node: rng.randrange(3000, 3300) for node in range(3000, 3290)}
    links |= {node: node - 1 for node in range(1016, 1100)}

    def follow_chain(node):
        for hops in range(len(links) + 1):
            if node not in links:
                return node, hops
            node = links[node]
        return None, None

    resolved_df = resolve_link_chains(
        make_df(spark, links.items(), "node bigint, target bigint")
    )
    assert collect_sorted(resolved_df) == sorted(
        (node, *follow_chain(node)) for node in links
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(2, 500)]
    edges += [
        (rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(500)
    ]
    edges += [(2**62, -(2**62)), (-(2**62), 2**62)]
    expected = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b and expected[a] is not expected[b]:
            expected[a] |= expected[b]
            expected.update(dict.fromkeys(expected[b], expected[a]))

    actual = defaultdict(set)
    for node, component in collect_sorted(
        connected_components(make_df(spark, edges, "a bigint, b bigint"))
    ):
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


@pytest.mark.parametrize(("holders", "size"), [(20, 20), (21, 1)])
def test_clustering_ignores_values_shared_by_too_many_customers(spark, holders, size):
    rows = [{"customer_id": n, "phone": "1"} for n in range(holders)] * 2
    rows.append({"customer_id": 99, "email": "1"})
    clusters = collect_sorted(cluster_customers(make_df(spark, rows, "raw_customer")))
    assert [row[2] for row in clusters] == [size] * holders + [1]
