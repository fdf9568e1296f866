"""Test graph operators against brute force on chains, stars, cycles and random graphs."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchies import find_roots, subtree_totals
from tallyhouse.operators.pagerank import pagerank
from tallyhouse.plans.graphs import product_rank
from tests.support import assert_same_rows, create_df, run_sql, collect_tuples


def test_connected_components_match_union_find(spark):
    rng = random.Random(0)
    edges = [(i, i + 1) for i in range(300)] + [(-1, -leaf) for leaf in range(2, 100)]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    edges_df = create_df(
        spark, [*edges, *edges[:9], (5000, 5000), (5001, None)], "a bigint, b bigint"
    )
    actual = defaultdict(list)
    for node, component in collect_tuples(connected_components(edges_df, "a", "b")):
        actual[component].append(node)
    expected = {tuple(sorted(nodes)) for nodes in components.values() if len(nodes) > 1}
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == expected
    assert all(component in nodes for component, nodes in actual.items())


def _make_forest() -> dict[int, int | None]:
    rng = random.Random(0)
    chain = {i: i - 1 for i in range(1, 34)}
    random_tree = {100: None} | {
        i: rng.choice([100, rng.randrange(100, i)]) for i in range(101, 160)
    }
    return chain | random_tree


def _make_forest_with_cycles() -> dict[int, int | None]:
    cycle = {200 + i: 200 + (i + 1) % 6 for i in range(6)}
    tail = {300: 203} | {i: i - 1 for i in range(301, 320)}
    return _make_forest() | cycle | tail | {400: 400, 401: 400}


def _get_ancestor_chain(parents: dict, node: int) -> list[int]:
    chain = [node]
    while parents[chain[-1]] in parents and parents[chain[-1]] not in chain:
        chain.append(parents[chain[-1]])
    return chain


GRAPH_CASES = {
    "forest": _make_forest(),
    "circles": _make_forest_with_cycles(),
    "no_root": {1: 2, 2: 1},
}
parametrize_graphs = pytest.mark.parametrize(
    "parents", GRAPH_CASES.values(), ids=GRAPH_CASES
)


@parametrize_graphs
def test_roots_match_ancestor_traversal(spark, parents):
    expected = []
    for node in parents:
        *path, root = _get_ancestor_chain(parents, node)
        has_cycle = parents[root] in parents
        expected.append((node, None, None) if has_cycle else (node, root, len(path)))
    nodes_df = create_df(spark, list(parents.items()), "id int, parent int")
    assert_same_rows(find_roots(nodes_df, "id", "parent"), expected)


@parametrize_graphs
def test_subtree_totals_match_ancestor_traversal(spark, parents):
    expected = Counter()
    for node in parents:
        expected.update(dict.fromkeys(_get_ancestor_chain(parents, node), node**2))
    rows = [(node, parent, node**2) for node, parent in parents.items()]
    nodes_df = create_df(spark, rows, "id int, parent int, value bigint")
    assert_same_rows(
        subtree_totals(nodes_df, "id", "parent", ["value"]), list(expected.items())
    )


def _assert_near_exact_pagerank(result_df, edges, damping, tolerance):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / len(nodes)
    )
    teleport = np.full(len(nodes), 1 - damping)
    exact_scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport
    )

    actual_nodes, actual_out_weights, scores = zip(*sorted(collect_tuples(result_df)))
    assert (list(actual_nodes), list(actual_out_weights)) == (
        nodes,
        out_weights.ravel().tolist(),
    )
    np.testing.assert_allclose(scores, exact_scores, rtol=tolerance)
    assert np.mean(scores) == pytest.approx(1)


def test_pagerank_is_accurate_on_slowly_converging_graph(spark):
    # A star feeds a chain that ends in a two-node cycle (a rank sink).
    edges = [(leaf, 0, 1) for leaf in range(100, 130)] + [
        (i, i + 1, 2) for i in range(9)
    ]
    edges += [(9, 8, 1), (0, 50, 1), (0, 50, 3), (60, 60, 5), (70, 70, 0)]
    edges_df = create_df(spark, edges, "source int, target int, weight int")
    _assert_near_exact_pagerank(pagerank(edges_df, 0.7, 0.001), edges, 0.7, 0.001)


def test_product_rank_is_within_one_percent_of_exact_pagerank(
    spark, at_scale, awkward_shop
):
    transitions_sql = """
        SELECT if(is_step, came_from, product_id), product_id, is_step::INT
        FROM (SELECT *, lag(product_id) OVER views AS came_from,
                     coalesce(came_from <> product_id
                              AND event_ts <= lag(event_ts) OVER views + INTERVAL 30 MINUTE, false)
                         AS is_step
              FROM (SELECT DISTINCT * FROM activity_log)
              WHERE event_type = 'view' AND device_id IS NOT NULL AND product_id IS NOT NULL
                AND event_ts IS NOT NULL
              WINDOW views AS (PARTITION BY device_id ORDER BY event_ts, event_id))
    """
    edges = collect_tuples(run_sql(awkward_shop, transitions_sql))
    _assert_near_exact_pagerank(product_rank(spark, awkward_shop), edges, 0.85, 0.01)
