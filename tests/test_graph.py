"""Tests that compare the iterative graph algorithms with sequential reference implementations."""

import random
from collections import Counter

import pytest

from starcast.operators.components import find_component_roots
from starcast.operators.graph import find_bipartite_core
from starcast.plans import neighborhood_sql, ratings_sql
from starcast.plans.inputs import Inputs
from starcast.plans.neighborhood import similarity_components
from starcast.plans.ratings import dense_rating_core
from tests.brute_force import RATINGS_DDL, to_valid_ratings_frame
from tests.compare import assert_rows_equal, query_rows


def compute_reference_k_core(rows, min_degrees: dict[str, int]) -> list[tuple]:
    ratings = to_valid_ratings_frame(rows)
    edges = {
        (("user", u), ("business", b)) for u, b in zip(ratings.user, ratings.business)
    }
    initial_degrees = degrees = Counter(node for edge in edges for node in edge)
    while any(
        degree < min_degrees[node_type] for (node_type, _), degree in degrees.items()
    ):
        edges = {
            edge
            for edge in edges
            if all(degrees[node] >= min_degrees[node[0]] for node in edge)
        }
        degrees = Counter(node for edge in edges for node in edge)
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_dense_core_matches_reference_k_core(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_reference_k_core(
        Inputs(spark, data_dir).ratings().collect(), {"user": 4, "business": 6}
    )
    assert expected
    assert_rows_equal(dense_rating_core(spark, data_dir), expected)


def test_k_core_prunes_entire_dangling_chain(spark):
    core_edges = [("0", "0"), ("0", "core"), ("core", "0"), ("core", "core")]
    chain_edges = [(str(i + 1), str(i + offset)) for i in range(5) for offset in (0, 1)]
    ratings = spark.createDataFrame(
        [(0, *edge, 3.0) for edge in core_edges + chain_edges], RATINGS_DDL
    )
    users = [("user", "0", 2, 2), ("user", "core", 2, 2)]
    businesses = [("business", "0", 2, 3), ("business", "core", 2, 2)]
    assert_rows_equal(find_bipartite_core(ratings, 2, 2), users + businesses)


def test_component_root_is_smallest_node_in_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (601, 600),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(find_component_roots(edges_df), expected)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_similarity_components_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    businesses = [row[0] for row in query_rows(ratings_sql.BUSINESS_MEANS, data_dir)]
    similarities = query_rows(neighborhood_sql.ITEM_SIMILARITY, data_dir)
    components = find_connected_components(
        businesses, [row[:2] for row in similarities if row[3] > 0.8]
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert max(size for _, _, size in expected) > 2
    assert_rows_equal(similarity_components(spark, data_dir), expected)
