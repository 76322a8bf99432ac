"""Test graph and similarity operators against brute-force references, on inputs the sample data does not cover."""

import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import frame, to_sorted_tuples
from venuedex.operators import graphs
from venuedex.operators.graphs import connected_components, page_rank, spread_labels
from venuedex.operators.similarity import edit_distance_join

EDGE_SCHEMA = "a int, b int"


@pytest.mark.parametrize(
    ("session", "edges_per_task"), [("spark", 10_000), ("many_tasks", 40)]
)
def test_connected_components_on_long_chain_star_and_cycle(
    request, monkeypatch, session, edges_per_task
):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", edges_per_task)
    spark = request.getfixturevalue(session)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001 + leaf) for leaf in range(200)
    ]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    nodes_by_component = defaultdict(set)
    for node, component in to_sorted_tuples(
        connected_components(frame(spark, EDGE_SCHEMA, edges).repartition(12))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_graphs_without_edges(spark):
    assert connected_components(frame(spark, EDGE_SCHEMA, [(1, 1)])).count() == 0
    assert page_rank(frame(spark, EDGE_SCHEMA, []), 2, 0.85).count() == 0


def test_page_rank_matches_brute_force_before_convergence(spark):
    edges = [(0, 1), (1, 2), (2, 0), (2, 3), (4, 0), (5, 6), (6, 5)]
    scores = dict(
        to_sorted_tuples(
            page_rank(frame(spark, EDGE_SCHEMA, edges), 7, 0.9).select("node", "score")
        )
    )
    assert scores == pytest.approx(brute_force.page_rank(edges, 7, 0.9), abs=1e-12)


def test_label_propagation_on_chain_breaks_ties_by_smallest_label(spark):
    labels = {0: "west", 14: "east"}
    neighbours = {node: {node - 1, node + 1} & set(range(15)) for node in range(15)} | {
        20: {21},
        21: {20},
    }
    nodes = [
        (node, labels.get(node), ",".join(map(str, adjacent - labels.keys())))
        for node, adjacent in neighbours.items()
    ]
    graph_df = frame(spark, "node int, label string, near string", nodes)
    propagated_df = spread_labels(
        graph_df.selectExpr(
            "node", "label", "CAST(split(near, ',') AS array<int>) AS listeners"
        )
    )
    expected = brute_force.propagate_labels(labels, neighbours)
    assert expected[7] == ("east", 7)
    assert {
        node: (label, step) for node, label, step in to_sorted_tuples(propagated_df)
    } == expected


@pytest.mark.parametrize("bucket_limit", [10_000, 60])
def test_edit_distance_join_finds_all_pairs_regardless_of_bucket_limit(
    spark, bucket_limit
):
    rng = random.Random(4)
    stems = {"".join(rng.choices("abé🌿", k=rng.randrange(7))) for _ in range(250)}
    texts = sorted(stems | {f"{stem} bar" for stem in stems})
    df = frame(spark, "text string", zip(texts))
    lengths_expr = "sequence(length(text) - 2, length(text) + 2)"
    pairs_df = edit_distance_join(
        df, df, radius="2", target_lengths=lengths_expr, bucket_limit=bucket_limit
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b, 2)) for a in texts for b in texts
    )
    assert to_sorted_tuples(pairs_df) == [
        pair for pair in distances if pair[2] is not None
    ]


def test_edit_distance_join_compares_long_strings_in_full(spark):
    long_text = "".join(random.Random(5).choices("abcdef ", k=20_000))
    df = frame(
        spark, "text string", [(long_text,), (long_text + "xy",), (long_text[::-1],)]
    )
    lengths_expr = "sequence(length(text), length(text) + length(text) div 9)"
    pairs_df = edit_distance_join(
        df,
        df,
        radius="size div 10",
        target_lengths=lengths_expr,
        condition="probe != target",
    )
    assert to_sorted_tuples(pairs_df) == [(long_text, long_text + "xy", 2)]
