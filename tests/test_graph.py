"""Validate the graph algorithms against brute-force reference results."""

import random

import numpy as np
import pytest

from rowtide.analytics.identity import build_id_lineage
from rowtide.operators import graph
from rowtide.plans.analytics import product_rank
from rowtide.plans.sql import load_statement
from tests.support import CHANGES, make_row_change, create_dataframe, run_sql, values


def compute_exact_pagerank(nodes, edges, damping):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - damped_transitions.T, teleport))
    )


def test_connected_components_handles_chain_star_and_cycle(spark, as_if_huge):
    chain = random.Random(0).sample(range(100), 100)
    star = [(250, leaf) for leaf in range(200, 300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (-2, -1),
        (7000, 7000),
    ]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    components = (range(-3, 0), range(100), range(200, 300))
    assert values(result_df) == [
        (node, nodes[0]) for nodes in components for node in nodes
    ]


def test_id_lineage_handles_cyclic_key_changes(spark):
    ids = [1, 2, 3] * 7 + [1]
    key_changes = enumerate(zip(ids, ids[1:]))
    changes = [
        make_row_change(row_id, op, pos)
        for pos, id_pair in key_changes
        for row_id, op in zip(id_pair, "dc")
    ]
    actual = values(
        build_id_lineage(create_dataframe(spark, CHANGES, changes + changes)),
        "log_pos",
        "final_id",
        "n_moves",
    )
    assert actual == [(pos, 1, 21 - pos) for pos in range(21)]


def test_pagerank_converges_when_scores_exceed_broadcast_threshold(spark, as_if_huge):
    randrange = random.Random(0).randrange
    pairs = {(randrange(20), randrange(25)) for _ in range(50)} | {
        (0, node) for node in range(25)
    }
    nodes = range(30)
    edges = [(*pair, 1 + randrange(5)) for pair in sorted(pairs)]
    ranks_df = graph.page_rank(
        spark.range(30).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        tolerance=1e-5,
    )
    expected = compute_exact_pagerank(nodes, edges, 0.85)
    actual = dict(ranks_df.collect())
    assert sum(abs(actual[node] - expected[node]) for node in nodes) <= 1e-5


def test_product_rank_matches_exact_pagerank(spark, data_root):
    data_dir = data_root / "sf0.01"
    edges = run_sql(data_dir, load_statement("browsing_steps")).to_pandas()
    nodes_sql = (
        "SELECT DISTINCT product_id FROM user_activity_log WHERE event_type = 'view'"
    )
    nodes = run_sql(data_dir, nodes_sql)["product_id"].to_pylist()
    result = (
        product_rank(spark, str(data_dir)).toArrow().to_pandas().set_index("product_id")
    )
    expected = compute_exact_pagerank(nodes, edges.itertuples(index=False), 0.85)
    assert result["score"].to_dict() == pytest.approx(expected, rel=1e-9)
    in_weights = (
        edges.groupby("product_id")["weight"].sum().reindex(nodes, fill_value=0)
    )
    assert result["in_weight"].to_dict() == in_weights.to_dict()
