import random

import pytest

from flowgauge.llm.components import with_component_minimum
from flowgauge.session import materialize
from tests.llm.support import min_node_by_component, table

_RANDOM_EDGES = [
    tuple(random.Random(seed).sample(range(130, 399), 2)) for seed in range(150)
]
GRAPHS = {
    "no links": [],
    "chain": [(node, node + 1) for node in range(399)],
    "hub and scraps": [(399, node) for node in range(130)] + _RANDOM_EDGES,
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_brute_force(spark, many_tasks, name):
    nodes_df = materialize(spark.range(400).selectExpr("id AS node", "id AS value"))
    edges_df = table(
        spark,
        [(src, [dst]) for src, dst in GRAPHS[name]],
        "node LONG, neighbours ARRAY<LONG>",
    )
    actual = with_component_minimum(
        nodes_df, edges_df.select("node", "neighbours"), "value", links_per_task=20
    ).collect()
    expected = min_node_by_component(range(400), GRAPHS[name])
    assert sorted((row.node, row.minimum) for row in actual) == sorted(expected.items())
