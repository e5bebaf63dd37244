import random

from stockwright.llm.components import connected_components
from tests.llm.support import make_df, brute_force_components


def test_labels_path_star_and_random_components_with_min_node_id(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = list(zip(path, path[1:])) + [(99, leaf) for leaf in range(50, 90)]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(60)]
    nodes = sorted({node for edge in edges for node in edge})
    edge_set = set(map(frozenset, edges))
    components = brute_force_components(
        nodes, lambda a, b: {nodes[a], nodes[b]} in edge_set
    )
    degenerate_edges = [edges[0], (500, 500), (None, 3), (501, None)]
    actual = connected_components(
        make_df(spark, edges + degenerate_edges, "node bigint, parent bigint")
    )
    assert sorted(actual.collect()) == [
        (node, component[1]) for node, component in zip(nodes, components)
    ]
