import random

import pyarrow as pa

from casetally.operators import graphs
from tests.support.frames import sort_rows, collect_tuples


def test_find_roots_matches_naive_traversal(spark):
    chain = {node: node - 1 for node in range(1, 131)}
    cycle_with_tail = {200: 201, 201: 202, 202: 200} | {
        node: node - 1 for node in range(203, 240)
    }
    rng = random.Random(5)
    random_graph = {node: rng.randrange(300, 420) for node in range(300, 400)}
    parents = chain | cycle_with_tail | random_graph | {-7: -7, -8: -7}

    def find_root(start: int) -> tuple:
        node = start
        for depth in range(len(parents) + 1):
            if node not in parents:
                return start, node, depth
            node = parents[node]
        return start, None, None

    edges = pa.table({"node": list(parents), "parent": list(parents.values())})
    assert collect_tuples(graphs.find_roots(spark.createDataFrame(edges))) == sort_rows(
        map(find_root, parents)
    )


def test_connected_components_match_naive_set_union(spark):
    rng = random.Random(6)
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), (900, 900)]
    edges += [(500, leaf) for leaf in range(400, 600)]
    edges += [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(110)
    ] * 2

    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    table = pa.table(dict(zip(("node", "neighbour"), zip(*edges))))
    assert collect_tuples(
        graphs.connected_components(spark.createDataFrame(table))
    ) == sort_rows(expected)
