"""Test connected components against a flood-fill reference implementation."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from review_trust.operators import components
from tests.support.compare import assert_rows


def flood_fill(edges: list[tuple[str, str]]) -> dict[str, str]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


@pytest.fixture(scope="module")
def links():
    """Return shuffled edges for a 300-node path, a star, a sparse graph and ID sorting edge cases."""
    rng = random.Random(3)
    path_nodes = rng.sample([f"c{i}" for i in range(300)], 300)
    edges = [*zip(path_nodes, path_nodes[1:]), *((f"h{i}", "hub") for i in range(100))]
    edges += [rng.sample([f"t{i}" for i in range(150)], 2) for _ in range(90)]
    edges += [("😀", "Ａ"), ("", " ")]
    return [(max(edge), min(edge)) for edge in rng.sample(edges, len(edges))]


def test_finds_components_across_partitions(spark, configure, links):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    components_df = components.connected_components(
        spark.createDataFrame(links, "node string, root string")
    )
    assert_rows(components_df, flood_fill(links).items())


def test_path_compression_preserves_connectivity_at_memory_limit(monkeypatch, links):
    monkeypatch.setattr(components, "NODES_IN_MEMORY", 40)
    edge_table = pa.table(list(zip(*links)), names=["node", "root"])
    compressed = pa.Table.from_batches(
        components._compress_local_paths(edge_table.to_batches(25))
    )
    assert flood_fill(list(zip(*compressed.to_pydict().values()))) == flood_fill(links)
