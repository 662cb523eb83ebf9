"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows with the logarithm of a component's size, not with its diameter. Each step is an
aggregation and a salted join, so no node's neighbours are gathered in one task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from review_trust.functions.columns import named
from review_trust.operators.skew import lookup
from review_trust.runtime.scratch import checkpoint, spill, temporary_spills
from review_trust.runtime.shipping import ship_package

# Number of nodes at which a task flushes and resets its in-memory union-find.
NODES_IN_MEMORY = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked `node` with its component's `root`, which is the smallest node.

    `links` has the columns `node` and `root`, both strings or both integers, with `root < node`.
    Root nodes have no row in the output.
    """
    ship_package(links.sparkSession)
    links = links.select("node", "root")
    with temporary_spills(links.sparkSession):
        while True:
            links = spill(
                links.mapInArrow(
                    _compress_local_paths, links.schema.simpleString()
                ).distinct()
            )
            if _is_star_forest(links):
                return checkpoint(links)
            links = _small_star(spill(_large_star(links)))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has a single root that is not itself linked to a smaller node."""
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    node_stats = endpoints.groupBy("id").agg(
        *named(links="count(*)", is_leaf="bool_or(is_leaf)")
    )
    return node_stats.filter("is_leaf AND links > 1").isEmpty()


def _find_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(*named(lowest="min(root)"))


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each link from its root to that root's smallest neighbour, if smaller."""
    min_roots = _find_min_roots(links).withColumnRenamed("node", "root")
    return lookup(links, min_roots, ["root"]).select(
        "node", *named(root="coalesce(lowest, root)")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other roots to the node's smallest root."""
    return (
        lookup(links, _find_min_roots(links), ["node"])
        .select(*named(node="IF(root = lowest, node, root)", root="lowest"))
        .distinct()
    )


def _compress_local_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse a partition's links into star graphs with union-find to reduce iterations."""
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush(id_type: pa.DataType) -> pa.RecordBatch:
        nodes = list(parents)
        columns = {"node": nodes, "root": [find_root(node) for node in nodes]}
        parents.clear()
        return pa.record_batch(
            {name: pa.array(ids, id_type) for name, ids in columns.items()}
        )

    for batch in batches:
        for endpoints in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find_root, endpoints))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= NODES_IN_MEMORY:
            yield flush(batch["node"].type)
    if parents:
        yield flush(batch["node"].type)
