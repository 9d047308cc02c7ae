"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic
in path length, and no step collects a whole component or a node's adjacency list into a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.operators.skew import skew_safe_join
from quotemill.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the minimum node in its component.

    Nodes that are their own root are omitted.
    """
    links_df = edges_df.toDF("node", "root")
    while True:
        links_df = materialize(
            links_df.hint("rebalance").mapInArrow(_contract_edges, links_df.schema),
            "components",
        )
        if _is_star_forest(links_df):
            return links_df
        links_df = _small_star(_large_star(links_df))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within each batch, linking every node directly to the minimum node reachable in that batch.

    Like a map-side combine, this preserves the components and reduces the work left for the distributed steps.
    """
    for batch in batches:
        parents: dict = {}
        for edge in zip(*(column.to_pylist() for column in batch.columns)):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        yield pa.record_batch(
            [nodes, [_find_root(parents, node) for node in nodes]], schema=batch.schema
        )


def _find_root(parents: dict, node):
    root = node
    while root in parents:
        root = parents[root]
    while node != root:
        parents[node], node = root, parents[node]
    return root


def _large_star(links_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood. Edges point from larger to smaller."""
    min_neighbour_df = (
        links_df.groupBy("node")
        .agg(*aliased_columns(least="min(root)"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(links_df, min_neighbour_df, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    min_neighbour_df = links_df.groupBy("node").agg(*aliased_columns(least="min(root)"))
    joined_df = skew_safe_join(links_df, min_neighbour_df, ["node"])
    return joined_df.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(links_df: DataFrame) -> bool:
    """Check for convergence: every node links to exactly one root, and no root links to another node."""
    by_vertex = links_df.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    ).groupBy("vertex")
    return (
        by_vertex.agg(*aliased_columns(tangled="bool_or(has_root) AND count(*) > 1"))
        .filter("tangled")
        .isEmpty()
    )
