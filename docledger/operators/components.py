"""Connected components of an edge list.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), so a long chain converges in a logarithmic number of iterations.
Between iterations, components are merged locally within each partition, which saves most of them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, xxhash64

from docledger.operators.joins import lookup_join
from docledger.session import materialize_to_scratch

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` and `peer` of a non-loop edge to the smallest node in its component.

    Returns `node` and `root`. Nodes may be numbers or strings. `edges` is read several times, so it
    should be materialized. `task_links` is the approximate maximum number of edges per task.
    """
    directed = edges.selectExpr(
        "greatest(node, peer) as node", "least(node, peer) as peer"
    )
    # A leaf whose only edge points to a smaller node does not affect connectivity. Deferring leaves
    # until the end keeps even very large groups of duplicates out of the iterations.
    stars = _contract_to_stars(
        lookup_join(directed, _find_unconverged_nodes(directed), ["node"], "left_semi"),
        task_links,
    )
    with_roots = lookup_join(
        directed, stars.selectExpr("node as peer", "peer as root"), ["peer"]
    )
    endpoints = with_roots.selectExpr(
        "explode(array(node, peer)) as node", "coalesce(root, peer) as root"
    )
    return endpoints.distinct()


def _contract_to_stars(edges: DataFrame, task_links: int) -> DataFrame:
    """Contract each component to a star, with every `node` pointing directly to the smallest."""
    edges = materialize_to_scratch(edges, "links")
    # Iterations never add edges, so the initial count is an upper bound.
    num_partitions = edges.count() // task_links + 1
    while True:
        partitioned = edges.repartition(num_partitions, xxhash64("node", "peer"))
        edges = materialize_to_scratch(
            partitioned.mapInPandas(_merge_partition, edges.schema), "links"
        )
        if _find_unconverged_nodes(edges).isEmpty():
            return edges
        edges = _small_star(materialize_to_scratch(_large_star(edges), "links"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge (larger `node` to smaller `peer`) to the peer's neighbourhood minimum."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    joined = lookup_join(edges, min_peers.withColumnRenamed("node", "peer"), ["peer"])
    return joined.select("node", coalesce("lowest", "peer").alias("peer"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    joined = lookup_join(edges, min_peers, ["node"], "inner")
    return joined.selectExpr(
        "if(peer = lowest, node, peer) as node", "lowest as peer"
    ).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with an outgoing edge and degree > 1. A star has no such nodes."""
    endpoints = edges.selectExpr("stack(2, node, true, peer, false) as (node, points)")
    is_unconverged = bool_or("points") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
    )


def _merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with one from each node to its local component's minimum."""
    batches = list(batches)
    if not batches:
        return
    endpoints = [batch[column] for column in ("node", "peer") for batch in batches]
    codes, nodes = pd.factorize(pd.concat(endpoints), sort=True)
    roots = union_components(np.arange(len(nodes)), *np.split(codes, 2))
    is_child = roots != np.arange(len(nodes))
    yield pd.DataFrame({"node": nodes[is_child], "peer": nodes[roots[is_child]]})


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's component minimum after merging edges (`left`, `right`) into `roots`."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
