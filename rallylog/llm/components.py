"""Connected components by iterative contraction of hash-partitioned nodes.

Based on Park et al., "Partition aware connected component computation in distributed systems".
Nodes are hashed into groups. Each task finds the components of its local edges and sends each
node's *root*, the smallest reachable node, to that node's group. The root's group receives one
representative node per task, so even very large components do not skew the edges per task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylog.llm.arrays import mix64
from rallylog.llm.tasks import (
    Columns,
    group_count,
    group_of,
    map_groups,
    stage_and_clean_shuffles,
)

_LINKS_PER_GROUP = 1 << 18
_FOREST_SCHEMA = "node long, root long, at_home boolean, groups array<int>"


def connected_components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node. A component's root is its smallest node.

    ``links`` is an edge list with two columns of node IDs. Iteration stops when all tasks agree on
    every root. The number of iterations is roughly logarithmic in the longest path.
    """
    groups = group_count(links.sparkSession, links.count(), _LINKS_PER_GROUP)

    def contract_groups(df: DataFrame) -> DataFrame:
        contract = partial(_contract, groups)
        return stage_and_clean_shuffles(
            map_groups(contract, _FOREST_SCHEMA, df, key="group", groups=groups)
        )

    # One node may appear in most edges, so the first iteration hashes both endpoints to avoid skew.
    edges_df = links.toDF("node", "root").withColumn(
        "group", group_of(groups, "node", "root")
    )
    forest_df = contract_groups(edges_df)
    while True:
        target_group = F.explode(F.array_distinct("groups")).alias("group")
        forest_df = contract_groups(forest_df.select("node", "root", target_group))
        convergence_df = forest_df.groupBy("node").agg(
            (F.min("root") == F.max("root")).alias("agreed")
        )
        if convergence_df.where("NOT agreed").count() == 0:
            return forest_df.where("at_home AND node != root").select("node", "root")


def _contract(groups: int, group: int, links: pa.Table) -> Columns:
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    roots = _union_find_roots(len(nodes), inverse)
    node_groups = (mix64(nodes) % groups).astype(int)
    local_indices = np.flatnonzero(node_groups == group)
    extra_groups = node_groups.copy()
    representatives = local_indices[
        np.unique(roots[local_indices], return_index=True)[1]
    ]
    extra_groups[representatives] = node_groups[roots[representatives]]
    return {
        "node": nodes,
        "root": nodes[roots],
        "at_home": node_groups == group,
        "groups": pa.FixedSizeListArray.from_arrays(
            np.column_stack([node_groups, extra_groups]).ravel(), 2
        ),
    }


def _union_find_roots(num_nodes: int, links: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: link each root to its smallest neighbour, then compress paths."""
    roots = np.arange(num_nodes)
    while (roots[links[0]] != roots[links[1]]).any():
        np.minimum.at(roots, roots[links].max(axis=0), roots[links].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
