"""Connected components of the bipartite user-movie rating graph.

Each user is first contracted into their lowest-id movie, which leaves a graph of movies only. While
that graph is too large for one task, each node is contracted into its neighbour with the lowest
random priority. This shrinks any graph, even a long chain, by a constant factor per iteration
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.functions.frames import PAIR_KEYS, aggregate, union_all
from reelrank.functions.skew import join_skewed
from reelrank.limits import TASK_ROWS
from reelrank.sources.folders import materialize

ROOTS_SCHEMA = "node LONG, root LONG"


def rating_components(events: DataFrame) -> DataFrame:
    """Label every user and movie with its ``component`` (lowest user id) and component size."""
    user_nodes = materialize(
        aggregate(events, ["user_id"], node="min(movie_id)"), "anchors"
    )
    pairs_with_nodes = join_skewed(events.select(PAIR_KEYS), user_nodes, ["user_id"])
    roots = connected_roots(
        pairs_with_nodes.selectExpr("node", "movie_id AS other").distinct()
    )
    members = union_all(
        join_skewed(user_nodes, roots, ["node"]).selectExpr(
            "'user' AS side", "user_id AS id", "root"
        ),
        roots.selectExpr("'movie' AS side", "node AS id", "root"),
    )
    components = aggregate(
        members,
        ["root"],
        component="min(IF(side = 'user', id, NULL))",
        component_users="count_if(side = 'user')",
        component_movies="count_if(side = 'movie')",
    )
    return join_skewed(members, materialize(components, "components"), ["root"]).drop(
        "root"
    )


def connected_roots(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` at either end of an edge to the ``root`` of its connected component."""
    edges = materialize(edges, "links")
    if edges.count() <= TASK_ROWS.of(edges.sparkSession):
        # Reduce each partition to one edge per node, then merge the results in a single task.
        local_roots = edges.mapInArrow(_roots_in_memory, ROOTS_SCHEMA).toDF(
            "node", "other"
        )
        return materialize(
            local_roots.repartition(1).mapInArrow(_roots_in_memory, ROOTS_SCHEMA),
            "roots",
        )

    neighbours = edges.selectExpr(
        "stack(4, node, node, node, other, other, node, other, other) AS (node, near)"
    )
    leaders = aggregate(
        neighbours, ["node"], leader=f"min_by(near, xxhash64(near, {depth}))"
    )
    leaders = materialize(leaders, "leaders")
    labelled_edges = join_skewed(edges, leaders, ["node"])
    labelled_edges = join_skewed(
        labelled_edges, leaders.toDF("other", "other_leader"), ["other"], like=edges
    )
    contracted = labelled_edges.filter("leader != other_leader").selectExpr(
        "least(leader, other_leader) AS node", "greatest(leader, other_leader) AS other"
    )
    leader_roots = connected_roots(contracted.distinct(), depth + 1).toDF(
        "leader", "root"
    )
    roots = join_skewed(leaders, leader_roots, ["leader"], "left")
    return materialize(
        roots.selectExpr("node", "coalesce(root, leader) AS root"), "roots"
    )


def _roots_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each node's root using vectorized union-find with path compression."""
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
