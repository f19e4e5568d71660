"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the length of the longest path, and the edge count never increases. No step collects a node's neighbours: minima are
aggregated before the shuffle, and the joins salt high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from revlake.operators.joins import salted_join
from revlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for a two-column edge list, where `root` is the smallest node in the component.

    Root nodes and isolated nodes are omitted.
    """
    src, dst = edges.columns
    downward = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    downward = materialize(downward.distinct())
    while not _has_converged(downward):
        downward = materialize(_small_star(materialize(_large_star(downward))))
    return downward


def _large_star(downward: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = downward.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = salted_join(downward, min_neighbours, ["root"], spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(downward: DataFrame) -> DataFrame:
    """Keep only each node's edge to its minimum neighbour, and connect its other smaller neighbours to that minimum."""
    min_neighbours = downward.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = salted_join(downward, min_neighbours, ["node"], spread_by="root")
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(downward: DataFrame) -> bool:
    """Return whether every component is a star, meaning that every node with an outgoing edge has degree one."""
    endpoints = downward.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("side") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()
