"""Distributed connected components, for graphs that need not fit on one machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources.scratch import Materializer


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    lookup = labels.toDF("follower", "leader")
    joined = df.join(lookup, F.col(column) == F.col("follower"), "left")
    return joined.withColumn(column, F.coalesce("leader", column)).select(df.columns)


def connected_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Label each ``node`` in an edge list (two integer columns) with a node of its ``component``.

    Each iteration assigns every node to the lowest-ranked of itself and its neighbours, then
    contracts the graph to the edges between those groups. The ranking alternates between node id,
    which collapses a star at once, and a hash, which shortens a chain by a constant factor
    (Bögeholz et al., 2020), so the number of iterations is logarithmic. Each iteration is
    materialized to survive executor loss.
    """
    edges = edges.toDF("node", "other")
    mappings = []
    for iteration in count():
        endpoint = F.explode(F.array("node", "other"))
        neighbours = edges.select(endpoint.alias("member"), endpoint.alias("neighbour"))
        rank = (
            F.xxhash64("neighbour", F.lit(iteration))
            if iteration % 2
            else F.col("neighbour")
        )
        leaders = checkpoint(
            neighbours.groupBy("member").agg(
                F.min_by("neighbour", rank).alias("leader")
            )
        )
        mappings.append(leaders.toDF("node", "component"))
        contracted = relabel_nodes(
            relabel_nodes(edges, "node", leaders), "other", leaders
        )
        sorted_ends = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges = checkpoint(
            contracted.filter(F.col("node") != F.col("other"))
            .select(*sorted_ends)
            .distinct()
        )
        if edges.isEmpty():
            break
    labels = mappings.pop()
    while mappings:
        labels = relabel_nodes(mappings.pop(), "component", labels)
    return labels
