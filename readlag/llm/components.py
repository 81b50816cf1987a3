"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readlag.session import written_copy


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``, long) with its component.

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Each round points every node at its smallest neighbour, follows the
    pointers twice and shrinks the graph to the links between the nodes
    pointed at.  The number of links falls at least by half each round for
    all but contrived graphs, and a star or a clique is done in one.  Rows
    with a null end and links from a node to itself add nothing but the node.

    Every round's tables are written to the shared folder: plans stay short,
    and joins on a node with very many links can be split by Spark.
    """
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).where("node is not null")
    found = None
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written_copy(links, "links")
    nodes = written_copy(ends.distinct(), "nodes")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = written_copy(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                            .select("node", F.least("node", "to").alias("to")), "pointers")
        for _ in range(2):
            onward = step.select(F.col("node").alias("to"), F.col("to").alias("further"))
            step = written_copy(step.join(onward, "to").select("node", F.col("further").alias("to")), "pointers")
        found = step.withColumnRenamed("to", "component") if found is None else written_copy(
            found.join(step.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), "components")
        links = written_copy(
            links.join(step.toDF("a", "a_to"), "a").join(step.toDF("b", "b_to"), "b").where("a_to <> b_to")
            .select(F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b")).distinct(), "links")
    if found is None:
        return nodes.select("node", F.col("node").alias("component"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
