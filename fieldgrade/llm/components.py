"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldgrade.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a long, b long); the component is its smallest node.

    Each pass hooks every root to its smallest neighbour, follows the hooks to their ends, and keeps
    only edges between different roots, so edges shrink by at least half a pass. Passes are written
    to the shared folder, which cuts lineage. Self-loops and repeated edges do no harm; a node whose
    only edge is a self-loop is a component of its own.
    """
    names = stored(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
                   .select("node", F.col("node").alias("component")), "components")
    open_edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not open_edges.isEmpty():
        hooks = stored(open_edges.groupBy("a").agg(F.min("b").alias("root")), "hooks")
        while True:
            onward = hooks.select(F.col("a").alias("root"), F.col("root").alias("further"))
            hopped = stored(hooks.join(onward, "root", "left")
                            .select("a", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "hooks")
            hooks = hopped.select("a", "root")
            if hopped.where("moved").isEmpty():
                break
        names = stored(names.join(hooks, F.col("component") == F.col("a"), "left")
                       .select("node", F.coalesce("root", "component").alias("component")), "components")
        ends = hooks.select(F.col("a").alias("old"), F.col("root").alias("new"))
        for end in ("a", "b"):
            open_edges = (open_edges.join(ends, F.col(end) == F.col("old"), "left")
                          .withColumn(end, F.coalesce("new", end)).drop("old", "new"))
        open_edges = stored(open_edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    return names
