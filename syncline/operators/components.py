"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the size of a component, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.operators.keyed import lookup
from syncline.sources.folders import Stage, staged


def connected_components(edges: DataFrame, stage: Stage = staged) -> DataFrame:
    """Map each ``node`` of a two-column edge table to the ``root`` (minimum node) of its component.

    Roots have no row of their own. Neighbours are aggregated without being collected into lists, so
    high-degree nodes are safe. Each iteration's edges are materialised with ``stage``.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = stage(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _has_converged(directed_edges):
        directed_edges = stage(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each edge's larger node to the minimum of its smaller node and that node's neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(source.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_larger").alias("n_down"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("n_down") > 0) & (F.col("n_links") > 1)).isEmpty()
