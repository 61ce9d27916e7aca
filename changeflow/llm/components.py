"""Connected components (Kiveris et al., "Connected components in MapReduce and beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from changeflow.operators.skew import salted_join
from changeflow.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Each input edge must point from a ``node`` to a smaller ``root``. The smallest node of a
    component has no output row. Large-star and small-star steps alternate until no edge changes.
    They never increase the edge count and need only each node's smallest neighbour, which is
    pre-aggregated and joined back, with salting for high-degree nodes.
    """
    edges = materialize(edges.select("node", "root", lit(True).alias("moved")), "links")
    while not edges.where("moved").isEmpty():
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )
    return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "onward")
    return salted_join(
        edges, min_roots, ["root"], "left", spread_by=["node"]
    ).selectExpr(
        "node", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's edge to its smallest root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(
        F.min("root").alias("least"), bool_or("moved").alias("moved")
    )
    joined = salted_join(
        edges, min_roots.drop("moved"), ["node"], "inner", spread_by=["root"]
    )
    return min_roots.toDF("node", "root", "moved").union(
        joined.where("root > least").selectExpr("root", "least", "true")
    )
