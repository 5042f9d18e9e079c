"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenstep.llm.frames import salt_expr
from evenstep.operators.skew import with_totals
from evenstep.workspace import materialize

_SYMMETRIC_EDGES_EXPR = "stack(2, key, root, root, key) AS (centre, neighbour)"


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = edges.selectExpr(_SYMMETRIC_EDGES_EXPR).groupBy("centre")
    return (
        by_node.agg(F.expr("count(*) > 1 AND bool_or(neighbour < centre) AS is_open"))
        .filter("is_open")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_totals(
        edges.selectExpr(_SYMMETRIC_EDGES_EXPR),
        ["centre"],
        salt_expr(edges, "neighbour"),
        least="min(neighbour)",
    )
    return adjacency.filter("neighbour > centre").selectExpr(
        "neighbour AS key", "least(centre, least) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    adjacency = with_totals(edges, ["key"], salt_expr(edges, "root"), least="min(root)")
    return adjacency.selectExpr("if(root = least, key, root) AS key", "least AS root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``key`` to a smaller ``root``.

    Component roots have no row of their own. Converges in a polylogarithmic number of iterations, even on long chains.
    """
    steps = [_large_star, _small_star]
    edges = materialize(edges.select("key", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(steps[0](edges).distinct())
        steps.reverse()
    return edges
