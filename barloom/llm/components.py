"""Connected components of an edge list, using only DataFrame operations.

Large-star and small-star steps alternate until every component is a star rooted at its minimum id
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Neither step increases the
edge count or collects a node's neighbours: minima are pre-aggregated, and adaptive query execution
splits skewed joins on high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from barloom.llm.sql import aggregate_by_key
from barloom.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `id` in a two-column edge list with its `component_id`, the minimum reachable id.

    The minimum id of each component is omitted from the result.
    """
    edges = materialize(_canonicalize_edges(links), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.toDF("id", "component_id")


def with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id` from the output of `connected_components`, defaulting to the row's own `id`."""
    return rows.join(components, "id", "left").withColumn(
        "component_id", coalesce("component_id", "id")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate_by_key(edges, "high", least="min(low)").toDF(node_col, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    return edges.join(_min_neighbours(edges, "low"), "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return _canonicalize_edges(joined.selectExpr("IF(low = least, high, low)", "least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
