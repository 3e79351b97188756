"""Graph algorithms on edge tables that avoid collecting the neighbours of high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    struct,
    when,
)

from ledgermatch.operators.joins import skew_safe_join
from ledgermatch.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the smallest node ID reachable from it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star. A long path takes a logarithmic number of iterations, not one per edge.
    """
    canonical_edges = materialize(
        edges.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        ).distinct()
    )
    current_edges = canonical_edges.filter("high != low")
    while True:
        current_edges = materialize(_small_star(_large_star(current_edges)))
        if current_edges.filter("moved").isEmpty():
            break
    nodes = canonical_edges.select(
        explode(array("high", "low")).alias("node")
    ).distinct()
    roots = current_edges.select(col("high").alias("node"), "low")
    return nodes.join(roots, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if it has one."""
    joined = skew_safe_join(edges, _min_neighbour(edges, "low"), "low")
    return joined.select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    is_min_neighbour = col("low") == col("lowest")
    updated_edges = skew_safe_join(
        edges, _min_neighbour(edges, "high"), "high", "inner"
    ).select(
        when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | ~is_min_neighbour).alias("moved"),
    )
    return updated_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def find_directed_triangles(edges: DataFrame, graph_col: str) -> DataFrame:
    """Return all three rotations of each cycle a -> b -> c -> a, with the edge weights ``bc`` and ``ca``.

    ``edges`` has one row per ``graph_col``, ``src`` and ``dst``, with a ``weight`` and no self-loops. Each triangle is
    enumerated from its lowest-degree node, so a hub only pairs up neighbours of higher degree, and m edges produce
    at most about m^1.5 candidates (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last
    Reducer", 2011).
    """
    degrees = (
        edges.select(graph_col, explode(array("src", "dst")).alias("node"))
        .groupBy(graph_col, "node")
        .count()
    )
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges,
            degrees.toDF(graph_col, endpoint, f"{endpoint}_degree"),
            [graph_col, endpoint],
            "inner",
        )
    is_degree_ascending = array("src_degree", "src") < array("dst_degree", "dst")
    edges = materialize(
        edges.select(
            graph_col, "src", "dst", "weight", is_degree_ascending.alias("uphill")
        )
    )

    def alias_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.drop("uphill").toDF(graph_col, src, dst, src + dst)

    wedges = alias_edges(edges.filter("uphill"), "a", "b").join(
        alias_edges(edges.filter("NOT uphill"), "c", "a"), [graph_col, "a"]
    )
    triangles = wedges.join(alias_edges(edges, "b", "c"), [graph_col, "b", "c"])
    rotations = [
        struct(
            *(
                col(old).alias(new)
                for old, new in zip(
                    (x, y, z, y + z, z + x), ("a", "b", "c", "bc", "ca")
                )
            )
        )
        for x, y, z in ("abc", "bca", "cab")
    ]
    return triangles.select(graph_col, inline(array(*rotations)))
