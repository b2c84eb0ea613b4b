"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    struct,
    xxhash64,
)

from wakeline.llm.steps import settle


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the (``a``, ``b``) edge list a ``label``: the representative node of its component.

    Each iteration labels every node with the minimum of itself and its neighbours, and the edges between
    different labels form the next, contracted graph. Nodes are ordered by hash, so a path of any length
    shrinks by a steady factor, and a star collapses in two iterations. A high-degree node costs one partial
    aggregate per task, and adaptive query execution handles its join skew. ``edges`` is read more than once.
    """
    label_maps = []
    while not edges.isEmpty():
        nodes = edges.select(
            explode(array("a", "b")).alias("node"),
            least(_node_sort_key("a"), _node_sort_key("b")).alias("low"),
        )
        label_map = settle(
            nodes.groupBy("node").agg(F.min("low")["name"].alias("label")),
            "component-names",
        )
        label_maps.append(label_map)
        edges = settle(contract_edges(edges, label_map), "component-links")

    labels = (
        label_maps.pop()
        if label_maps
        else edges.select(col("a").alias("node"), col("a").alias("label"))
    )
    for label_map in reversed(label_maps):
        labels = settle(relabel(label_map, "label", labels), "component-labels")
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels. Nodes without a label are left unchanged."""
    label_map = labels.select(col("node").alias(column), col("label").alias("new_name"))
    return (
        df.join(label_map, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )


def contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabeled = relabel(relabel(edges, "a", labels), "b", labels).filter(
        col("a") != col("b")
    )
    return relabeled.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _node_sort_key(node_col: str) -> Column:
    return struct(xxhash64(node_col).alias("hash"), col(node_col).alias("name"))
