"""Connected components: distributed over an edge table, or with in-memory union-find within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from earshot.llm.staging import limit_partitions, stage, stage_with_metrics
from earshot.operators.skew import lookup


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node, component_id` for every non-root node. A component's root, and its id, is its minimum node.

    `pairs` is a materialized edge list. Large-star and small-star steps (Kiveris et al., 2014) reattach
    each node to smaller neighbors until every component is a star. Each step uses a pre-aggregated minimum
    and a salted join, so even a hub with a third of all edges does not cause task skew.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    num_edges = pairs.count()
    edges = stage(
        limit_partitions(oriented.filter("node != parent").distinct(), num_edges),
        "edges",
    )
    while True:
        min_parents, num_multi_parent = _get_min_parents(edges, num_edges)
        if num_multi_parent:
            edges = stage(
                limit_partitions(_small_star(edges, min_parents), num_edges), "edges"
            )
            min_parents, _ = _get_min_parents(edges, num_edges)
        updated_edges = limit_partitions(_large_star(edges, min_parents), num_edges)
        edges, metrics = stage_with_metrics(
            updated_edges, "edges", moved=count_if(col("moves") > 0)
        )
        if not num_multi_parent and not metrics["moved"]:
            return edges.select("node", col("parent").alias("component_id"))


def _get_min_parents(edges: DataFrame, num_edges: int) -> tuple[DataFrame, int]:
    """Return each node's minimum parent as `least`, and the number of nodes with multiple parents."""
    parent_stats = edges.groupBy("node").agg(
        F.min("parent").alias("least"), count("*").alias("parents")
    )
    min_parents, metrics = stage_with_metrics(
        limit_partitions(parent_stats, num_edges),
        "least",
        forks=count_if(col("parents") > 1),
    )
    return min_parents.drop("parents"), metrics["forks"]


def _small_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = lookup(edges, min_parents, "node", "inner", rescan=True)
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _large_star(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Reattach each node to its parent's minimum parent, if any, and count the changed edges in `moves`."""
    joined = lookup(
        edges, min_parents.withColumnRenamed("node", "parent"), "parent", rescan=True
    )
    return joined.groupBy("node", coalesce("least", "parent").alias("parent")).agg(
        count("least").alias("moves")
    )


def with_component(df: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id` by joining on `id_col`; roots and isolated nodes default to their own id."""
    joined = lookup(
        df, components.withColumnRenamed("node", id_col), id_col, rescan=True
    )
    return joined.withColumn("component_id", coalesce("component_id", id_col))


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left`, `right` pair in place. `roots` maps each index to the minimum index in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
