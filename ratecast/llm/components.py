"""Connected components of an edge list, computed with iterative joins.

Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's parent, and redirects its
other edges to the parents (based on Liu and Tarjan, "Simple concurrent labeling algorithms for connected
components", 2019). The edge count never grows, and path lengths halve with each iteration.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import HotKeys, attach, materialize_lookup
from ratecast.scratch import IterationStateStore, persist_with_metrics


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component, given ``left``/``right`` edges.

    Nodes are integers. Edges are undirected and may contain duplicates. Self-loops and edges with a null endpoint
    are ignored, and isolated nodes are omitted from the output.
    """
    store = IterationStateStore()
    edges, metrics = persist_with_metrics(
        store, _orient_edges(input_edges).distinct(), n_moved=F.count("*")
    )
    while metrics["n_moved"]:
        edges, metrics = persist_with_metrics(
            store, _contract_edges(edges), n_moved=F.count_if("moved")
        )
    members_df = edges.select("node", F.col("parent").alias("root"))
    return members_df.union(members_df.select("root", "root")).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one hook-and-shortcut iteration. No edge is ``moved`` once every non-root node has one parent, a root."""
    edges, hot_keys = edges.select("node", "parent"), HotKeys(edges)
    parent_lookup = materialize_lookup(
        edges.groupBy("node").agg(F.min("parent").alias("lowest")), "node"
    )
    grandparent_lookup = replace(
        parent_lookup,
        rows=parent_lookup.rows.toDF("parent", "grandparent"),
        key="parent",
    )
    joined_df = attach(
        attach(edges, parent_lookup, hot=hot_keys), grandparent_lookup, hot=hot_keys
    )

    is_hook = F.col("parent") == F.col("lowest")
    updated_edges = joined_df.select(
        F.when(is_hook, F.col("node")).otherwise(F.col("lowest")).alias("left"),
        F.coalesce("grandparent", "parent").alias("right"),
        (~is_hook | F.isnotnull("grandparent")).alias("moved"),
    )
    return (
        _orient_edges(updated_edges, "moved")
        .groupBy("node", "parent")
        .agg(F.bool_or("moved").alias("moved"))
    )


def _orient_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Direct each edge from its larger endpoint (``node``) to its smaller one (``parent``), dropping self-loops."""
    endpoints = [
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    ]
    return edges.filter(F.col("left") != F.col("right")).select(*endpoints, *extra_cols)
