"""Connected components, computed across the cluster or in memory for the few thousand rows of one tile."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.functions.expressions import struct_of
from tabmill.operators.lookup import Lookup, row_bytes
from tabmill.workspace import materialize_to_parquet


def connected_components(input_edges: DataFrame) -> Lookup:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest id reachable from it.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred
    on its smallest id. Long chains converge in a logarithmic number of steps. Edges of high-degree nodes are
    partially aggregated before the shuffle, and each step reads from a materialized table.
    """
    edges, is_large_star_step = input_edges, False
    while True:
        endpoint_cols = edges.columns
        edges = edges.select(
            F.greatest(*endpoint_cols).alias("child"),
            F.least(*endpoint_cols).alias("parent"),
        )
        edges = materialize_to_parquet(
            edges.filter("child > parent").distinct(), "edges"
        )
        nodes = materialize_to_parquet(_summarise_neighbours(edges), "nodes")
        min_neighbours = nodes.select("node", "component")
        has_forks, has_chains, size_bytes = nodes.agg(
            F.bool_or("forks"), F.bool_or("chains"), F.sum(row_bytes(min_neighbours))
        ).first()
        components = Lookup(min_neighbours, size_bytes or 0)
        if not (has_forks or has_chains):
            return components
        is_large_star_step = has_chains and not (has_forks and is_large_star_step)
        edges = (
            _large_star(edges, components)
            if is_large_star_step
            else _small_star(edges, components)
        )


def _summarise_neighbours(edges: DataFrame) -> DataFrame:
    """Find the smallest id among each node and its neighbours.

    ``forks`` flags nodes with multiple parents, and ``chains`` flags nodes with both a parent and a child.
    """
    child, parent = F.col("child"), F.col("parent")
    endpoints = F.array(
        struct_of(node=child, parent=parent), struct_of(node=parent, parent=None)
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(
            F.coalesce(F.min(parent), "node").alias("component"),
            (F.min(parent) < F.max(parent)).alias("forks"),
            F.count(parent).between(1, F.count("*") - 1).alias("chains"),
        )
    )


def _large_star(edges: DataFrame, components: Lookup) -> DataFrame:
    """Reconnect each child to the smallest id among its parent and that parent's neighbours."""
    return components.attach(edges, {"node": F.col("parent")}, "inner").select(
        "child", "component"
    )


def _small_star(edges: DataFrame, components: Lookup) -> DataFrame:
    """Keep each child's smallest parent and reconnect its other parents to that node."""
    new_child = F.when(F.col("parent") == F.col("component"), F.col("child")).otherwise(
        F.col("parent")
    )
    return components.attach(edges, {"node": F.col("child")}, "inner").select(
        new_child.alias("child"), "component"
    )


class TileComponents:
    """Union-find over the rows of a tile, so the tile emits one edge per row however many matches it finds."""

    def __init__(self, rows: int):
        self.roots = np.arange(rows)

    def join(self, row: int, neighbours: np.ndarray) -> None:
        """Merge the components of ``row`` and all its ``neighbours``."""
        roots = self.roots[neighbours]
        if (roots == roots[0]).all() and roots[0] == self.roots[row]:
            return
        merge_mask = np.zeros(len(self.roots), bool)
        merge_mask[roots] = True
        self.roots[merge_mask[self.roots]] = self.roots[row]
