"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.sources.storage import materialize

EDGE_SCHEMA = "id long, root long"

_EDGES_PER_CONTRACTION = 1 << 19


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``id``, ``root``) edges, return one row per non-root node with its component's minimum node as ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), contracting the edges within each partition
    after every pair. A chain of n nodes takes about log n iterations, each materialized to shared storage.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_large_star(edges)))
    return edges.distinct()


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the non-root nodes and each one's root (minimum node)."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < _EDGES_PER_CONTRACTION
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
            endpoints = [
                column.to_numpy() for column in pa.Table.from_batches(buffer).columns
            ]
            yield pa.record_batch(
                list(local_connected_components(*endpoints)), ["id", "root"]
            )

    return materialize(
        edges.select("id", "root")
        .distinct()
        .mapInArrow(contract_partition, EDGE_SCHEMA)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("neighbour"))
        for a, b in (("id", "root"), ("root", "id"))
    ]
    return edges.select(F.inline(F.array(*directions)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("most"))
    )
    return (
        bounds.where(
            (F.col("least") < F.col("node")) & (F.col("least") != F.col("most"))
        ).count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. A large component's root is a hot join key."""
    min_neighbours = edges.groupBy(F.col("id").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").select(
        "id", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours (at most one per contraction) to its minimum neighbour."""
    with_min_neighbour = edges.withColumn(
        "least", F.min("root").over(Window.partitionBy("id"))
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("id")).otherwise(
        F.col("root")
    )
    return with_min_neighbour.select(
        source_node.alias("id"), F.col("least").alias("root")
    )
