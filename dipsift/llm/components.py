"""Connected components: distributed over an edge table, and in memory within a single task."""

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from dipsift.llm.tables import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Assign a `component` ID to each `vertex` of a materialised edge table (`a`, `b`).

    Each iteration contracts every vertex into its lowest-ranked neighbour, itself included, and
    drops self-loops. The first iteration ranks by vertex ID, which resolves stars centred on their
    smallest vertex. Later iterations use a fresh random order, so any graph, even a long chain,
    loses a constant fraction of its vertices. The edges of a high-degree vertex are only
    aggregated or joined, never collected.
    """
    components = None
    for iteration in count():
        mapping = stage(_find_min_neighbours(edges, iteration))
        if components is None:
            components = mapping
        else:
            components = stage(_remap_column(components, "component", mapping))
        edges = stage(
            _remap_column(_remap_column(edges, "a", mapping), "b", mapping).filter(
                "a != b"
            )
        )
        if edges.isEmpty():
            return components


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components joined by each edge. A label is its component's smallest row index."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def min_by_label(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value among rows with the same label."""
    min_values = values.copy()
    np.minimum.at(min_values, labels, values)
    return min_values[labels]


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(col_name: str) -> Column:
        return xxhash64(col_name, lit(iteration)) if iteration else col(col_name)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("vertex"), min_endpoint.alias("end")
    )
    return endpoints.groupBy("vertex").agg(
        min_by("end", rank("end")).alias("component")
    )


def _remap_column(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(col_name, "target"), col_name, "left")
    return joined.withColumn(col_name, coalesce("target", col_name)).select(df.columns)
