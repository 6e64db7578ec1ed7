"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewake.llm.batches import mix64
from ratewake.session import checkpoint


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each ``node`` connected to another by edges ``(a, b)`` to its component's ``root``.

    Each iteration partitions the edges evenly, regardless of node degree, and contracts every node
    into the lowest-priority node it is connected to within any partition. Priorities are hashes
    that change per iteration, so even a long chain shrinks by a constant factor each time (Lacki,
    Mirrokni and Wlodarczyk, 2018). The last iteration is the one whose edges fit in a single task.
    Every iteration is checkpointed.
    """
    edges = checkpoint(_deduplicate_edges(edges))
    root_mappings: list[DataFrame] = []
    while n_partitions := math.ceil(edges.count() / links_per_task):
        root_mappings.append(
            checkpoint(
                _assign_roots(edges.repartition(n_partitions), step=len(root_mappings))
            )
        )
        if n_partitions == 1:
            break
        for endpoint in ("a", "b"):
            joined = edges.join(
                root_mappings[-1].withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined.drop(endpoint).withColumnRenamed("root", endpoint)
        edges = checkpoint(_deduplicate_edges(edges))

    roots = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        resolved = mapping.join(roots.toDF("root", "last"), "root", "left")
        roots = resolved.select("node", F.coalesce("last", "root").alias("root"))
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized.filter(F.col("a") != F.col("b")).distinct()


def _assign_roots(edges: DataFrame, step: int) -> DataFrame:
    def find_candidate_roots(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.hstack(
            [
                np.empty((2, 0), np.int64),
                *([batch["a"], batch["b"]] for batch in batches),
            ]
        )
        hashes = mix64(endpoints.view(np.uint64) + np.uint64(step)).view(np.int64)
        priorities, first_idx, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_idx]
        root_idx = _find_local_components(*ranks.reshape(2, -1), len(first_idx))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root_idx], "priority": priorities[root_idx]}
        )

    candidates = edges.mapInArrow(
        find_candidate_roots, "node long, root long, priority long"
    )
    return candidates.groupBy("node").agg(F.min_by("root", "priority").alias("root"))


def _find_local_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component."""
    labels = np.arange(n_nodes)
    while (a != b).any():
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        a, b = labels[a], labels[b]
    return labels
