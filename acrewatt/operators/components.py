"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.operators.keyed import lookup_join
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

# The graph is contracted until at most this many edges remain, which a single task can process in a second.
MAX_SINGLE_TASK_EDGES = 500_000


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to `num_nodes` - 1 with the smallest node in its component, given edges (src, dst)."""
    labels = np.arange(num_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
    return labels


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return one row per `node` with its `component`, given undirected edges (`a`, `b`).

    Each component is identified by an arbitrary member node. Nodes with only self-loops are omitted.

    Each iteration merges every node into its neighbour with the lowest random priority, which shrinks even a long
    chain by a constant factor (Boegeholz, Brand and Todor, "In-database connected component analysis",
    2020). Merge targets are chosen by partial aggregation, so no task collects all edges of a high-degree node.
    """
    edges, metrics = checkpoint_with_metrics(_normalize_edges(edges))
    merges = []
    while metrics.rows > max_single_task_edges:
        merges.append(checkpoint(_choose_merge_targets(edges, seed=len(merges))))
        edges, metrics = checkpoint_with_metrics(
            _normalize_edges(relabel(relabel(edges, "a", merges[-1]), "b", merges[-1]))
        )

    schema = edges.toDF("node", "component").schema
    labels = edges.coalesce(1).mapInArrow(_label_components_locally, schema)
    for merge in reversed(merges):
        labels = checkpoint(relabel(merge, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component labels. Unlabelled nodes are left unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "_component"), [column])
    return labelled.withColumn(column, F.coalesce("_component", column)).drop(
        "_component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS preferred",
    )
    merge_target_sql = f"min(struct(xxhash64({seed}, preferred) AS priority, preferred)).preferred AS component"
    return endpoints.groupBy("node").agg(F.expr(merge_target_sql))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        ).dictionary_encode()
        src, dst = endpoints.indices.to_numpy().reshape(2, -1)
        nodes = endpoints.dictionary
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes.take(min_component_labels(src, dst, len(nodes))),
            }
        )
