"""Connected components, computed in memory for bounded graphs or with distributed joins for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from polargrid.functions.sql import exprs
from polargrid.session import drop_materialized, materialize


def find_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes`` - 1 with the lowest node ID in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := labels[src] != labels[dst]).any():
        endpoint_labels = labels[src[is_unmerged]], labels[dst[is_unmerged]]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the lowest node ID in its connected component as ``label``.

    ``edges`` has the columns ``node`` and ``other`` and must contain both directions of every edge.

    In each iteration a node takes the lowest label among its neighbours and its parent (pointer jumping), and
    propagates any improvement to its previous parent. This relabels whole trees at once, so a chain converges in
    few iterations regardless of how its nodes are numbered.
    """
    labels = materialize(
        edges.groupBy("node").agg(
            *exprs("least(node, min(other)) AS label", "node AS former")
        )
    )
    while True:
        pointers = edges.select("node", "other").unionByName(
            labels.selectExpr("node", "label AS other")
        )
        candidate_labels = (
            pointers.join(labels.selectExpr("node AS other", "label"), "other")
            .selectExpr("node", "label", "NULL AS former")
            .unionByName(
                labels.filter("label < former").selectExpr(
                    "former AS node", "label", "NULL AS former"
                )
            )
            .unionByName(labels.selectExpr("node", "label", "label AS former"))
        )
        updated_labels = materialize(
            candidate_labels.groupBy("node").agg(
                *exprs("min(label) AS label", "min(former) AS former")
            )
        )
        drop_materialized(labels)
        labels = updated_labels
        if labels.filter("label < former").isEmpty():
            return labels.select("node", "label")
