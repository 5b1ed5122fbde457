"""Cluster bucketed candidates using bounded blocks, spanning forests and connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, lit, pmod, xxhash64

from feeledger.llm.steps import stored_result
from feeledger.operators.components import find_component_roots
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"


def group_into_blocks(
    members: DataFrame,
    keys: list[str],
    item: Column,
    size: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` blocks, with one ``items`` array per ``block``.

    ``size`` is an approximate limit on the total item ``weight`` in a block. Items must be unique
    within a group. ``members`` is scanned twice.
    """
    block_counts = members.groupBy(keys).agg(
        ceil(F.sum(lit(weight)) / size).alias("n_blocks")
    )
    return (
        lookup(members, materialize(block_counts.filter("n_blocks > 1")), keys)
        .fillna(1, "n_blocks")
        .groupBy(
            *keys, "n_blocks", pmod(xxhash64(*keys, item), "n_blocks").alias("block")
        )
        .agg(collect_list(item).alias("items"))
    )


def build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return ``EDGE_SCHEMA`` edges from each non-root node to its component's smallest node."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, len(src))
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )


@stored_result
def components(edges: DataFrame, max_task_edges: int = 500_000) -> DataFrame:
    """Compute connected components as ``EDGE_SCHEMA`` rows. A node with no row is its own root.

    Runs distributed graph contraction until at most ``max_task_edges`` edges remain between the
    merged nodes, then finishes with union-find in a single task.
    """
    # A retried task may produce a different forest, so materialize the edges before shuffling.
    return find_component_roots(
        materialize(edges),
        max_task_edges,
        lambda df: df.coalesce(1).mapInArrow(_merge_components, EDGE_SCHEMA),
    )


def _merge_components(batches):
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield build_spanning_forest(edges["node"].to_numpy(), edges["root"].to_numpy())
