"""Find the connected components of items that share links.

The graph is contracted iteratively: every node merges into a nearby node with the minimum hash,
which shortens even a long path by a constant factor. The number of iterations is therefore
logarithmic, and each processes a smaller graph than the last (local contraction; see Lacki,
Mirrokni and Wlodarczyk, 2018).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feeledger.operators.joins import lookup, with_group_aggregates
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.sources.scratch import materialize


def with_component(
    items: DataFrame, links: DataFrame, item_col: str, link_col: str
) -> DataFrame:
    """Add a ``component`` column that identifies each item's connected component.

    ``links`` maps items to links, both non-null. Each item gets an edge to the minimum item of
    each of its links, so a link shared by n items produces n edges rather than n squared.
    """
    edges = with_group_aggregates(
        links.select(item_col, link_col), [link_col], F.min(item_col).alias("_least")
    )
    roots = find_component_roots(edges.select(item_col, "_least").toDF("node", "root"))
    return replace_with_roots(
        items.withColumn("component", col(item_col)), "component", roots
    )


def find_component_roots(
    edges: DataFrame,
    max_remaining_edges: int = 0,
    resolve_roots: Callable[[DataFrame], DataFrame] = lambda edges: edges,
) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given an edge list with those two columns.

    A node missing from the result is its own root. The graph is contracted until at most
    ``max_remaining_edges`` are left, and ``resolve_roots`` then finds the roots of that graph.
    Without ``resolve_roots``, contraction must continue until no edges remain.
    """
    edges, merges = _deduplicate_edges(edges), []
    while edges.count() > max_remaining_edges:
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        edges = _deduplicate_edges(
            replace_with_roots(
                replace_with_roots(edges, "node", merges[-1]), "root", merges[-1]
            )
        )
    roots = resolve_roots(edges)
    for merge in reversed(merges):
        roots = replace_with_roots(merge, "root", materialize_for_reuse(roots))
    return roots


def replace_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    root_mapping = roots.select(col("node").alias(node_col), col("root").alias("_root"))
    joined = lookup(df, root_mapping, [node_col])
    return joined.withColumn(node_col, coalesce("_root", node_col)).drop("_root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.select(greatest("node", "root"), least("node", "root")).toDF(
        "node", "root"
    )
    return materialize(normalized.filter("node != root").distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's merge target by hopping twice to the minimum-hash neighbour (or itself)."""
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("end"))
        for endpoint in ("node", "root")
    ]
    min_neighbours = materialize_for_reuse(
        edges.select(
            explode(array("node", "root")).alias("node"),
            least(*endpoints).alias("near"),
        )
        .groupBy("node")
        .agg(F.min("near")["end"].alias("root"))
    )
    return replace_with_roots(min_neighbours, "root", min_neighbours)
