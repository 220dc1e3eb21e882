"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import LookupTable, lookup_join
from cohortkit.runtime import materialize

TASK_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge table with the smallest node in its ``component``, ignoring self-loops.

    Each iteration first reduces every partition's edges to star graphs, as a combiner would. Every node is then
    contracted into a random neighbour, which shrinks the graph by a constant factor regardless of its shape (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The first iteration uses the smallest neighbour
    instead, which resolves cliques and stars in one step.
    """
    remaining_edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    contractions: list[LookupTable] = []
    while num_edges := remaining_edges.count():
        num_tasks = math.ceil(num_edges / TASK_EDGES)
        remaining_edges = materialize(
            remaining_edges.repartition(num_tasks, "a", "b").mapInArrow(
                _to_star_edges, remaining_edges.schema
            )
        )
        neighbours = remaining_edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        leader = (
            F.min_by("other", F.xxhash64(F.lit(len(contractions)), "other"))
            if contractions
            else F.min("other")
        )
        contraction = LookupTable(
            neighbours.groupBy("node").agg(leader.alias("leader")).coalesce(num_tasks),
            "node",
        )
        src_mapped = contraction.join(remaining_edges.toDF("node", "b")).selectExpr(
            "leader AS a", "b AS node"
        )
        contracted_edges = contraction.join(
            src_mapped if contraction.is_small else materialize(src_mapped)
        ).selectExpr("a", "leader AS b")
        remaining_edges = materialize(
            _normalize_edges(contracted_edges).coalesce(num_tasks)
        )
        contractions.append(contraction)
    if not contractions:
        return remaining_edges.toDF("node", "component")
    components = contractions.pop().table.toDF("node", "component")
    if not contractions:
        return components
    for contraction in reversed(contractions):
        joined_df = lookup_join(
            contraction.table, components.toDF("leader", "component"), "leader"
        )
        components = joined_df.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    components = materialize(components)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge's endpoints and deduplicate."""
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with edges linking each node to the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    nodes = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    )
    nodes_pdf = pa.table({"node": nodes}).flatten().to_pandas()
    ranks = nodes_pdf.groupby(list(nodes_pdf)).ngroup().to_numpy()
    _, first_indices = np.unique(ranks, return_index=True)
    endpoints = ranks.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = first_indices != first_indices[roots]
    yield pa.record_batch(
        {
            "a": nodes.take(first_indices[roots][is_leaf]),
            "b": nodes.take(first_indices[is_leaf]),
        }
    )
