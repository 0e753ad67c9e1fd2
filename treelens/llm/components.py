"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame

from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.workspace import Measured, measure, store, observe_metrics


def connected_components(edge_list: DataFrame) -> Measured:
    """Return (node, component) rows for a two-column edge list. A component's id is its smallest node.

    The smallest node itself is omitted, as are nodes connected only to themselves or to null.

    In each iteration, every node takes its smallest neighbor as its parent and jumps to its grandparent, and its
    other edges are rewired to the parents. Path lengths halve each time, until only star graphs remain. Minima
    are aggregated map-side and the lookup joins split hot keys, so no task gets all edges of a high-degree node.
    """
    edges = store(_orient_edges(edge_list.toDF("one", "other")).distinct())
    while True:
        parents = measure(aggregate(edges, ["high"], "min(low) AS parent"))
        with_parents = lookup_join(edges, parents, ["high"])
        with_parents = lookup_join(
            with_parents,
            parents.renamed("low", "low_parent"),
            ["low"],
            load=edges.selectExpr("low", "1 AS n"),
        )
        rewired = with_parents.selectExpr(
            "IF(low = parent, high, parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low != parent OR low_parent IS NOT NULL AS moved",
        )
        next_edges = aggregate(
            _orient_edges(rewired, "moved"), ["high", "low"], "any(moved) AS moved"
        )
        next_edges, observation = observe_metrics(next_edges, n_moved="count_if(moved)")
        edges = store(next_edges.drop("moved"))
        if not observation.get["n_moved"]:
            return parents.renamed("node", "component")


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.filter("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low", *extra_columns
    )
