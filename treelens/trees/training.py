"""Entry points for single-tree, per-group, per-request and resumable training."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from treelens.functions import paths
from treelens.functions.entropy import JOINT
from treelens.functions.sql import array_of, literal, array_literal
from treelens.operators.counts import combination_counts
from treelens.operators.frames import (
    aggregate,
    create_local_df,
    repartition_evenly,
    unpivot,
)
from treelens.sources.folders import Folder
from treelens.trees.cube import Cube, fits_cube
from treelens.trees.levels import LevelGrower
from treelens.trees.nodes import root_cell_exprs, build_root_cells, with_placeholder_row
from treelens.trees.spec import SplitRule, TreeSpec
from treelens.workspace import broadcast_if_small


def fit(
    rows: DataFrame, spec: TreeSpec, by: Sequence[str] = (), held_out: str | None = None
) -> DataFrame:
    """Train a tree, or one per `by` group, and return the node table.

    Rows matching the `held_out` condition are excluded from training and only counted at each node.
    The result may be a lazy plan over `rows`, so persist it before using it more than once.
    """
    return fit_counts(
        combination_counts(rows, list(dict.fromkeys([*by, *spec.columns])), held_out),
        spec,
        by,
    )


def fit_counts(counts: DataFrame, spec: TreeSpec, by: Sequence[str] = ()) -> DataFrame:
    """Train like `fit`, using the pre-aggregated output of `combination_counts`."""
    return (
        Cube(spec).grow(counts, by)
        if fits_cube(spec)
        else create_level_grower(counts, spec, by).node_table()
    )


def create_level_grower(
    counts: DataFrame, spec: TreeSpec, by: Sequence[str] = (), folder: str | None = None
) -> LevelGrower:
    """Create a `LevelGrower`, initialized at the root level, that trains the same trees as `fit_counts`."""
    cells = build_root_cells(
        repartition_evenly(counts if by else with_placeholder_row(counts)), spec, by
    )
    return LevelGrower(
        cells, spec.rule, by, build_domain_table(counts.sparkSession, spec), folder
    )


def build_domain_table(spark: SparkSession, spec: TreeSpec) -> DataFrame | None:
    """Return the declared domains as (attribute, value) rows, or None if the spec has no domains."""
    if spec.domains is None:
        return None
    pairs = [(name, value) for name in spec.attributes for value in spec.domains[name]]
    return create_local_df(spark, pairs, "attribute STRING, value STRING")


def validate_requests(requests: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add a `problem` error code to each (setting_id, target_name, attribute_names, threshold) row; null if valid."""
    known_attributes = array_literal(attributes)
    error_expr = f"""
        CASE WHEN target_name IS NULL OR attribute_names IS NULL OR threshold IS NULL THEN 'incomplete'
             WHEN NOT array_contains({known_attributes}, target_name) THEN 'unknown_target'
             WHEN size(array_except(attribute_names, {known_attributes})) > 0 THEN 'unknown_attribute' END"""
    return requests.withColumn("problem", expr(error_expr))


def fit_requests(
    counts: DataFrame,
    attributes: Sequence[str],
    requests: DataFrame,
    domains: DataFrame,
    criterion: str = JOINT,
) -> DataFrame:
    """Train one tree per valid request, sharing the same passes over the counts of `attributes`."""
    valid_requests = validate_requests(requests, attributes).filter("problem IS NULL")
    positions_expr = f"transform(array_distinct(attribute_names), name -> array_position({array_literal(attributes)}, name))"
    request_params = valid_requests.selectExpr(
        "setting_id",
        "threshold",
        "target_name AS attribute",
        f"{positions_expr} AS positions",
    )
    all_steps_expr = f"{array_of(map(paths.column_step, attributes))} AS all_steps"
    counts_by_target = unpivot(
        repartition_evenly(with_placeholder_row(counts)).selectExpr(
            "*", all_steps_expr
        ),
        attributes,
        keep=["all_steps", "n"],
    )
    by = ["setting_id", "threshold"]
    cells = counts_by_target.join(
        broadcast_if_small(request_params), "attribute"
    ).selectExpr(
        *by,
        "transform(positions, position -> all_steps[position - 1]) AS own_steps",
        "value AS label",
        "n",
    )
    root_cells = aggregate(
        cells,
        [*by, "own_steps", "label"],
        "sum(n) AS n",
        "0L AS n_test",
        *root_cell_exprs("own_steps"),
    )
    grower = LevelGrower(
        root_cells.drop("own_steps"),
        SplitRule("threshold", literal(criterion)),
        by,
        domains,
    )
    return grower.node_table().drop("threshold")


def fit_with_checkpoints(
    counts: DataFrame, spec: TreeSpec, folder: str, most_levels: float = math.inf
) -> DataFrame | None:
    """Train one tree, saving each level under `folder` and resuming from any existing levels.

    Returns the node table, or None if the tree is incomplete after `most_levels` new levels. Raises
    ValueError if the folder was initialized with different counts or settings.
    """
    grower = create_level_grower(counts, spec, folder=f"{folder}/levels")
    (input_checksum,) = aggregate(
        grower.roots, [], "bit_xor(xxhash64(steps, label, n, n_test))"
    ).first()
    run_metadata = json.dumps({**asdict(spec), "input": input_checksum}, sort_keys=True)
    if (
        Folder(counts.sparkSession, folder).first_written("run.json", run_metadata)
        != run_metadata
    ):
        raise ValueError(
            f"The levels in {folder} come from other rows or settings; use a new folder"
        )
    return grower.node_table() if grower.grow(most_levels) else None
