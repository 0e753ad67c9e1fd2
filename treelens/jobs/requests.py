"""Train one tree per row of a manually maintained table of training requests."""

from pyspark.sql import DataFrame

from treelens.operators.counts import combination_counts
from treelens.operators.features import MULTIWAY_FEATURES
from treelens.reporting import report_problem
from treelens.sources.results import publishing
from treelens.trees.training import validate_requests, fit_requests

REJECTED_REQUESTS_TABLE = "rejected_requests"
TREES_TABLE = "trees"


def train_requested_trees(
    features: DataFrame, requests: DataFrame, domains: DataFrame, output: str
) -> DataFrame:
    """Train a tree for each valid request and publish them as the `trees` table in `output`.

    `features` holds the training rows with the ten attributes. Invalid requests are reported before training
    starts and published to `rejected_requests` with a `problem` column.
    """
    invalid = validate_requests(requests, MULTIWAY_FEATURES).filter(
        "problem IS NOT NULL"
    )
    with publishing(features.sparkSession, output) as version:
        _, n_invalid = version.save_and_count(invalid, REJECTED_REQUESTS_TABLE)
        report_problem(
            n_invalid,
            f"training requests are invalid; see the table {REJECTED_REQUESTS_TABLE} in {output}",
        )
        counts = combination_counts(features, MULTIWAY_FEATURES)
        return version.save(
            fit_requests(counts, MULTIWAY_FEATURES, requests, domains), TREES_TABLE
        )
