"""Batch scoring of stored reviews with a saved tree."""

from pyspark.sql import DataFrame

from treelens.operators.features import MULTIWAY_FEATURES, multiway_features
from treelens.reporting import report_problem
from treelens.sources.results import publishing
from treelens.trees.scoring import score

PREDICTIONS_TABLE = "predictions"

_NO_BRANCH_MESSAGE = "reviews have a value for which the tree has no branch"


def score_reviews(
    reviews: DataFrame, nodes: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Score reviews and publish (review_id, node_path, status, prediction) as the `predictions` table in `output`.

    If `strict`, a review with no matching branch fails the job, leaving the previous table intact.
    """
    scored = score(multiway_features(reviews), nodes, MULTIWAY_FEATURES).drop(
        *MULTIWAY_FEATURES
    )
    with publishing(reviews.sparkSession, output) as version:
        saved, n_no_branch = version.save_and_count(
            scored, PREDICTIONS_TABLE, where="status = 'no_branch'"
        )
        report_problem(n_no_branch, _NO_BRANCH_MESSAGE, strict)
    return saved
