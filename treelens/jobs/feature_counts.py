"""Feature counts for tree training, updated incrementally as reviews change."""

from pyspark.sql import DataFrame, SparkSession

from treelens.operators.features import FEATURES, IS_USABLE, feature_exprs
from treelens.operators.frames import aggregate
from treelens.sources.series import TableSeries
from treelens.sources.versioned import KEY, VersionedTable

_FEATURE_SCHEMA = "star_rating STRING, review_length STRING, vine BOOLEAN, verified_purchase BOOLEAN, helpful_vote STRING"


class FeatureCounts:
    """Current review counts per combination of the five features, stored under `folder`.

    Each review's latest features are stored alongside the counts, so a batch can retract the previous
    contribution of the reviews it updates. Reviews whose latest version is unusable are not counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batches_per_snapshot: int = 100
    ):
        self._batches_per_snapshot = batches_per_snapshot
        fields = {KEY: "STRING", "features": f"STRUCT<{_FEATURE_SCHEMA}>"}
        self._reviews = VersionedTable(
            spark, f"{folder}/reviews", fields, remembered=["features"]
        )
        self._counts = TableSeries(
            spark, f"{folder}/counts", f"{_FEATURE_SCHEMA}, n BIGINT"
        )

    def start_from(self, reviews: DataFrame) -> None:
        """Initialize the counts from existing reviews, counting each once. No-op if already initialized."""
        self._reviews.start_from(_with_features(reviews))
        if 0 not in self._counts:
            self._counts.add(
                0,
                _sum_counts(
                    self._reviews.current().selectExpr("features.*", "1L AS n")
                ),
            )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Apply a batch of updates to the counts. Batch ids increase from 1; replaying a committed batch is a no-op."""
        if batch_id in self._counts:
            return
        self._reviews.upsert(batch_id, _with_features(updates))
        changes = self._reviews.changes_after(self._counts.last_number())
        deltas = changes.selectExpr(
            "stack(2, features, 1L, replaced.features, -1L) AS (features, n)"
        )
        self._counts.add(
            batch_id,
            _sum_counts(deltas.select("features.*", "n").unionByName(self.current())),
        )
        self._reviews.compact(self._batches_per_snapshot)

    def current(self) -> DataFrame:
        """Return the five features and their count `n` as of the last committed batch."""
        return self._counts.latest()


def _with_features(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "*",
        f"IF({IS_USABLE}, struct({', '.join(feature_exprs(FEATURES))}), NULL) AS features",
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts.dropna(subset=list(FEATURES)), FEATURES, "sum(n) AS n"
    ).filter("n > 0")
