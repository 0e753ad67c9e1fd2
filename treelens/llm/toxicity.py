"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

Scores depend only on the text, so duplicate rows get the same score. Null and empty texts are scored as having
no words.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from treelens.functions.draws import SEED, uniform
from treelens.llm.arrays import matrix_to_list_array
from treelens.llm.tasks import apply_arrow_udf
from treelens.llm.toxicity_features import (
    N_FOLDS,
    NO_FOLD,
    Lexicons,
    dense_features,
    learn_lexicons,
)
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.workspace import ScratchScope, measure, store

SAMPLE_ROWS = 20_000
MAX_LEXICON_TERMS = 100_000
THRESHOLD = 0.5

N_TREES = 15
TREE_DEPTH = 3
LEARNING_RATE = 0.2
# If either split has fewer rows of a class than this, the classifier and calibrator are fitted on the full sample.
MIN_CALIBRATION_ROWS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicons and the fitted pipeline that maps a `features` vector to a calibrated `score`."""

    lexicons: Lexicons
    stages: PipelineModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite `score`, the probability that the text is toxic."""
        return self._scored(docs.drop("score")).select("row.*", "score")

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, with their columns unchanged."""
        return self._scored(docs).filter(col("score") < threshold).select("row.*")

    def _scored(self, docs: DataFrame) -> DataFrame:
        features = _features(self.lexicons, lit(NO_FOLD))
        return self.stages.transform(docs.select(struct("*").alias("row"), features))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        lexicon_table = pa.table(
            {
                "term": self.lexicons.terms,
                "grades": matrix_to_list_array(self.lexicons.grades),
            }
        )
        SparkSession.active().createDataFrame(lexicon_table).coalesce(1).write.parquet(
            f"{path}/lexicons"
        )
        self.stages.save(f"{path}/stages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        lexicon_table = spark.read.parquet(f"{path}/lexicons").toArrow()
        grades = np.array(lexicon_table["grades"].to_pylist(), np.int8).reshape(
            -1, N_FOLDS + 1
        )
        return cls(
            Lexicons(lexicon_table["term"].combine_chunks(), grades),
            PipelineModel.load(f"{path}/stages"),
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_lexicon_terms: int = MAX_LEXICON_TERMS,
    curated_terms: Collection[str] = (),
) -> ToxicityModel:
    """Train a model on the labelled documents. `labels` has columns (doc_id, toxic), where toxic is 0 or 1.

    Terms are counted across all labelled documents, and the lexicons contain the `max_lexicon_terms` most frequent
    toxic terms plus `curated_terms`. The classifier and calibrator are fitted on at most `sample_rows` documents,
    sampled by a hash of their id. Null and invalid labels are ignored, and conflicting labels resolve to toxic.
    If only one class is present, the model always predicts that class; with no labels, it predicts 0.
    """
    doc_labels = aggregate(
        labels.filter("toxic IN (0, 1)"), ["doc_id"], "CAST(max(toxic) AS INT) AS label"
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    # Assign folds by text hash so duplicates fall in the same fold.
    texts = texts.withColumn("fold", pmod(F.hash("text"), lit(N_FOLDS)))
    with ScratchScope():
        doc_labels = measure(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        lexicons = learn_lexicons(
            lookup_join(texts, doc_labels, ["doc_id"], "inner"),
            max_lexicon_terms,
            curated_terms,
        )
        sampled_labels = measure(
            doc_labels.rows.filter(
                f"{uniform('doc_id')} * {doc_labels.n_rows} < {sample_rows}"
            )
        )
        features_df = lookup_join(texts, sampled_labels, ["doc_id"], "inner").select(
            "doc_id", "label", "fold", _features(lexicons, col("fold"))
        )
        # The sample size is approximate, so the limit enforces the cap. Sorting keeps training reproducible.
        sample_df = store(
            features_df.distinct()
            .orderBy(xxhash64("doc_id"), "fold", "features")
            .limit(sample_rows)
        )
        return ToxicityModel(lexicons, _fit_stages(sample_df))


def _features(lexicons: Lexicons, fold: Column) -> Column:
    feature_array = apply_arrow_udf(
        partial(dense_features, lexicons), "ARRAY<DOUBLE>", sanitize_text(), fold
    )
    return array_to_vector(feature_array).alias("features")


def _fit_stages(sample_df: DataFrame) -> PipelineModel:
    min_class_counts = dict(
        aggregate(
            sample_df, ["label"], "least(count_if(fold = 0), count_if(fold > 0))"
        ).collect()
    )
    if len(min_class_counts) < 2:
        constant_scorer = SQLTransformer(
            statement=f"SELECT *, {max(min_class_counts, default=0)}D AS score FROM __THIS__"
        )
        return PipelineModel([constant_scorer])
    train_df = calibration_df = sample_df
    if min(min_class_counts.values()) >= MIN_CALIBRATION_ROWS:
        train_df = sample_df.filter("fold > 0")
        calibration_df = sample_df.filter("fold = 0")
    classifier = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        maxBins=128,
        minInstancesPerNode=8,
        minWeightFractionPerNode=0.003,
        checkpointInterval=-1,
        seed=SEED,
    )
    gbt_model = classifier.fit(train_df)
    calibrator = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return PipelineModel(
        [gbt_model, calibrator.fit(gbt_model.transform(calibration_df))]
    )
