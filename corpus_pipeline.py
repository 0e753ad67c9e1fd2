"""Five-stage pipeline that converts raw documents into a weighted, tokenized corpus.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves the input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from treelens.llm import bpe, mixing, near_duplicates, quality, queries
from treelens.llm.pretokens import load_vocabulary
from treelens.llm.tables import read_table
from treelens.session import build_session
from treelens.workspace import ScratchScope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keep all rows if there are no labels."""
    return queries.toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return quality.keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID in each cluster. Rows with a null ID are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so word counts match the source weights. Null counts as its own source."""
    return mixing.SourceMixture(docs, queries.SOURCE_WEIGHTS).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, source, token `ids`, the token count, and a lossless round-trip flag."""
    encoded_df = bpe.round_trip(docs, bpe.build_lexicon(docs, load_vocabulary(spark)))
    return encoded_df.selectExpr(
        "doc_id",
        "source",
        "ids",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage.

    Intermediate results are deleted. The final result is retained until the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with ScratchScope() as run_scope:
        for stage in earlier_stages:
            with ScratchScope() as stage_scope:
                docs = stage_scope.keep(stage(spark, docs, sf_dir))
        return run_scope.keep(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
