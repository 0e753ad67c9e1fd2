"""Corpus queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, lit

from treelens.llm import bpe, mixing, near_duplicates, quality, token_files, toxicity
from treelens.llm.pretokens import ID_TYPE, load_vocabulary
from treelens.llm.tables import read_table
from treelens.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from treelens.workspace import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = mixing.round_robin_weights([5, 2, 1])

_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
_N_TOKENS = f"octet_length(ids) DIV {ID_TYPE.itemsize} AS n_tokens"


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to its aliases in the crawler's `redirects` log."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, redirects
    ).drop("url", "html")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the class representative."""
    classified_df = near_duplicates.assign_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )
    return classified_df.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules, and whether it passes the quality filter."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    return quality.assess(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        *("kept", "n_exclamations", "n_stop_words", "n_lines", "n_short_lines"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def packed_token_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all token ids in compressed blocks, read them back, and return each document's offset and checksum.

    If `output` is omitted, the files are temporary and are deleted when the application exits.
    """
    output_dir = output or new_scratch_path(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), output_dir, load_vocabulary(spark)
    )
    stored_df = token_files.read_documents(spark, output_dir)
    return stored_df.selectExpr("doc_id", "start", _N_TOKENS, "crc32(ids) AS ids_crc32")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    round_trip_df = bpe.round_trip(
        docs, bpe.build_lexicon(docs, load_vocabulary(spark)), packed=True
    )
    return round_trip_df.selectExpr(
        "doc_id",
        _N_TOKENS,
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the same size as the corpus."""
    allocation = mixing.SourceMixture(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).allocation()
    return allocation.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "chance",
        "copies",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out 20% of them."""
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_HELD_OUT})")
    return toxicity.fit(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    scored_df = toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    prediction_expr = f"CAST(score >= {toxicity.THRESHOLD} AS INT) AS predicted"
    return scored_df.selectExpr(
        "doc_id", f"{_HELD_OUT} AS held_out", "score", prediction_expr
    )
