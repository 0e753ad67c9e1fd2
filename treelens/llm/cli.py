"""CLI for the corpus operators. Each command reads one Parquet table and writes to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from treelens.llm import (
    bpe,
    merkle,
    mixing,
    near_duplicates,
    quality,
    quotations,
    token_counts,
    token_files,
    toxicity,
)
from treelens.llm.pretokens import Vocabulary, load_vocabulary
from treelens.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, UrlRule, classify_urls
from treelens.operators.frames import create_local_df
from treelens.session import build_session


def _load_vocabulary(args: argparse.Namespace) -> Vocabulary:
    return load_vocabulary(build_session(), args.tokenizer)


def _classify_urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    spark = pages.sparkSession
    rules = [
        UrlRule.parse(verdict, pattern)
        for verdict in (ALLOW, BLOCK)
        for pattern in getattr(args, verdict)
    ]
    if args.rules:
        file_rules = spark.read.schema(RULE_SCHEMA).parquet(args.rules)
        rules = file_rules.union(create_local_df(spark, rules, RULE_SCHEMA))
    return classify_urls(
        pages, rules, spark.read.parquet(args.redirects) if args.redirects else None
    )


def _score_toxicity(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return toxicity.fit(docs, docs.sparkSession.read.parquet(args.labels)).score(docs)


def _assess_quality(docs: DataFrame, _args: argparse.Namespace) -> DataFrame:
    return quality.assess(docs)


def _deduplicate(docs: DataFrame, _args: argparse.Namespace) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def _mix_sources(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    weights = {source: float(weight) for source, weight in args.weight}
    return mixing.SourceMixture(
        docs, mixing.named_weights(weights), args.budget
    ).documents()


def _fingerprint(docs: DataFrame, _args: argparse.Namespace) -> DataFrame:
    trees = docs.select("doc_id", merkle.merkle_tree("text").alias("tree"))
    return trees.withColumn("fingerprint", merkle.merkle_root("tree"))


def _count_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    operator = (
        token_counts.apply_edits
        if "edits" in docs.columns
        else token_counts.count_tokens
    )
    return operator(docs, _load_vocabulary(args))


def _encode(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    return bpe.encode(docs, bpe.build_lexicon(docs, _load_vocabulary(args))).drop(
        "text"
    )


def _decode(rows: DataFrame, args: argparse.Namespace) -> DataFrame:
    return bpe.decode(rows, _load_vocabulary(args)).drop("ids")


def _pack_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    token_files.write_tokens(docs, args.output, _load_vocabulary(args), args.end_id)


def _build_chats(messages: DataFrame, _args: argparse.Namespace) -> DataFrame:
    return quotations.build_transcripts(quotations.link_replies(messages))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="treelens.llm", description="Prepare a text corpus for training, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, help_text: str, needs_tokenizer: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=help_text, description=help_text)
        command.set_defaults(action=action)
        command.add_argument("input", help="Parquet table")
        command.add_argument("output", help="new folder for the result")
        if needs_tokenizer:
            command.add_argument(
                "--tokenizer",
                help="byte-level BPE file; by default the one in $TOKENIZER_DIR",
            )
        return command

    urls_parser = add_command(
        "urls", _classify_urls, "judge pages by their URLs and those of their aliases"
    )
    for verdict in (ALLOW, BLOCK):
        urls_parser.add_argument(
            f"--{verdict}", nargs="+", default=[], metavar="HOST/PATH"
        )
    urls_parser.add_argument(
        "--rules", help="Parquet table of verdict, host and path, for a long list"
    )
    urls_parser.add_argument("--redirects", help="Parquet table of url and target")
    toxicity_parser = add_command(
        "toxicity", _score_toxicity, "learn from labels and score every document"
    )
    toxicity_parser.add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    add_command(
        "quality", _assess_quality, "say which quality rules each document fails"
    )
    add_command(
        "deduplicate",
        _deduplicate,
        "keep one document of each group of near duplicates",
    )
    mix_parser = add_command(
        "mix",
        _mix_sources,
        "repeat and sample documents so that the sources follow their weights",
    )
    mix_parser.add_argument(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    mix_parser.add_argument(
        "--budget",
        type=float,
        default=1.0,
        help="words in the mix per word of the corpus",
    )
    add_command(
        "fingerprint", _fingerprint, "give each document its Merkle tree and root"
    )
    add_command(
        "count",
        _count_tokens,
        "count tokens, or update the counts if the table has edits",
        needs_tokenizer=True,
    )
    add_command("encode", _encode, "turn texts into token ids", needs_tokenizer=True)
    add_command("decode", _decode, "turn token ids into texts", needs_tokenizer=True)
    pack_parser = add_command(
        "pack",
        _pack_tokens,
        "write all token ids as one stream of compressed blocks",
        needs_tokenizer=True,
    )
    pack_parser.add_argument(
        "--end-id",
        type=int,
        default=token_files.END_OF_DOCUMENT_ID,
        help="the id after each document",
    )
    add_command(
        "chats", _build_chats, "rebuild conversations from the quotations in messages"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    result = args.action(build_session().read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)
