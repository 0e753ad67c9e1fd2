"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from treelens.functions.entropy import CRITERIA
from treelens.jobs.audit import audit_files
from treelens.jobs.helpfulness import profile_files, train_from_files
from treelens.jobs.ingest import ingest_reviews
from treelens.jobs.promotion import ModelStore
from treelens.jobs.scoring import score_reviews
from treelens.operators.features import (
    DOMAINS,
    FEATURES,
    multiway_features,
    review_features,
)
from treelens.plans.index import all_queries
from treelens.reporting import BadInputError
from treelens.session import build_session
from treelens.sources.results import load_table, save_table
from treelens.sources.tables import REVIEW_FIELDS, stream_table
from treelens.sources.versioned import VersionedTable
from treelens.streaming.files import watch_review_files
from treelens.streaming.gain import track_gains
from treelens.streaming.online import train_online_tree
from treelens.streaming.pairing import pair_predictions
from treelens.streaming.retraining import keep_tree_current
from treelens.streaming.scoring import score_feed, track_daily_accuracy
from treelens.trees.analysis import rules
from treelens.trees.spec import HELPFULNESS_TREE, TreeSpec

MAX_DISPLAY_ROWS = 50

_FOLDER_ARG_HELP = {
    "files": "folder of tab-separated review files",
    "reviews": "Parquet table of typed reviews",
    "tree": "Parquet node table, such as <output>/tree of a training run",
    "feed": "folder in which Parquet files of deliveries land",
    "predictions": "folder in which Parquet files of logged predictions land",
    "deliveries": "Parquet table with one batch of deliveries",
    "store": "folder of the versioned review table",
    "models": "folder of the model store",
    "tables": "folder that holds reviews.parquet and the other tables",
    "output": "folder for the results",
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=120)


def _train(args: argparse.Namespace) -> None:
    attributes = (
        [name for name in FEATURES if name != args.target]
        if args.attributes is None
        else args.attributes
    )
    spec = TreeSpec(args.target, attributes, args.threshold, args.criterion, DOMAINS)
    run = train_from_files(build_session(), args.files, args.output, spec, args.strict)
    _show(rules(run.tree).orderBy("rule"))
    _show(run.metrics)


def _profile(args: argparse.Namespace) -> None:
    _show(profile_files(build_session(), args.files, args.output, args.strict))


def _ingest(args: argparse.Namespace) -> None:
    ingest_reviews(build_session(), args.files, args.output, args.strict)


def _audit(args: argparse.Namespace) -> None:
    audit = audit_files(build_session(), args.files, args.output)
    _show(audit.preview.orderBy("position"))
    _show(audit.file_report.orderBy("file_name"))


def _table(path: str) -> DataFrame:
    folder, _, name = path.rstrip("/").rpartition("/")
    return load_table(
        build_session(), f"{folder}/" if "/" in path.rstrip("/") else ".", name
    )


def _score(args: argparse.Namespace) -> None:
    score_reviews(_table(args.reviews), _table(args.tree), args.output, args.strict)


def _upsert(args: argparse.Namespace) -> None:
    store = VersionedTable(
        build_session(), args.store, REVIEW_FIELDS, buckets=args.buckets
    )
    if args.start_from:
        store.start_from(_table(args.start_from))
    store.upsert(args.batch, _table(args.deliveries))
    if args.compact:
        store.compact()


def _promote(args: argparse.Namespace) -> None:
    print(
        ModelStore(build_session(), args.models).challenge(
            multiway_features(_table(args.reviews))
        )
    )


def _read_feed_stream(args: argparse.Namespace) -> DataFrame:
    return stream_table(build_session(), args.feed, "review_feed")


def _stream_files(args: argparse.Namespace) -> StreamingQuery:
    return watch_review_files(build_session(), args.files, args.output, args.interval)


def _stream_scores(args: argparse.Namespace) -> StreamingQuery:
    return score_feed(
        _read_feed_stream(args), _table(args.tree), args.output, args.interval
    )


def _stream_accuracy(args: argparse.Namespace) -> StreamingQuery:
    return track_daily_accuracy(
        _read_feed_stream(args), _table(args.tree), args.output, interval=args.interval
    )


def _stream_gains(args: argparse.Namespace) -> StreamingQuery:
    return track_gains(_read_feed_stream(args), args.output, args.interval)


def _stream_pairs(args: argparse.Namespace) -> StreamingQuery:
    predictions = stream_table(build_session(), args.predictions, "prediction_log")
    return pair_predictions(
        predictions, _read_feed_stream(args), args.output, interval=args.interval
    )


def _stream_retrain(args: argparse.Namespace) -> StreamingQuery:
    return keep_tree_current(
        _read_feed_stream(args), args.output, interval=args.interval
    )


def _stream_online(args: argparse.Namespace) -> StreamingQuery:
    return train_online_tree(
        review_features(_read_feed_stream(args)), args.output, interval=args.interval
    )


def _run_query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](build_session(), args.tables)
    _show(save_table(result, args.output, args.name) if args.output else result)


def _list_queries(_args: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


def _add_command(
    subparsers,
    name: str,
    action: Callable,
    help_text: str,
    folders: Sequence[str] = (),
    strict_on: str | None = None,
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(action=action)
    for folder in folders:
        parser.add_argument(folder, help=_FOLDER_ARG_HELP[folder])
    if strict_on:
        parser.add_argument(
            "--strict",
            action="store_true",
            help=f"fail on {strict_on} instead of setting them aside",
        )
    return parser


def _add_batch_jobs(subparsers) -> None:
    file_options = {"folders": ("files", "output"), "strict_on": "malformed lines"}
    train = _add_command(
        subparsers,
        "train",
        _train,
        "train and test a tree on review files",
        **file_options,
    )
    train.add_argument("--target", choices=FEATURES, default=HELPFULNESS_TREE.target)
    train.add_argument(
        "--attributes",
        choices=FEATURES,
        nargs="*",
        help="candidates in order; by default all others",
    )
    train.add_argument(
        "--threshold",
        type=int,
        default=HELPFULNESS_TREE.threshold,
        help="fewest rows that may split",
    )
    train.add_argument(
        "--criterion", choices=CRITERIA, default=HELPFULNESS_TREE.criterion
    )
    _add_command(
        subparsers,
        "profile",
        _profile,
        "report entropies and gain of review files",
        **file_options,
    )
    _add_command(
        subparsers,
        "ingest",
        _ingest,
        "turn review files into a typed table",
        **file_options,
    )
    _add_command(
        subparsers,
        "audit",
        _audit,
        "number and judge every line of review files",
        ("files", "output"),
    )
    _add_command(
        subparsers,
        "promote",
        _promote,
        "retrain, and store the tree if it is better",
        ("reviews", "models"),
    )
    _add_command(
        subparsers,
        "score",
        _score,
        "apply a saved tree",
        ("reviews", "tree", "output"),
        "missing branches",
    )
    upsert = _add_command(
        subparsers,
        "upsert",
        _upsert,
        "apply deliveries to stored reviews",
        ("store", "deliveries"),
    )
    upsert.add_argument(
        "batch",
        type=int,
        help="the batch's number, upwards from 1; repeating one has no effect",
    )
    upsert.add_argument(
        "--start-from",
        help="Parquet table of typed reviews with which a new store begins",
    )
    upsert.add_argument(
        "--buckets",
        type=int,
        help="hash buckets of a new store; by default to suit its first rows",
    )
    upsert.add_argument(
        "--compact",
        action="store_true",
        help="then write all current reviews as a new snapshot",
    )


def _add_streaming_jobs(subparsers) -> None:
    jobs = subparsers.add_parser("stream", help="run a streaming job").add_subparsers(
        required=True, metavar="job"
    )
    for name, action, help_text, inputs in (
        (
            "files",
            _stream_files,
            "load the features of review files as they land",
            ["files"],
        ),
        (
            "scores",
            _stream_scores,
            "score every delivery with a saved tree",
            ["feed", "tree"],
        ),
        (
            "accuracy",
            _stream_accuracy,
            "track a saved tree's accuracy by day",
            ["feed", "tree"],
        ),
        ("gains", _stream_gains, "track each attribute's gain", ["feed"]),
        (
            "pairs",
            _stream_pairs,
            "match predictions with the following week's votes",
            ["predictions", "feed"],
        ),
        (
            "retrain",
            _stream_retrain,
            "retrain the tree on the current reviews after every batch",
            ["feed"],
        ),
        (
            "online",
            _stream_online,
            "grow a tree in one pass, keeping no rows",
            ["feed"],
        ),
    ):
        job = _add_command(jobs, name, action, help_text, [*inputs, "output"])
        job.add_argument(
            "--interval",
            help='keep running and look for files this often, such as "1 minute"',
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="treelens", description="Review profiles and decision trees on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_batch_jobs(subparsers)
    _add_streaming_jobs(subparsers)
    query = _add_command(subparsers, "query", _run_query, "run a ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("tables", help=_FOLDER_ARG_HELP["tables"])
    query.add_argument("--output", help=_FOLDER_ARG_HELP["output"])
    _add_command(subparsers, "queries", _list_queries, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("treelens").setLevel(logging.INFO)
    try:
        if streaming_query := args.action(args):
            streaming_query.awaitTermination()
    except (BadInputError, FileExistsError) as error:
        raise SystemExit(f"Stopped: {error}") from error
