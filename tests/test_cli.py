"""Tests for the CLI, run in-process against the test SparkSession."""

import pytest

from tests.made_up import (
    START_TIME,
    make_feed_row,
    make_dataframe,
    make_review_line,
    write_review_file,
)
from treelens.cli import main
from treelens.operators.lines import HEADER
from treelens.plans.index import all_queries
from treelens.sources.results import load_table
from treelens.trees.scoring import tree_from_leaves


@pytest.fixture
def files(tmp_path):
    lines = [
        make_review_line(review_id=f"R{n}", vine="YN"[n % 2], helpful_votes=n % 2)
        for n in range(40)
    ]
    return write_review_file(tmp_path / "in", "a.tsv", HEADER, *lines, "junk")


def test_train_then_ingest_then_score(spark, files, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    main(
        ["train", files, output_dir, "--threshold", "10", "--criterion", "conditional"]
    )
    assert "vine = false" in capsys.readouterr().out
    main(["ingest", files, output_dir])
    main(
        ["score", f"{output_dir}/reviews", f"{output_dir}/tree", output_dir, "--strict"]
    )
    predictions = {
        row.review_id: row.prediction
        for row in load_table(spark, output_dir, "predictions").collect()
    }
    assert predictions == {
        f"R{n}": ["Not Helpful", "Helpful"][n % 2] for n in range(40)
    }


@pytest.fixture
def inputs(spark, tmp_path):
    tables = {
        "feed": make_dataframe(
            spark, "review_feed", [make_feed_row(1, 2, review_id="R0", helpful_votes=9)]
        ),
        "predictions": make_dataframe(
            spark, "prediction_log", [(1, 1, "R0", "Helpful", START_TIME)]
        ),
        "tree": tree_from_leaves(spark, {"": "Helpful"}),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    return {name: str(tmp_path / name) for name in tables}


def test_upsert_into_ingested_reviews(spark, files, inputs, tmp_path):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    main(["ingest", files, output_dir])
    for _ in range(2):
        main(
            [
                "upsert",
                store_dir,
                inputs["feed"],
                "1",
                "--start-from",
                f"{output_dir}/reviews",
                "--compact",
            ]
        )
    votes = sorted(
        row.helpful_votes
        for row in load_table(
            spark, store_dir, "snapshots/000001-*/*.parquet"
        ).collect()
    )
    assert votes == [0] * 19 + [1] * 20 + [9]


@pytest.mark.parametrize(
    ("job", "reads", "table", "n_rows"),
    [
        ("files", ["files"], "features/outcome=accepted", 40),
        ("scores", ["feed", "tree"], "predictions", 1),
        ("accuracy", ["feed", "tree"], "daily_accuracy", 1),
        ("gains", ["feed"], "gains", 4),
        ("pairs", ["predictions", "feed"], "pairs/*/*.parquet", 1),
        ("retrain", ["feed"], "tree", 1),
        ("online", ["feed"], "trees/000001-*/*.parquet", 1),
    ],
)
def test_streaming_jobs_process_available_input(
    spark, files, inputs, tmp_path, job, reads, table, n_rows
):
    input_dirs = {**inputs, "files": files}
    main(["stream", job, *(input_dirs[name] for name in reads), str(tmp_path / "out")])
    assert load_table(spark, str(tmp_path / "out"), table).count() == n_rows


def test_audit_then_promote(spark, files, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    main(["audit", files, output_dir])
    main(["ingest", files, output_dir])
    assert load_table(spark, output_dir, "lines").count() == 42
    main(["promote", f"{output_dir}/reviews", str(tmp_path / "models")])
    assert "promoted=True" in capsys.readouterr().out


def test_strict_mode_exits_with_error_on_malformed_lines(spark, files, tmp_path):
    with pytest.raises(SystemExit, match="1 lines are malformed"):
        main(["profile", files, str(tmp_path / "out"), "--strict"])


def test_queries_can_be_listed_and_run(spark, sample_tables, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "value_counts", sample_tables, "--output", str(tmp_path)])
    assert load_table(spark, str(tmp_path), "value_counts").count() == 10
