"""Tests for the corpus CLI, run on a synthetic table in the shared Spark session."""

import pytest

from tests.llm.corpus import expected_ids, generate_prose
from treelens.llm.cli import main
from treelens.llm.token_files import read_documents
from treelens.operators.frames import create_local_df

TEXT = generate_prose(1, 60)


@pytest.fixture
def table(spark, tmp_path):
    rows = [
        (n, TEXT, "web", 0, f"http://a.test/{n}", "", 1, n, "user") for n in range(2)
    ]
    doc_schema = "doc_id LONG, text STRING, source STRING, toxic INT"
    page_schema = "url STRING, html STRING"
    create_local_df(
        spark,
        rows,
        f"{doc_schema}, {page_schema}, conv_id LONG, turn LONG, role STRING",
    ).write.save(f"{tmp_path}/in")
    return f"{tmp_path}/in"


@pytest.mark.parametrize(
    ("command", "column", "expected"),
    [
        ("urls --block a.test --allow a.test/1", "verdict", ["allow", "block"]),
        ("toxicity --labels {table}", "score", [0, 0]),
        ("quality", "kept", [True, True]),
        ("deduplicate", "doc_id", [0]),
        ("mix --weight web 1 --budget 2", "doc_id", [0, 0, 1, 1]),
        ("fingerprint", "length(fingerprint)", [32, 32]),
        ("count", "n_tokens > 60", [True, True]),
        ("chats", "conversation", [0, 1]),
    ],
)
def test_commands(spark, table, tmp_path, command, column, expected):
    name, *options = command.format(table=table).split()
    main([name, table, f"{tmp_path}/out", *options])
    assert (
        sorted(
            value
            for (value,) in spark.read.parquet(f"{tmp_path}/out")
            .selectExpr(column)
            .collect()
        )
        == expected
    )


def test_merges_url_rules_table_with_cli_rules(spark, table, tmp_path):
    create_local_df(
        spark, [("block", "a.test")], "verdict STRING, host STRING"
    ).write.save(f"{tmp_path}/rules")
    main(
        [
            "urls",
            table,
            f"{tmp_path}/out",
            "--rules",
            f"{tmp_path}/rules",
            "--allow",
            "a.test/1",
        ]
    )
    assert sorted(
        row.rule for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == ["a.test/", "a.test/1"]


def test_encode_decode_and_pack(spark, table, tmp_path):
    main(["encode", table, f"{tmp_path}/ids"])
    main(["decode", f"{tmp_path}/ids", f"{tmp_path}/texts"])
    assert spark.read.parquet(f"{tmp_path}/texts").first().decoded == TEXT
    main(["pack", table, f"{tmp_path}/stream"])
    offsets = [
        row.start for row in read_documents(spark, f"{tmp_path}/stream").collect()
    ]
    assert sorted(offsets) == [0, len(expected_ids(TEXT)) + 1]
