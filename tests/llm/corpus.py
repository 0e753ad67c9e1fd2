"""Synthetic test texts, including edge cases, and helpers for loading them into Spark."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from treelens.llm.pretokens import DEFAULT_TOKENIZER
from treelens.llm.tables import SCHEMAS
from treelens.operators.frames import create_local_df

# Fragments for building pre-tokenization edge cases.
EDGE_CASE_FRAGMENTS = [
    *(
        "a",
        "Zoë",
        "7",
        "٣",
        "½",
        "!",
        "'",
        "s",
        "t",
        "re",
        "ll",
        "'s",
        "'ve",
        "_",
        "中文",
        "\U0001f600",
        "e\u0301",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        "\x00",
        "\u0558",
    ),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
]


def generate_prose(seed: int, n_words: int, words_per_line: int = 25) -> str:
    """Generate lines of synthetic words mixed with English stop words, ending each line with a period."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(
                rng.choices(
                    ["ba", "ke", "li", "mo", "nu", "ra", "si", "tho", "vé", "wa"],
                    k=rng.randint(2, 4),
                )
            )
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def generate_edge_case_text(rng: random.Random, max_fragments: int) -> str:
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "It's  a test,\n\n isn't it? <|endoftext|> \U0001f600 中文\u00a0 \x00 ",
    "x" * 30_000,
    "again " * 20_000,
    generate_prose(0, 40_000),
    generate_prose(1, 60),
    generate_prose(1, 60),
]


def documents(spark, texts: Iterable[str | None]):
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def write_table(spark, data_dir: Path, name: str, rows) -> str:
    pq.write_table(
        create_local_df(spark, rows, SCHEMAS[name]).toArrow(),
        data_dir / f"{name}.parquet",
    )
    return str(data_dir)


def assert_columns_match_sql(result_df, data_dir: str, table: str, sql: str) -> None:
    """Assert that `result_df` matches a DuckDB query on the columns that the query returns."""
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
    )
    expected = conn.sql(sql)
    assert_same_rows(result_df.select(*expected.columns), expected.fetchall())


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def expected_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def brute_force_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, propagating labels until convergence."""
    edges = list(edges)
    labels = {node: node for edge in edges for node in edge}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
