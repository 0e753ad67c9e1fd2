"""Compare every exact query with its DuckDB reference SQL on sample, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.made_up import make_edge_case_tables, write_tables
from treelens.plans.index import all_queries

QUERIES = all_queries()
INEXACT_QUERIES = {"random_row_split", "stream_online_tree"} | {
    name for name, query in QUERIES.items() if query.__module__.endswith("estimates")
}
FIXED_TABLE_QUERIES = (
    "attribute_domains",
    "expand_node",
    "id3_fit_settings",
    "score_with_saved_tree",
    "saved_tree_accuracy",
    "saved_tree_node_stats",
    "saved_tree_agreement",
    "stream_score_reviews",
    "stream_daily_accuracy",
)
CASES = [
    *(
        (name, tables)
        for name in QUERIES
        if name not in INEXACT_QUERIES
        for tables in ("sample", "odd", "no_reviews")
    ),
    *((name, "no_models") for name in FIXED_TABLE_QUERIES),
]


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_tables, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one small query uses few cores."""
    edge_cases = make_edge_case_tables()
    fixed_tables = {
        name: edge_cases[name]
        for name in ("declared_values", "saved_trees", "fit_settings")
    }
    table_dirs = {
        "sample": sample_tables,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_cases),
        "no_reviews": write_tables(
            tmp_path_factory.mktemp("no_reviews"), **fixed_tables
        ),
        "no_models": write_tables(
            tmp_path_factory.mktemp("no_models"),
            **{**edge_cases, **dict.fromkeys(fixed_tables, [])},
        ),
    }

    def check_query(name: str, tables: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, table_dirs[tables]),
            table_dirs[tables],
            get_reference_sql(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
