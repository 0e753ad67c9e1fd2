"""Tests for URL rules, alias resolution and the underlying connected components. All URLs are fictitious."""

import random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    brute_force_components,
    write_table,
)
from treelens.llm.components import connected_components
from treelens.llm.queries import URL_RULES
from treelens.llm.queries_sql import MATCHING_URL_RULES
from treelens.llm.tables import read_table
from treelens.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    UrlRule,
    extract_aliases,
    classify_urls,
)
from treelens.operators.frames import create_local_df

RULES = [
    UrlRule(BLOCK, "bad.test"),
    UrlRule(ALLOW, "good.test"),
    UrlRule(ALLOW, "bad.test", "/fine"),
]


def canonical(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_connected_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(100, 200))]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(170)]
    edges_df = create_local_df(
        spark, [*edges, *edges[:9], (700, 700), (701, None)], "a BIGINT, b BIGINT"
    )
    expected = [
        (node, min_node)
        for node, min_node in brute_force_components(edges).items()
        if node != min_node
    ]
    assert_same_rows(connected_components(edges_df).rows, expected)


def test_hosts_paths_and_rules_match_sql(spark, tmp_path, sample_tables):
    urls = [
        *(
            None,
            "",
            "example.org/es/1",
            "://",
            "http://org",
            "http://org/",
            "http://borg/",
            "x://example.org?a=/es/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/x",
            "http://example.org/ES/",
            "http://example.org/en/10#a?b",
            "x://É.com/de/\n",
        ),
        *(
            "http://notexample.org/es/",
            "http://a.com:80/de/",
            "http://a.com/fr/?to=http://b.org/",
            "http://a.com/de",
        ),
        *(row.url for row in read_table(spark, sample_tables, "pages").collect()),
    ]
    tables_dir = write_table(
        spark, tmp_path, "pages", [(i, url, None) for i, url in enumerate(urls)]
    )
    classified_df = classify_urls(read_table(spark, tables_dir, "pages"), URL_RULES)
    assert_columns_match_sql(classified_df, tables_dir, "pages", MATCHING_URL_RULES)
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict == verdict_by_rule.get(row.rule, ALLOW)
        for row in classified_df.collect()
    )


def test_aliases_are_extracted_from_html_tags_and_resolved(spark):
    targets_by_html = {
        "<LINK href='../up?a=1&amp;b=2' REL='alternate Canonical'/>": [
            "http://a.test/up?a=1&b=2"
        ],
        "<link rel=canonical href=//b.test/x>": ["http://b.test/x"],
        "<meta content=\"0; URL='/moved'\" http-equiv=Refresh>": [
            "http://a.test/moved"
        ],
        '<meta http-equiv="refresh" content="30">': [],
        f"<!-- {canonical('/old')} --><script>'{canonical('/js')}'</script>{canonical('new')}": [
            "http://a.test/d/new"
        ],
        '<link rel="stylesheet" href="canonical.css">': [],
        canonical("http://[broken"): [],
        "<link rel=canonical " + "x" * 200_000 + ">": [],
    }
    pages_df = create_local_df(
        spark,
        [("http://a.test/d/page", html) for html in targets_by_html],
        "url STRING, html STRING",
    )
    assert sorted(row.target for row in extract_aliases(pages_df).collect()) == sorted(
        sum(targets_by_html.values(), [])
    )


def test_block_rules_propagate_to_aliases_unless_allow_rule_takes_precedence(
    spark, either_join
):
    cases = [
        ("http://bad.test/a", canonical("http://mirror.test/a"), BLOCK, None),
        ("https://MIRROR.test/a#top", None, BLOCK, "bad.test/"),
        ("http://far.test", None, BLOCK, "bad.test/"),
        ("http://far.test/?other", None, ALLOW, None),
        (
            "http://points.test/",
            canonical("http://bad.test/never-fetched"),
            BLOCK,
            "bad.test/",
        ),
        ("http://good.test/b", canonical("http://bad.test/b"), ALLOW, None),
        ("http://bad.test/b", "", BLOCK, None),
        ("http://between.test/", canonical("http://bad.test/b"), ALLOW, "good.test/"),
        ("http://bad.test/fine", None, ALLOW, None),
        (None, canonical("http://bad.test/c"), ALLOW, None),
        *(
            (
                f"http://hub.test/{n}",
                canonical("http://bad.test/hub"),
                BLOCK,
                "bad.test/",
            )
            for n in [0, *range(40)]
        ),
    ]
    pages_df = create_local_df(
        spark,
        [(url, html, "old") for url, html, *_ in cases],
        "url STRING, html STRING, rule STRING",
    )
    redirects = [
        ("http://far.test/", "http://hop.test/1"),
        ("http://hop.test/1", "http://mirror.test/a"),
        (None, None),
    ]
    classified_df = classify_urls(
        pages_df, RULES, create_local_df(spark, redirects, "url STRING, target STRING")
    )
    assert_same_rows(
        classified_df.select("url", "verdict", "inherited_rule"),
        [(url, *rest) for url, _, *rest in cases],
    )


def test_rules_dataframe_and_rules_list_give_same_results(spark, either_join):
    rng = random.Random(2)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join([*rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)), "test"])
        return host, "/" + "".join(rng.choices("xé/", k=rng.randint(0, 3)))

    rules = [
        UrlRule(rng.choice([ALLOW, BLOCK]), *generate_host_and_path())
        for _ in range(40)
    ]
    urls = [
        None,
        "",
        "http://a.test",
        f"http://{'a.' * 20_000}test/",
        *("http://%s%s" % generate_host_and_path() for _ in range(300)),
    ]
    page_rows = [(url, None) for url in urls] + [
        (f"http://m.test/{n}", canonical(url)) for n, url in enumerate(urls[-30:])
    ]
    pages_df = create_local_df(spark, page_rows, "url STRING, html STRING")
    rule_rows = [
        (verdict, host, None if path == "/" else path)
        for verdict, host, path in rules * 2
    ]
    unmatched_rules_df = spark.range(50_000).selectExpr(
        "'block'", "IF(id > 0, 'a.test', NULL)", "concat('/other/', id)"
    )
    expected = classify_urls(pages_df, rules).collect()
    assert {row.verdict for row in expected if row.inherited_rule} == {ALLOW, BLOCK}
    assert_same_rows(
        classify_urls(
            pages_df,
            create_local_df(spark, rule_rows, RULE_SCHEMA).union(unmatched_rules_df),
        ),
        expected,
    )


def test_handles_empty_inputs_and_rejects_invalid_verdicts(spark):
    pages_df = create_local_df(spark, [], "url STRING, html STRING")
    assert classify_urls(pages_df, []).collect() == []
    with pytest.raises(ValueError, match="maybe"):
        classify_urls(pages_df, [UrlRule("maybe", "test")])
    assert (
        classify_urls(pages_df, create_local_df(spark, [], RULE_SCHEMA)).collect() == []
    )
    with pytest.raises(ValueError, match="None"):
        classify_urls(
            pages_df, create_local_df(spark, [(None, "test", "/")], RULE_SCHEMA)
        )
