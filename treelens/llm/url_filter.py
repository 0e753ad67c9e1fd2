"""URL allow and block rules that propagate to a page's aliases.

URLs connected by redirects or canonical links, transitively and in either direction, are treated as one
resource. A URL that matches a rule always gets that rule's verdict. Any other URL is blocked if one of its
aliases is blocked by a rule and none is allowed by one: an explicit allow takes precedence.

Rules defined in code compile to a single expression. A blocklist of any size can be passed as a DataFrame and joined.
"""

import html
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    lit,
    nullif,
    regexp_extract,
    struct,
    translate,
    when,
)

from treelens.functions.sql import quoted
from treelens.llm.arrays import python_values
from treelens.llm.components import connected_components
from treelens.llm.tasks import apply_arrow_udf
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.workspace import Measured, ScratchScope, measure

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict STRING, host STRING, path STRING"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ALIAS_PREFILTER_PATTERN = r"(?i)<(?:link[^<>]*canonical|meta[^<>]*refresh)"
# Also match comments and scripts so that tags inside them are skipped.
_TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta)\b([^<>]*)>",
    re.I | re.S,
)
_ATTRIBUTES = re.compile(r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""")
_REFRESH_TARGET = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?+["']?([^"']+)""", re.I
)


class UrlRule(NamedTuple):
    """A rule matching the prefix `path` on `host` and its subdomains. The longest match wins; allow wins ties."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, name: str) -> "UrlRule":
        """Parse a rule from its name, such as `example.org/en/` or just `org`."""
        host, _, path = name.partition("/")
        return cls(verdict, host, f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path


Rules = Sequence[UrlRule] | DataFrame
"""A rules DataFrame follows `RULE_SCHEMA`. A null path defaults to `/`, and a null host matches nothing."""


def classify_urls(
    pages: DataFrame, rules: Rules, redirects: DataFrame | None = None
) -> DataFrame:
    """Add host, path, rule, verdict, resource and inherited_rule to a DataFrame with `url` and `html`.

    Aliases come from canonical links and meta refresh tags in the HTML, and from `redirects`, a crawler log of
    (url, target); they apply even if the target was never fetched. URLs that differ only in scheme, fragment
    or host case are treated as equal. `resource` is the page's lexicographically smallest alias, and
    `inherited_rule` is the alias's rule that determined the verdict when no rule matches the page directly.

    A URL that is null or lacks `://` has an empty host and path, no rule and no resource, and is allowed.
    All rows are preserved, including duplicates. The added columns overwrite existing ones of the same name.
    """
    _validate_verdicts(rules)
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    with ScratchScope() as scratch:
        aliases = scratch.keep_measured(
            _resolve_alias_verdicts(
                links.select(_normalize_url("url"), _normalize_url("target")), rules
            )
        )

    added_columns = ("host", "path", "rule", "verdict", "resource", "inherited_rule")
    base_df = pages.drop(*added_columns)
    parsed_df = base_df.withColumns(
        {
            "host": _extract_host("url"),
            "path": _part("url", 2),
            "resource": _normalize_url("url"),
        }
    )
    joined_df = lookup_join(
        _with_matching_rule(parsed_df, rules),
        aliases.renamed("resource", "inherited_rule"),
        ["resource"],
    )
    direct_rule = col("rule")
    alias_info = col("inherited_rule")
    return joined_df.select(
        *map(quoted, base_df.columns),
        "host",
        "path",
        direct_rule["name"].alias("rule"),
        coalesce(
            direct_rule["verdict"], alias_info["rule"]["verdict"], lit(ALLOW)
        ).alias("verdict"),
        coalesce(alias_info["component"], "resource").alias("resource"),
        when(direct_rule.isNull(), alias_info["rule"]["name"]).alias("inherited_rule"),
    )


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return (url, target) for each canonical link and meta refresh tag. Only candidate pages are sent to the UDF."""

    def extract_targets(urls: pa.Array, html_sources: pa.Array) -> pa.Array:
        page_targets = [
            list(_targets(*page))
            for page in zip(python_values(urls), python_values(html_sources))
        ]
        return pa.array(page_targets, pa.list_(pa.string()))

    targets = apply_arrow_udf(
        extract_targets, "ARRAY<STRING>", sanitize_text("url"), sanitize_text("html")
    )
    targets_df = pages.filter(col("html").rlike(_ALIAS_PREFILTER_PATTERN)).select(
        "url", targets.alias("targets")
    )
    return targets_df.select("url", explode("targets").alias("target"))


def _targets(url: str, html_source: str) -> Iterator[str]:
    for tag, raw_attributes in _TAGS.findall(html_source):
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTES.findall(raw_attributes)
        }
        target = None
        if (
            tag.lower() == "link"
            and "canonical" in attributes.get("rel", "").lower().split()
        ):
            target = attributes.get("href")
        elif (
            tag.lower() == "meta"
            and attributes.get("http-equiv", "").lower() == "refresh"
        ):
            target = (
                match := _REFRESH_TARGET.match(attributes.get("content", ""))
            ) and match[1]
        try:
            if target:
                yield urljoin(url, html.unescape(target).strip())
        except ValueError:
            continue  # Skip malformed URLs, such as a host with an unclosed bracket.


def _part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def _extract_host(url: Column | str) -> Column:
    return translate(_part(url, 1), _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower())


def _normalize_url(url: str) -> Column:
    path = coalesce(nullif(_part(url, 2), lit("")), lit("/"))
    return concat(nullif(_extract_host(url), lit("")), path, _part(url, 3))


def _validate_verdicts(rules: Rules) -> None:
    if isinstance(rules, DataFrame):
        rules = rules.filter(
            isnull("verdict") | ~col("verdict").isin(ALLOW, BLOCK)
        ).take(1)
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts {sorted(unknown, key=str)}")


def _with_matching_rule(urls_df: DataFrame, rules: Rules) -> DataFrame:
    """Add `rule`: the verdict and name of the best match for each row's host and path, or null if none matches."""
    if isinstance(rules, DataFrame):
        return lookup_join(
            urls_df, _match_rules_by_join(urls_df, rules), ["host", "path"]
        )
    return urls_df.withColumn(
        "rule", _matching_rule_expr(col("host"), col("path"), rules)
    )


def _match_rules_by_join(urls_df: DataFrame, rules: DataFrame) -> Measured:
    """Return (host, path, rule) for each host and path that matches a rule in the DataFrame.

    Each URL is joined on every domain suffix of its host. Its path is then truncated to the prefix lengths of that
    domain's rules and used as a join key, so it is never paired with non-matching rules, however many a site has.
    """
    domain_suffixes = "transform(labels, (label, at) -> array_join(slice(labels, at + 1, size(labels)), '.'))"
    with ScratchScope() as scratch:
        normalized_rules = rules.selectExpr(
            "lower(host) AS domain", "coalesce(path, '/') AS prefix", "verdict"
        )
        deduped_rules = measure(
            aggregate(normalized_rules, ["domain", "prefix"], "min(verdict) AS verdict")
        )
        prefix_lengths = measure(
            deduped_rules.rows.selectExpr(
                "domain", "length(prefix) AS n_chars"
            ).distinct()
        )
        (max_depth,) = aggregate(
            prefix_lengths.rows, [], "coalesce(max(regexp_count(domain, '[.]')), 0) + 1"
        ).first()

        host_labels_df = urls_df.selectExpr(
            "host",
            "path",
            f"split(substring_index(host, '.', -{max_depth}), '[.]') AS labels",
        )
        domains_df = host_labels_df.selectExpr(
            "host", "path", f"explode({domain_suffixes}) AS domain"
        )
        prefixes_df = lookup_join(
            domains_df, prefix_lengths, ["domain"], "inner"
        ).withColumn("prefix", left("path", "n_chars"))
        matches_df = lookup_join(
            prefixes_df, deduped_rules, ["domain", "prefix"], "inner"
        ).withColumn("name", concat("domain", "prefix"))
        best_rule_expr = (
            "min_by((verdict, name), (-length(name), verdict, name)) AS rule"
        )
        return scratch.keep_measured(
            aggregate(matches_df, ["host", "path"], best_rule_expr)
        )


def _matching_rule_expr(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), host)
    rule_exprs = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            struct(lit(rule.verdict).alias("verdict"), lit(rule.name).alias("name")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict, rule.name)
        )
    )
    return coalesce(*rule_exprs, lit(None).cast("STRUCT<verdict STRING, name STRING>"))


def _resolve_alias_verdicts(links: DataFrame, rules: Rules) -> DataFrame:
    """Return each linked URL's connected component and the rule that determines the component's verdict."""
    non_root_nodes = connected_components(links).rows
    nodes = non_root_nodes.union(
        non_root_nodes.selectExpr("component AS node", "component").distinct()
    )
    url = concat(lit("://"), "node")
    node_rules = _with_matching_rule(
        nodes.withColumns({"host": _part(url, 1), "path": _part(url, 2)}), rules
    )
    # "allow" sorts before "block", so min() gives it precedence.
    component_rules = measure(
        aggregate(node_rules, ["component"], "min(rule) AS rule").filter(
            "rule IS NOT NULL"
        )
    )
    return lookup_join(nodes, component_rules, ["component"]).selectExpr(
        "node", "struct(component, rule) AS shared"
    )
