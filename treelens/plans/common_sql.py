"""Shared DuckDB SQL fragments for the reference queries.

They operate on individual rows and implement each formula directly from its definition. They share no
code with the Spark implementation, so a bug there is not masked by the same bug here.
"""

from collections.abc import Sequence

BINARY_ATTRIBUTES = ("star_rating", "review_length", "vine", "verified_purchase")
BINARY_FEATURES = (*BINARY_ATTRIBUTES, "helpful_vote")
MULTIWAY_ATTRIBUTES = (
    "stars",
    *BINARY_ATTRIBUTES[1:],
    "marketplace",
    "product_category",
    "review_year",
    "review_month",
)
ALL_FEATURES = (
    "star_rating",
    *MULTIWAY_ATTRIBUTES[:4],
    "helpful_vote",
    *MULTIWAY_ATTRIBUTES[4:],
)

TYPED_FEATURES = "star_rating, review_length, vine = 'true' AS vine, verified_purchase = 'true' AS verified_purchase, helpful_vote"
TREE_COLUMNS = "path, depth, split_attribute, prediction, n_rows"
REVIEW_COLUMNS = (
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
)


def query(*parts: str) -> str:
    """Build a statement from common table expressions (CTEs) and a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def snap_to_zero_sql(expr: str) -> str:
    return f"CASE WHEN abs({expr}) <= 1e-9 THEN 0 ELSE {expr} END::DOUBLE"


def escape_path_sql(expr: str) -> str:
    return f"replace(replace(replace({expr}, '%', '%25'), '/', '%2F'), '=', '%3D')"


def attribute_positions_sql(attributes: Sequence[str]) -> str:
    """Build an inline table of (attribute, position)."""
    rows = ", ".join(
        f"('{name}', {position})" for position, name in enumerate(attributes, start=1)
    )
    return f"(SELECT * FROM (VALUES {rows}) AS names(attribute, position))"


def attribute_values_sql(columns: Sequence[str]) -> str:
    """Build a list expression with one (attribute, value) struct per column."""
    return (
        "["
        + ", ".join(
            f"{{attribute: '{name}', value: {name}::VARCHAR}}" for name in columns
        )
        + "]"
    )


def unpivot_sql(source: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots the given columns of `source` into (attribute, value) rows."""
    return f"(SELECT *, unnest({attribute_values_sql(columns)}, recursive := true) FROM {source})"


def features(
    source: str = "reviews", cte_name: str = "features", where: str = "usable"
) -> str:
    """Build a CTE of filtered `source` rows with the ten string features, id hash, test flag and row number."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT * EXCLUDE (star_rating, vine, verified_purchase, product_category),
            row_number() OVER () AS row_no,
            substr(md5('12345:' || review_id), 1, 8) AS digest,
            digest >= 'cccccccd' AS is_test,
            length(regexp_replace(coalesce(review_body, ''), '[\\x{{10000}}-\\x{{10FFFF}}]', 'xx', 'g'))::INT
                AS body_length,
            raw.vine AS vine_mark,
            raw.verified_purchase AS purchase_mark,
            raw.star_rating IS NOT NULL AND helpful_votes IS NOT NULL AS usable,
            CASE raw.star_rating < 3 WHEN true THEN 'low' WHEN false THEN 'high' END AS star_rating,
            raw.star_rating::VARCHAR AS stars,
            IF(body_length < 200, 'short', 'long') AS review_length,
            IF(raw.vine = 'Y', 'true', 'false') AS vine,
            IF(raw.verified_purchase = 'Y', 'true', 'false') AS verified_purchase,
            CASE helpful_votes > 0 WHEN true THEN 'Helpful' WHEN false THEN 'Not Helpful' END AS helpful_vote,
            coalesce(raw.product_category, 'missing') AS product_category,
            coalesce(strftime(review_date, '%Y'), 'missing') AS review_year,
            coalesce(strftime(review_date, '%m'), 'missing') AS review_month
        FROM {source} AS raw
        WHERE {where})"""


def gains(observations_sql: str) -> str:
    """Build the `gains` CTE, keyed by (part, attribute), from a query returning (part, attribute, value, label)."""
    return f"""cells AS MATERIALIZED (
        SELECT *,
            sum(n) OVER (PARTITION BY part, attribute) AS n_all,
            sum(n) OVER (PARTITION BY part, attribute, value) AS n_value,
            sum(n) OVER (PARTITION BY part, attribute, label) AS n_label,
            row_number() OVER (PARTITION BY part, attribute, value) = 1 AS is_first
        FROM (SELECT part, attribute, value, label, count(*) AS n FROM ({observations_sql}) GROUP BY ALL)),
    entropies AS (
        SELECT part, attribute, sum(n)::BIGINT AS n_rows, count(*) FILTER (is_first) AS n_values,
            sum(n / n_all * log2(n_all / n_label)) AS label_entropy,
            sum(n / n_all * log2(n_all / n_value)) AS attribute_entropy,
            sum(n_value / n_all * n / n_all * log2(n_all / n)) AS joint_entropy,
            sum(n / n_all * log2(n_value / n)) AS conditional_entropy
        FROM cells GROUP BY ALL),
    gains AS (
        SELECT *,
            {snap_to_zero_sql("label_entropy - joint_entropy")} AS joint_gain,
            {snap_to_zero_sql("label_entropy - conditional_entropy")} AS conditional_gain
        FROM entropies)"""


def fill_zero_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0) AS {column}" for column in columns)


def _tree_level_sql(depth: int) -> str:
    return f"""scores_{depth} AS (
        SELECT tree, path, position, attribute,
            fsum(IF(criterion = 'joint', n / n_all * log2(n_all / n), n / n_value * log2(n_value / n))
                 * n_value / n_all) AS entropy
        FROM (
            SELECT *,
                sum(n) OVER (PARTITION BY tree, path, attribute) AS n_all,
                sum(n) OVER (PARTITION BY tree, path, attribute, value) AS n_value
            FROM (
                SELECT *, count(*) AS n
                FROM (SELECT tree, path, label, generate_subscripts(tests, 1) AS position,
                             unnest(tests, recursive := true)
                      FROM rows_{depth})
                GROUP BY ALL))
        JOIN trees USING (tree)
        GROUP BY ALL),
    best_{depth} AS (
        SELECT tree, path, arg_min(attribute, position) AS attribute, arg_min(entropy, position) AS entropy
        FROM (SELECT * FROM scores_{depth} QUALIFY entropy <= min(entropy) OVER (PARTITION BY tree, path) + 1e-12)
        GROUP BY tree, path),
    labels_{depth} AS (
        SELECT tree, path, sum(n)::BIGINT AS n_rows, count(*) AS n_labels,
            first(label ORDER BY n DESC, label) AS majority,
            sum(IF(label = 'Helpful', n, 0))::BIGINT AS n_helpful,
            sum(n / n_all * log2(n_all / n)) AS label_entropy
        FROM (SELECT tree, path, label, count(*) AS n, sum(count(*)) OVER (PARTITION BY tree, path) AS n_all
              FROM rows_{depth} GROUP BY tree, path, label)
        GROUP BY tree, path),
    nodes_{depth} AS MATERIALIZED (
        SELECT tree, path, parent, {depth} AS depth,
            IF(n_labels > 1 AND l.n_rows >= threshold, b.attribute, NULL) AS split_attribute,
            IF(split_attribute IS NULL, coalesce(l.majority, 'unknown'), NULL) AS prediction,
            coalesce(l.n_rows, 0) AS n_rows, coalesce(l.majority, 'unknown') AS majority, n_helpful,
            label_entropy - entropy AS gain
        FROM places_{depth} JOIN trees USING (tree)
        LEFT JOIN labels_{depth} AS l USING (tree, path) LEFT JOIN best_{depth} AS b USING (tree, path)),
    places_{depth + 1} AS MATERIALIZED (
        SELECT tree, n.path AS parent, attribute, value, n.path || '/' || attribute || '=' || {escape_path_sql("value")} AS path
        FROM nodes_{depth} AS n JOIN domains USING (tree) WHERE attribute = split_attribute),
    rows_{depth + 1} AS MATERIALIZED (
        SELECT r.tree, p.path, label, list_filter(tests, lambda t: t.attribute <> p.attribute) AS tests
        FROM (SELECT *, unnest(tests) AS test FROM rows_{depth}) AS r
        JOIN places_{depth + 1} AS p
          ON p.tree = r.tree AND p.parent = r.path AND p.attribute = test.attribute AND p.value = test.value)"""


BINARY_DOMAINS = """
    SELECT tree, unnest([
        {attribute: 'star_rating', value: 'low'}, {attribute: 'star_rating', value: 'high'},
        {attribute: 'review_length', value: 'short'}, {attribute: 'review_length', value: 'long'},
        {attribute: 'vine', value: 'true'}, {attribute: 'vine', value: 'false'},
        {attribute: 'verified_purchase', value: 'true'}, {attribute: 'verified_purchase', value: 'false'}
    ], recursive := true) FROM trees"""
OBSERVED_DOMAINS = (
    "SELECT DISTINCT * FROM (SELECT tree, unnest(tests, recursive := true) FROM rows_0)"
)


def union_levels_sql(cte_name: str, max_depth: int) -> str:
    """Build the CTE `cte_name` as the union of the per-level `<cte_name>_<depth>` CTEs."""
    levels = " UNION ALL ".join(
        f"FROM {cte_name}_{depth}" for depth in range(max_depth + 1)
    )
    return f"{cte_name} AS MATERIALIZED (FROM ({levels}))"


def fit_trees_sql(
    trees_sql: str, training_sql: str, domains_sql: str, max_depth: int
) -> str:
    """Build the `nodes` CTE by fitting trees level by level.

    `trees_sql` returns (tree, threshold, criterion), `training_sql` returns training rows as
    (tree, label, tests), and `domains_sql` returns the (tree, attribute, value) combinations to branch on.
    """
    return ",\n".join(
        [
            f"trees AS MATERIALIZED ({trees_sql})",
            f"rows_0 AS MATERIALIZED (SELECT *, '' AS path FROM ({training_sql}))",
            f"domains AS MATERIALIZED ({domains_sql})",
            "places_0 AS (SELECT tree, NULL::VARCHAR AS parent, '' AS path FROM trees)",
            *map(_tree_level_sql, range(max_depth + 1)),
            union_levels_sql("nodes", max_depth),
        ]
    )


def binary_trees_sql(
    trees_sql: str = "SELECT 0 AS tree",
    trains_on: str = "NOT is_test",
    threshold: str = "500",
    criterion: str = "joint",
) -> str:
    """Build `nodes` for trees on the four binary attributes; `trains_on` joins each tree to its training rows."""
    return fit_trees_sql(
        f"SELECT *, {threshold} AS threshold, '{criterion}' AS criterion FROM ({trees_sql})",
        f"SELECT tree, helpful_vote AS label, {attribute_values_sql(BINARY_ATTRIBUTES)} AS tests FROM features JOIN trees ON {trains_on}",
        BINARY_DOMAINS,
        len(BINARY_ATTRIBUTES),
    )


def multiway_trees_sql(
    trees_sql: str = "SELECT '' AS tree, 500 AS threshold, 'conditional' AS criterion",
) -> str:
    """Build `nodes` for trees on the eight multiway attributes. A tree named after an attribute excludes it."""
    tests_expr = f"list_filter({attribute_values_sql(MULTIWAY_ATTRIBUTES)}, lambda t: t.attribute <> tree)"
    training_sql = f"SELECT tree, helpful_vote AS label, {tests_expr} AS tests FROM features JOIN trees ON NOT is_test"
    return fit_trees_sql(
        trees_sql, training_sql, OBSERVED_DOMAINS, len(MULTIWAY_ATTRIBUTES)
    )


SAVED_TREES = """nodes AS (SELECT model_id AS tree, node_path AS path, split_attribute, prediction FROM saved_trees),
    trees AS (SELECT DISTINCT model_id AS tree FROM saved_trees)"""
LATEST_TREE = """nodes AS (SELECT model_id AS tree, node_path AS path, split_attribute, prediction FROM saved_trees),
    trees AS (SELECT max(model_id) AS tree FROM saved_trees)"""


def score_trees_sql(
    join_condition: str = "is_test", trees_relation: str = "trees"
) -> str:
    """Build the `visits` (node traversal) and `scored` CTEs for each tree and the rows matching `join_condition`."""
    split_value = f"CASE v.split_attribute {' '.join(f"WHEN '{name}' THEN f.{name}" for name in ALL_FEATURES)} END"
    return f"""subjects AS MATERIALIZED (SELECT tree, row_no FROM features JOIN {trees_relation} ON {join_condition}),
    visits AS (
        SELECT tree, row_no, path, split_attribute FROM subjects JOIN nodes USING (tree) WHERE path = ''
        UNION ALL
        SELECT v.tree, row_no, n.path, n.split_attribute
        FROM visits AS v JOIN features AS f USING (row_no)
        JOIN nodes AS n ON n.tree = v.tree AND n.path = v.path || '/' || v.split_attribute || '=' || {escape_path_sql(split_value)}),
    scored AS MATERIALIZED (
        SELECT tree, f.*, path,
            IF(path IS NOT NULL AND split_attribute IS NULL, 'scored', 'no_branch') AS status,
            IF(status = 'scored', n.prediction, NULL) AS prediction,
            coalesce(status = 'scored' AND n.prediction = helpful_vote, false) AS is_right
        FROM subjects JOIN features AS f USING (row_no)
        LEFT JOIN (SELECT tree, row_no, max(path) AS path FROM visits GROUP BY ALL) USING (tree, row_no)
        LEFT JOIN nodes AS n USING (tree, path))"""


TRIALS = """trials AS (
    SELECT trees.*, n_train, n_nodes, n_leaves, n_empty_leaves, root_attribute,
        coalesce(t.n_test, 0) AS n_test, coalesce(t.n_correct, 0) AS n_correct, coalesce(t.n_unknown, 0) AS n_unknown,
        t.n_correct / t.n_test AS accuracy
    FROM trees
    JOIN (SELECT tree, max(n_rows) AS n_train, count(*) AS n_nodes, count(prediction) AS n_leaves,
                 count(*) FILTER (n_rows = 0) AS n_empty_leaves,
                 max(split_attribute) FILTER (path = '') AS root_attribute
          FROM nodes GROUP BY tree) USING (tree)
    LEFT JOIN (SELECT tree, count(*) AS n_test, count(*) FILTER (is_right) AS n_correct,
                      count(*) FILTER (prediction = 'unknown') AS n_unknown
               FROM scored GROUP BY tree) AS t USING (tree))"""
