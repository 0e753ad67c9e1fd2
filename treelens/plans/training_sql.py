"""DuckDB equivalents of the `plans.training` queries."""

from treelens.plans.common_sql import (
    MULTIWAY_ATTRIBUTES,
    BINARY_ATTRIBUTES,
    ALL_FEATURES,
    TREE_COLUMNS,
    union_levels_sql,
    features,
    gains,
    fit_trees_sql,
    multiway_trees_sql,
    attribute_positions_sql,
    unpivot_sql,
    query,
    binary_trees_sql,
    attribute_values_sql,
    score_trees_sql,
)

_NODES = f"SELECT {TREE_COLUMNS} FROM nodes"
_MAJORITY = """CASE WHEN count(helpful_vote) = 0 THEN 'unknown'
    WHEN 2 * count(*) FILTER (helpful_vote = 'Helpful') >= count(*) THEN 'Helpful' ELSE 'Not Helpful' END"""

BEST_SPLIT = query(
    features(),
    gains(
        f"SELECT product_id AS part, attribute, value, helpful_vote AS label FROM {unpivot_sql('features', BINARY_ATTRIBUTES)}"
    ),
    f"""SELECT part AS product_id, n_rows,
            arg_min(attribute, position) AS attribute, arg_min(joint_gain, position) AS gain
        FROM (SELECT * FROM gains JOIN {attribute_positions_sql(BINARY_ATTRIBUTES)} USING (attribute)
              QUALIFY joint_entropy <= min(joint_entropy) OVER (PARTITION BY part) + 1e-12)
        GROUP BY part, n_rows""",
)

LEAF_DECISION = query(
    features(),
    f"""possible AS (
        SELECT concat('/star_rating=' || s, '/review_length=' || l, '/vine=' || v, '/verified_purchase=' || p) AS path,
            count(helpful_vote) AS n_rows, {_MAJORITY} AS majority,
            CASE WHEN count(helpful_vote) < 500 THEN 'too_few_rows'
                 WHEN s || l || v || p IS NOT NULL THEN 'no_attributes'
                 WHEN count(DISTINCT helpful_vote) = 1 THEN 'pure' END AS stop_reason
        FROM (SELECT * FROM (VALUES (NULL), ('low'), ('high')) AS a(s), (VALUES (NULL), ('short'), ('long')) AS b(l),
                  (VALUES (NULL), ('true'), ('false')) AS c(v), (VALUES (NULL), ('true'), ('false')) AS d(p))
        LEFT JOIN features ON coalesce(s = star_rating, true) AND coalesce(l = review_length, true)
                          AND coalesce(v = vine, true) AND coalesce(p = verified_purchase, true)
        GROUP BY s, l, v, p)""",
    "SELECT *, stop_reason IS NOT NULL AS is_leaf FROM possible",
)

EXPAND_NODE = query(
    features(),
    f"""SELECT p.product_id, attribute_value AS value, branch_no AS position, count(helpful_vote) AS n_rows,
            {_MAJORITY} AS majority, n_parent
        FROM (SELECT product_id, count(*) AS n_parent FROM features GROUP BY product_id) AS p
        JOIN declared_values ON attribute_name = 'stars'
        LEFT JOIN features AS f ON f.product_id = p.product_id AND stars = attribute_value
        GROUP BY p.product_id, attribute_value, branch_no, n_parent""",
)

ID3_FIT = query(features(), binary_trees_sql(), _NODES)

TREE_RULES = query(
    features(),
    binary_trees_sql(),
    """SELECT replace(replace(path[2:], '=', ' = '), '/', ' AND ') AS rule, prediction, n_rows,
           IF(prediction = 'Helpful', n_helpful, n_rows - n_helpful) / n_rows AS confidence
       FROM nodes WHERE split_attribute IS NULL""",
)

ID3_FIT_CONDITIONAL = query(
    features(), binary_trees_sql(criterion="conditional"), _NODES
)

ID3_FIT_MULTIWAY = query(features(), multiway_trees_sql(), _NODES)

ID3_FIT_PER_CATEGORY = query(
    features(),
    binary_trees_sql(
        "SELECT DISTINCT product_category AS tree FROM features WHERE NOT is_test",
        "product_category = tree AND NOT is_test",
    ),
    f"SELECT tree AS product_category, {TREE_COLUMNS} FROM nodes",
)

ID3_FIT_SETTINGS = query(
    features(),
    fit_trees_sql(
        f"""SELECT setting_id AS tree, threshold, 'joint' AS criterion, target_name,
                list_filter(attribute_names, lambda name, place: list_position(attribute_names, name) = place) AS names
            FROM fit_settings
            WHERE threshold IS NOT NULL AND target_name IN {ALL_FEATURES}
              AND len(list_filter(attribute_names, lambda name: list_contains({list(ALL_FEATURES)}, name)))
                  = len(attribute_names)""",
        f"""SELECT tree, known[list_position({list(ALL_FEATURES)}, target_name)].value AS label,
                list_transform(names, lambda name: known[list_position({list(ALL_FEATURES)}, name)]) AS tests
            FROM (SELECT is_test, {attribute_values_sql(ALL_FEATURES)} AS known FROM features) JOIN trees ON NOT is_test""",
        """SELECT tree, attribute_name AS attribute, attribute_value AS value
           FROM trees JOIN declared_values ON list_contains(names, attribute_name)""",
        len(ALL_FEATURES),
    ),
    f"SELECT tree AS setting_id, {TREE_COLUMNS} FROM nodes",
)

RESUME_TREE_TRAINING = query(
    features(),
    multiway_trees_sql(
        "SELECT '' AS tree, 100 AS threshold, 'conditional' AS criterion"
    ),
    _NODES,
)


def _pruned_level_sql(depth: int) -> str:
    return f"""pruned_{depth} AS MATERIALIZED (
        SELECT t.*, n_test - coalesce(right_below, 0) AS split_errors,
            split_attribute IS NULL OR leaf_errors <= split_errors AS is_leaf,
            IF(is_leaf, leaf_errors, split_errors)::BIGINT AS n_errors
        FROM tested AS t
        LEFT JOIN (SELECT parent AS path, sum(n_test - n_errors) AS right_below FROM pruned_{depth + 1} GROUP BY parent)
            USING (path)
        WHERE depth = {depth})"""


PRUNE_TREE = query(
    features(),
    multiway_trees_sql(),
    score_trees_sql(),
    """tested AS MATERIALIZED (
        SELECT path, parent, depth, n.split_attribute, majority, n_rows, count(row_no) AS n_test,
            count(*) FILTER (helpful_vote <> majority) AS leaf_errors
        FROM nodes AS n LEFT JOIN visits USING (path) LEFT JOIN features USING (row_no) GROUP BY ALL)""",
    f"pruned_{len(MULTIWAY_ATTRIBUTES) + 1} AS (SELECT '' AS parent, 0 AS n_test, 0 AS n_errors WHERE false)",
    *map(_pruned_level_sql, range(len(MULTIWAY_ATTRIBUTES), -1, -1)),
    union_levels_sql("pruned", len(MULTIWAY_ATTRIBUTES)),
    """kept AS (
        SELECT * FROM pruned WHERE depth = 0
        UNION ALL
        SELECT child.* FROM kept JOIN pruned AS child ON child.parent = kept.path AND NOT kept.is_leaf)""",
    """SELECT path, depth, IF(is_leaf, NULL, split_attribute) AS split_attribute,
           IF(is_leaf, majority, NULL) AS prediction, n_rows, n_test, n_errors
       FROM kept""",
)
