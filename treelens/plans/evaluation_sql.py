"""DuckDB reference queries for `plans.evaluation`."""

from treelens.plans.common_sql import (
    MULTIWAY_ATTRIBUTES,
    BINARY_ATTRIBUTES,
    TRIALS,
    BINARY_DOMAINS,
    features,
    fit_trees_sql,
    multiway_trees_sql,
    query,
    binary_trees_sql,
    snap_to_zero_sql,
    attribute_values_sql,
    score_trees_sql,
)

_HOLDOUT_SCORED = (features(), binary_trees_sql(), score_trees_sql())
_ALL_SCORED = (features(), binary_trees_sql(), score_trees_sql("true"))
_TRIAL_COLUMNS = "n_train, n_nodes, root_attribute, n_test, n_correct, accuracy"

_FALLBACK = """answered AS (
    SELECT s.*, coalesce(u.used_path, '') AS used_path, coalesce(majority, 'unknown') AS fallback,
        coalesce(n_helpful / n_rows, 0) AS score
    FROM scored AS s
    LEFT JOIN (SELECT row_no, max(path) AS used_path
               FROM visits JOIN nodes USING (path) WHERE n_rows > 0 GROUP BY row_no) AS u USING (row_no)
    LEFT JOIN nodes AS n ON n.path = u.used_path)"""

TREE_PREDICT = query(
    features(where="true"),
    binary_trees_sql(trains_on="usable AND NOT is_test"),
    score_trees_sql("true"),
    "SELECT review_id, prediction FROM scored",
)

HOLDOUT_PREDICTIONS = query(
    *_HOLDOUT_SCORED,
    "SELECT review_id, helpful_vote AS label, path AS leaf_path, prediction FROM scored",
)

WRITE_RESULTS = query(
    *_HOLDOUT_SCORED,
    TRIALS,
    "SELECT * EXCLUDE (tree, threshold, criterion) FROM trials",
)

HOLDOUT_ACCURACY = query(
    *_HOLDOUT_SCORED,
    TRIALS,
    "SELECT n_train, n_test, n_correct, n_unknown, accuracy FROM trials",
)

ACCURACY = query(
    *_ALL_SCORED,
    """SELECT IF(is_test, 'test', 'train') AS split, count(*) AS n_rows, count(*) FILTER (is_right) AS n_correct,
           count(*) FILTER (prediction = 'unknown') AS n_unknown, avg(is_right::INT) AS accuracy
       FROM scored GROUP BY is_test""",
)

CONFUSION_MATRIX = query(
    *_HOLDOUT_SCORED,
    """grid AS (
        SELECT label, unnest(['Helpful', 'Not Helpful', 'unknown']) AS prediction
        FROM (VALUES ('Helpful'), ('Not Helpful')) AS labels(label))""",
    """SELECT *, n / nullif(sum(n) OVER (PARTITION BY label), 0) AS share_of_label,
           n / nullif(sum(n) OVER (PARTITION BY prediction), 0) AS share_of_prediction
       FROM (SELECT label, g.prediction, count(row_no) AS n
             FROM grid AS g LEFT JOIN scored AS s ON helpful_vote = label AND s.prediction = g.prediction
             GROUP BY ALL)""",
)

ACCURACY_BY_SEGMENT = query(
    *_HOLDOUT_SCORED,
    """segments AS (
        SELECT is_right, helpful_vote = (SELECT majority FROM nodes WHERE depth = 0) AS baseline_is_right,
            unnest(['category_year', 'category', 'year', 'total']) AS level,
            unnest([product_category, product_category, 'all', 'all']) AS product_category,
            unnest([review_year, 'all', review_year, 'all']) AS review_year
        FROM scored)""",
    """SELECT level, product_category, review_year, count(*) AS n_test, count(*) FILTER (is_right) AS n_correct,
           avg(is_right::INT) AS accuracy, avg(baseline_is_right::INT) AS baseline_accuracy
       FROM segments GROUP BY ALL""",
)

RANK_PRODUCT_REVIEWS = query(
    *_ALL_SCORED,
    """SELECT product_id,
           (row_number() OVER (PARTITION BY product_id ORDER BY score DESC NULLS LAST, review_id))::INT AS position,
           review_id, score
       FROM (SELECT DISTINCT product_id, review_id, n_helpful / n_rows AS score FROM scored JOIN nodes USING (path))
       QUALIFY position <= 3""",
)

UNKNOWN_LEAF_FALLBACK = query(
    features(),
    multiway_trees_sql(),
    score_trees_sql(),
    _FALLBACK,
    """SELECT review_id, helpful_vote AS label, answered.prediction AS plain_prediction,
           used_path, fallback AS prediction
       FROM answered""",
)

LEAF_SCORE_ROC = query(
    features(),
    multiway_trees_sql(),
    score_trees_sql(),
    _FALLBACK,
    """points AS MATERIALIZED (
        SELECT score, count(*) FILTER (helpful_vote = 'Helpful') AS n_helpful,
            count(*) FILTER (helpful_vote <> 'Helpful') AS n_not_helpful
        FROM answered GROUP BY score)""",
    """SELECT (row_number() OVER falling)::INT AS position, *,
           sum(n_helpful) OVER falling / nullif(sum(n_helpful) OVER (), 0) AS tpr,
           sum(n_not_helpful) OVER falling / nullif(sum(n_not_helpful) OVER (), 0) AS fpr,
           (SELECT sum(h.n_helpful * o.n_not_helpful * IF(h.score = o.score, 0.5, 1))::DOUBLE
            FROM points AS h JOIN points AS o ON h.score >= o.score)
               / nullif(sum(n_helpful) OVER () * sum(n_not_helpful) OVER (), 0) AS auc
       FROM points WINDOW falling AS (ORDER BY score DESC)""",
)

ATTRIBUTE_IMPORTANCE = query(
    features(),
    multiway_trees_sql(
        f"SELECT unnest({['', *MULTIWAY_ATTRIBUTES]}) AS tree, 500 AS threshold, 'conditional' AS criterion"
    ),
    score_trees_sql(),
    TRIALS,
    f"""SELECT t.tree AS attribute, count(path) AS n_splits,
            coalesce({snap_to_zero_sql("sum(gain * n_rows / n_train)")}, 0) AS weighted_gain,
            n_correct AS n_correct_without, accuracy AS accuracy_without
        FROM trials AS t LEFT JOIN nodes AS n ON n.tree = '' AND n.split_attribute = t.tree
        WHERE t.tree <> '' GROUP BY t.tree, n_correct, accuracy""",
)

THRESHOLD_SWEEP = query(
    features(),
    multiway_trees_sql("""SELECT criterion || threshold AS tree, *
           FROM (SELECT unnest([20, 100, 500, 2500, 12500]) AS threshold, criterion
                 FROM (VALUES ('conditional'), ('joint')) AS criteria(criterion))"""),
    score_trees_sql(),
    TRIALS,
    "SELECT criterion, threshold, n_nodes, n_leaves, n_empty_leaves, n_test, n_correct, accuracy FROM trials",
)

_FOLD = "('0x' || digest)::BIGINT % 5"

CROSS_VALIDATION = query(
    features(),
    binary_trees_sql("SELECT unnest([0, 1, 2, 3, 4]) AS tree", f"{_FOLD} <> tree"),
    score_trees_sql(f"{_FOLD} = tree"),
    TRIALS,
    f"SELECT tree AS fold, {_TRIAL_COLUMNS} FROM trials",
)

YEARLY_BACKTEST = query(
    features(),
    binary_trees_sql(
        "SELECT DISTINCT year(review_date)::INT AS tree FROM features WHERE review_date IS NOT NULL",
        "year(review_date) < tree",
    ),
    score_trees_sql("year(review_date) = tree"),
    TRIALS,
    f"SELECT tree AS review_year, {_TRIAL_COLUMNS} FROM trials",
)

# Per-product trees are keyed by a prefixed product id to avoid colliding with the shared tree's key.
PER_PRODUCT_TREE_ACCURACY = query(
    features(),
    "memberships AS (SELECT row_no, unnest(['of ' || product_id, 'shared']) AS tree FROM features)",
    fit_trees_sql(
        "SELECT DISTINCT tree, IF(tree = 'shared', 500, 20) AS threshold, 'joint' AS criterion FROM memberships",
        f"""SELECT tree, helpful_vote AS label, {attribute_values_sql(BINARY_ATTRIBUTES)} AS tests
            FROM features JOIN memberships USING (row_no) WHERE NOT is_test""",
        BINARY_DOMAINS,
        len(BINARY_ATTRIBUTES),
    ),
    score_trees_sql(
        "is_test AND features.row_no = member",
        "(SELECT tree, row_no AS member FROM memberships)",
    ),
    TRIALS,
    """SELECT tree[4:] AS product_id, n_train, n_nodes, n_test, n_correct, accuracy,
           (SELECT count(*) FROM scored AS s WHERE s.tree = 'shared' AND is_right AND 'of ' || s.product_id = t.tree)
               AS n_correct_shared
       FROM trials AS t WHERE tree <> 'shared'""",
)
