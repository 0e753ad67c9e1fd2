"""DuckDB equivalents of the `plans.saved_models` queries."""

from treelens.plans.common_sql import (
    LATEST_TREE,
    SAVED_TREES,
    features,
    query,
    score_trees_sql,
)

_ALL_MODELS = (features(), SAVED_TREES, score_trees_sql("true"))

SCORE_WITH_SAVED_TREE = query(
    features(),
    LATEST_TREE,
    score_trees_sql("true"),
    "SELECT review_id, path AS node_path, status, prediction FROM scored",
)

FIXED_TREE_ACCURACY = query(
    features(),
    """predicted AS (
        SELECT helpful_vote, CASE
            WHEN verified_purchase = 'true' AND vine = 'true'
                THEN IF(star_rating = 'high' AND review_length = 'long', 'Helpful', 'unknown')
            WHEN verified_purchase = 'true'
                THEN IF(star_rating = 'low' AND review_length = 'long', 'Helpful', 'Not Helpful')
            WHEN review_length = 'long' THEN 'Helpful'
            ELSE IF(star_rating = 'low' AND vine = 'true', 'Helpful', 'Not Helpful') END AS prediction
        FROM features)""",
    """SELECT count(*) AS n_rows, count(*) FILTER (prediction = helpful_vote) AS n_correct,
           count(*) FILTER (prediction = 'unknown') AS n_unknown, avg((prediction = helpful_vote)::INT) AS accuracy
       FROM predicted""",
)

SAVED_TREE_ACCURACY = query(
    *_ALL_MODELS,
    """SELECT tree AS model_id, count(row_no) AS n_rows, count(*) FILTER (is_right) AS n_correct,
           count(*) FILTER (prediction = 'unknown') AS n_unknown, count(*) FILTER (status = 'no_branch') AS n_no_branch,
           avg(is_right::INT) AS accuracy, (row_number() OVER (ORDER BY n_correct DESC, tree DESC))::INT AS position
       FROM trees LEFT JOIN scored USING (tree) GROUP BY tree""",
)

SAVED_TREE_NODE_STATS = query(
    *_ALL_MODELS,
    """SELECT tree AS model_id, n.path AS node_path, count(row_no) AS n_rows,
           count(*) FILTER (helpful_vote = 'Helpful') AS n_helpful,
           count(*) FILTER (status = 'no_branch' AND s.path = n.path) AS n_no_branch
       FROM nodes AS n LEFT JOIN visits USING (tree, path) LEFT JOIN scored AS s USING (tree, row_no)
       GROUP BY tree, n.path""",
)

SAVED_TREE_AGREEMENT = query(
    *_ALL_MODELS,
    """SELECT x.tree AS model_a, y.tree AS model_b, count(a.row_no) AS n_rows,
           count(a.row_no) FILTER (a.prediction IS NOT DISTINCT FROM b.prediction) AS n_agree,
           count(*) FILTER (a.is_right AND b.is_right) AS n_both_right,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
           count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right
       FROM trees AS x JOIN trees AS y ON x.tree < y.tree
       LEFT JOIN scored AS a ON a.tree = x.tree LEFT JOIN scored AS b ON b.tree = y.tree AND b.row_no = a.row_no
       GROUP BY x.tree, y.tree""",
)

_PAIRED = """labels AS (
        SELECT DISTINCT review_id, IF(helpful_votes > 0, 'Helpful', 'Not Helpful') AS label
        FROM reviews WHERE helpful_votes IS NOT NULL),
    paired AS (
        SELECT run_id, review_id, label, prediction, coalesce(prediction, '') = label AS is_correct
        FROM prediction_log LEFT JOIN labels USING (review_id)
        QUALIFY row_number() OVER (PARTITION BY run_id, review_id ORDER BY scored_at DESC, prediction_id DESC) = 1)"""

PAIR_LABEL_PREDICTION = query(_PAIRED, "SELECT * FROM paired")

LOGGED_RUN_ACCURACY = query(
    _PAIRED,
    """SELECT run_id, count(label) AS n_paired, count(*) - count(label) AS n_unpaired,
           (SELECT count(*) FROM labels) - count(label) AS n_unscored, count(*) FILTER (is_correct) AS n_correct,
           avg(is_correct::INT) AS accuracy
       FROM paired GROUP BY run_id""",
)
