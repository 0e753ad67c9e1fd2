"""DuckDB equivalents of the `plans.feed` queries, each computed as a single batch over the full history."""

from treelens.plans.common_sql import (
    BINARY_ATTRIBUTES,
    LATEST_TREE,
    REVIEW_COLUMNS,
    TREE_COLUMNS,
    TYPED_FEATURES,
    features,
    gains,
    multiway_trees_sql,
    attribute_positions_sql,
    unpivot_sql,
    query,
    binary_trees_sql,
    score_trees_sql,
    fill_zero_sql,
)
from treelens.plans.files_sql import PARSED_LINES

_CURRENT_REVIEWS = f"""delivered AS (
        SELECT {", ".join(REVIEW_COLUMNS)}, delivery_id FROM review_feed
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, delivery_id DESC) = 1),
    merged AS (
        FROM (FROM delivered UNION ALL SELECT DISTINCT *, NULL FROM reviews ANTI JOIN delivered USING (review_id)))"""

_SCORED_FEED = (features("review_feed"), LATEST_TREE, score_trees_sql("true"))

MERGE_REVIEW_FEED = query(_CURRENT_REVIEWS, "SELECT * FROM merged")

REFRESH_FEATURE_COUNTS = query(
    _CURRENT_REVIEWS,
    features("merged"),
    f"SELECT *, count(*) AS n FROM (SELECT {TYPED_FEATURES} FROM features) GROUP BY ALL",
)

STREAM_REVIEW_FILES = query(
    PARSED_LINES,
    features("accepted"),
    f"SELECT file_name, review_id, {TYPED_FEATURES} FROM features",
)

STREAM_SCORE_REVIEWS = query(
    *_SCORED_FEED,
    """SELECT delivery_id, d.review_id, coalesce(status, 'invalid') AS status, prediction
       FROM review_feed AS d LEFT JOIN scored USING (delivery_id)""",
)

STREAM_DAILY_ACCURACY = query(
    *_SCORED_FEED,
    """SELECT changed_at::DATE AS day, count(*) FILTER (is_late) AS n_late, count(*) FILTER (NOT is_late) AS n_scored,
           count(*) FILTER (is_right AND NOT is_late) AS n_correct, avg(is_right::INT) FILTER (NOT is_late) AS accuracy
       FROM (SELECT *, arrived_at > changed_at + INTERVAL 48 HOURS AS is_late FROM scored) GROUP BY 1""",
)

STREAM_INFORMATION_GAIN = query(
    features("(SELECT DISTINCT * EXCLUDE (delivery_id, arrived_at) FROM review_feed)"),
    gains(
        f"SELECT 0 AS part, attribute, value, helpful_vote AS label FROM {unpivot_sql('features', BINARY_ATTRIBUTES)}"
    ),
    f"""SELECT attribute, {fill_zero_sql("n_rows", "joint_gain", "conditional_gain")}
        FROM {attribute_positions_sql(BINARY_ATTRIBUTES)} LEFT JOIN gains USING (attribute)""",
)

STREAM_PAIR_PREDICTIONS = """
    SELECT prediction_id, delivery_id, review_id, prediction, IF(helpful_votes > 0, 'Helpful', 'Not Helpful') AS label,
        coalesce(prediction, '') = label AS is_correct
    FROM prediction_log JOIN review_feed USING (review_id)
    WHERE helpful_votes IS NOT NULL AND changed_at > scored_at AND changed_at <= scored_at + INTERVAL 168 HOURS"""

STREAM_RETRAIN_TREE = query(
    _CURRENT_REVIEWS,
    features("delivered"),
    binary_trees_sql(trains_on="true"),
    f"SELECT {TREE_COLUMNS} FROM nodes",
)

_CHAMPION_RESULT = query(
    LATEST_TREE,
    score_trees_sql(),
    "SELECT tree AS old_id, IF(tree IS NULL, NULL, (SELECT count(*) FROM scored WHERE is_right)) AS n_old FROM trees",
)
_CHALLENGER_TREE = query(
    multiway_trees_sql(),
    score_trees_sql(),
    "SELECT *, (SELECT count(*) FROM scored WHERE is_right) AS n_new FROM nodes",
)

PROMOTE_RETRAINED_TREE = query(
    _CURRENT_REVIEWS,
    features("merged"),
    f"""challenger AS MATERIALIZED ({_CHALLENGER_TREE}),
    trial AS MATERIALIZED (
        SELECT coalesce(old_id, 0) + 1 AS new_id,
            (SELECT count(*) FROM features WHERE NOT is_test) AS n_train,
            (SELECT count(*) FROM features WHERE is_test) AS n_test,
            n_old AS n_correct_old, n_new AS n_correct_new, coalesce(n_new > n_old, true) AS promoted
        FROM ({_CHAMPION_RESULT}), (SELECT DISTINCT n_new FROM challenger))""",
    """SELECT * EXCLUDE (new_id)
       FROM (FROM saved_trees UNION ALL
             SELECT new_id, path, split_attribute, prediction FROM challenger, trial WHERE promoted), trial""",
)
