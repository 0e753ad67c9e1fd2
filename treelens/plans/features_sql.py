"""DuckDB reference queries for `plans.features`."""

from treelens.plans.common_sql import (
    BINARY_FEATURES,
    ALL_FEATURES,
    TYPED_FEATURES,
    features,
    unpivot_sql,
    query,
)

REVIEW_FEATURES = query(features(), f"SELECT review_id, {TYPED_FEATURES} FROM features")

MULTIWAY_FEATURES = query(
    features(), f"SELECT review_id, {', '.join(ALL_FEATURES)} FROM features"
)

_UNFILTERED_FEATURES = features(where="true")

BIN_STAR_RATING = query(
    _UNFILTERED_FEATURES,
    "SELECT review_id, stars::INT AS stars, star_rating FROM features",
)

BIN_REVIEW_LENGTH = query(
    _UNFILTERED_FEATURES, "SELECT review_id, body_length, review_length FROM features"
)

FLAG_VINE = query(
    _UNFILTERED_FEATURES,
    "SELECT review_id, vine_mark AS mark, vine = 'true' AS vine FROM features",
)

FLAG_VERIFIED_PURCHASE = query(
    _UNFILTERED_FEATURES,
    "SELECT review_id, purchase_mark AS mark, verified_purchase = 'true' AS verified_purchase FROM features",
)

LABEL_HELPFUL = query(
    _UNFILTERED_FEATURES, "SELECT review_id, helpful_votes, helpful_vote FROM features"
)

SELECT_ATTRIBUTE = query(
    features(),
    f"SELECT review_id, attribute, value FROM {unpivot_sql('features', BINARY_FEATURES)}",
)

FILTER_BRANCH = query(
    features(),
    f"""SELECT review_id, {TYPED_FEATURES}
        FROM (SELECT * FROM features WHERE verified_purchase = 'false' AND review_length = 'long')""",
)

DROP_NULL_RECORDS = """
    SELECT review_id, star_rating, helpful_votes, vine, verified_purchase, review_body
    FROM reviews
    WHERE coalesce(star_rating, helpful_votes) IS NOT NULL
       OR coalesce(vine, verified_purchase, review_body) IS NOT NULL"""

TRAIN_TEST_SPLIT = query(
    features(), "SELECT review_id, IF(is_test, 'test', 'train') AS split FROM features"
)
