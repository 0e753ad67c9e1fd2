"""DuckDB equivalents of the `plans.statistics` queries."""

from treelens.plans.common_sql import (
    BINARY_FEATURES,
    BINARY_ATTRIBUTES,
    REVIEW_COLUMNS,
    ALL_FEATURES,
    features,
    gains,
    attribute_positions_sql,
    unpivot_sql,
    query,
    fill_zero_sql,
)

_GAINS = gains(
    f"SELECT 0 AS part, attribute, value, helpful_vote AS label FROM {unpivot_sql('features', BINARY_ATTRIBUTES)}"
)


def _column_profile_sql(source: str, columns: tuple[str, ...]) -> str:
    return f"""SELECT attribute, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS n_null,
            count(value) AS n_distinct, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS n_top,
            coalesce(fsum(n / n_all * log2(n_all / n)) FILTER (value IS NOT NULL), 0) AS entropy
        FROM {attribute_positions_sql(columns)} LEFT JOIN (
            SELECT attribute, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY attribute, value IS NULL) AS n_all
            FROM {unpivot_sql(source, columns)} GROUP BY attribute, value) USING (attribute)
        GROUP BY attribute"""


ROW_COUNT = query(
    features(),
    "SELECT (SELECT count(*) FROM reviews) AS n_stored, count(*) AS n FROM features",
)

VALUE_COUNTS = query(
    features(),
    f"""SELECT *, n / n_total AS share
        FROM (SELECT attribute, value, count(*) AS n, (SELECT count(*) FROM features) AS n_total
              FROM {unpivot_sql("features", BINARY_FEATURES)} GROUP BY attribute, value)""",
)

CONTINGENCY_COUNTS = query(
    features(),
    _GAINS,
    "SELECT attribute, value, label, n, n_value::BIGINT AS n_value FROM cells",
)

MARGINAL_COUNTS = query(
    features(),
    f"SELECT attribute, value, count(*) AS n FROM {unpivot_sql('features', BINARY_ATTRIBUTES)} GROUP BY ALL",
)

ATTRIBUTE_DOMAINS = query(
    features(),
    f"""SELECT attribute, value, position, coalesce(n, 0) AS n
        FROM (SELECT attribute, value, count(*) AS n FROM {unpivot_sql("features", ALL_FEATURES)} GROUP BY ALL)
        FULL JOIN (SELECT attribute_name AS attribute, attribute_value AS value, branch_no AS position
                   FROM declared_values) USING (attribute, value)""",
)

MOST_COMMON_VALUE = query(
    features(),
    f"""SELECT product_id, attribute, coalesce(value, 'unknown') AS value, coalesce(n, 0) AS n
        FROM (SELECT DISTINCT product_id, unnest({list(BINARY_FEATURES)}) AS attribute FROM reviews)
        LEFT JOIN (
            SELECT product_id, attribute, value, count(*) AS n FROM {unpivot_sql("features", BINARY_FEATURES)}
            GROUP BY product_id, attribute, value
            QUALIFY row_number() OVER (PARTITION BY product_id, attribute ORDER BY count(*) DESC, value) = 1
        ) USING (product_id, attribute)""",
)

TOP_VALUES = f"""
    SELECT attribute, (row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value))::INT AS position,
        value, count(*) AS n
    FROM {unpivot_sql("reviews", ("customer_id", "product_id", "product_parent", "product_category", "review_headline"))}
    WHERE value IS NOT NULL GROUP BY attribute, value QUALIFY position <= 10"""

ENTROPY = query(
    features(),
    f"SELECT attribute, entropy FROM ({_column_profile_sql('features', BINARY_FEATURES)})",
)

COLUMN_ENTROPY = _column_profile_sql("reviews", REVIEW_COLUMNS)

ENTROPY_BY_CUSTOMER = query(
    features(),
    """SELECT customer_id, count(*) AS n_rows,
           avg(log2(n_all / n_stars)) AS stars_entropy, avg(log2(n_all / n_label)) AS label_entropy
       FROM (SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n_all,
                 count(*) OVER (PARTITION BY customer_id, stars) AS n_stars,
                 count(*) OVER (PARTITION BY customer_id, helpful_vote) AS n_label
             FROM features)
       GROUP BY customer_id""",
)

VALUE_ENTROPY_TERMS = query(
    features(),
    _GAINS,
    """SELECT attribute, value, max(n_value)::BIGINT AS n, sum(cells.n / n_all * log2(n_all / cells.n)) AS joint_term,
           sum(cells.n / n_value * log2(n_value / cells.n)) AS conditional_term
       FROM cells GROUP BY attribute, value""",
)

JOIN_VALUE_STATS = f"""
    SELECT attribute, value, n, joint_term * n / sum(n) OVER (PARTITION BY attribute) AS joint_part,
        conditional_term * n / sum(n) OVER (PARTITION BY attribute) AS conditional_part
    FROM ({VALUE_ENTROPY_TERMS})"""

SPLIT_ENTROPY = query(
    features(),
    _GAINS,
    f"""SELECT attribute, {fill_zero_sql("joint_entropy", "conditional_entropy")}
        FROM {attribute_positions_sql(BINARY_ATTRIBUTES)} LEFT JOIN gains USING (attribute)""",
)

INFORMATION_GAIN = query(
    features(),
    _GAINS,
    f"""SELECT criterion, attribute, {fill_zero_sql("label_entropy", "split_entropy", "gain")}
        FROM (SELECT attribute, label_entropy, unnest(['joint', 'conditional']) AS criterion,
                  unnest([joint_entropy, conditional_entropy]) AS split_entropy,
                  unnest([joint_gain, conditional_gain]) AS gain
              FROM {attribute_positions_sql(BINARY_ATTRIBUTES)} LEFT JOIN gains USING (attribute))""",
)
