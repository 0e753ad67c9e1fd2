"""DuckDB reference queries for cross-checking `plans.attributes`."""

from treelens.plans.common_sql import (
    MULTIWAY_ATTRIBUTES,
    BINARY_ATTRIBUTES,
    ALL_FEATURES,
    features,
    gains,
    attribute_positions_sql,
    unpivot_sql,
    query,
    snap_to_zero_sql,
    attribute_values_sql,
    fill_zero_sql,
)

_HIGH_CARDINALITY_COLUMNS = (
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "review_headline",
    "review_date",
)
_GAIN_COLUMNS = fill_zero_sql("joint_gain", "conditional_gain")


def _attribute_pairs_sql(attributes: tuple[str, ...]) -> str:
    return f"(SELECT *, unnest({attribute_values_sql(attributes)}) AS other FROM {unpivot_sql('features', attributes)})"


def _binary_entropy_sql(n_positive: str, n_total: str) -> str:
    probabilities = (
        f"({n_positive}) / ({n_total})",
        f"({n_total} - ({n_positive})) / ({n_total})",
    )
    return (
        "("
        + " + ".join(f"IF({p} > 0, -{p} * log2({p}), 0)" for p in probabilities)
        + ")"
    )


GAIN_MATRIX = query(
    features(),
    gains(
        f"SELECT other.attribute AS part, attribute, value, other.value AS label FROM {_attribute_pairs_sql(ALL_FEATURES)}"
    ),
    f"""SELECT part AS target, attribute, {_GAIN_COLUMNS}
        FROM (SELECT attribute, unnest({list(ALL_FEATURES)}) AS part FROM {attribute_positions_sql(ALL_FEATURES)}) LEFT JOIN gains USING (part, attribute)
        WHERE part <> attribute""",
)

HIGH_CARDINALITY_GAIN = query(
    features(),
    gains(
        f"SELECT 0 AS part, attribute, value, helpful_vote AS label FROM {unpivot_sql('features', _HIGH_CARDINALITY_COLUMNS)}"
    ),
    f"""SELECT attribute, {fill_zero_sql("n_values")}, {_GAIN_COLUMNS},
            IF(gains.n_values > 1, gains.conditional_gain / attribute_entropy, NULL) AS gain_ratio
        FROM {attribute_positions_sql(_HIGH_CARDINALITY_COLUMNS)} LEFT JOIN gains USING (attribute)""",
)

ATTRIBUTE_PAIR_GAIN = query(
    features(),
    gains(
        f"""SELECT other.attribute AS part, attribute, [two.value, other.value] AS value, helpful_vote AS label
            FROM {_attribute_pairs_sql(MULTIWAY_ATTRIBUTES)} AS two"""
    ),
    f"""SELECT a.attribute AS attribute_a, b.attribute AS attribute_b, coalesce(ab.n_values, 0) AS n_groups,
            coalesce(ab.conditional_gain, 0) AS pair_gain,
            coalesce({snap_to_zero_sql("ab.conditional_gain - aa.conditional_gain - bb.conditional_gain")}, 0) AS interaction
        FROM {attribute_positions_sql(MULTIWAY_ATTRIBUTES)} AS a JOIN {attribute_positions_sql(MULTIWAY_ATTRIBUTES)} AS b ON a.position < b.position
        LEFT JOIN gains AS ab ON ab.part = a.attribute AND ab.attribute = b.attribute
        LEFT JOIN gains AS aa ON aa.part = a.attribute AND aa.attribute = a.attribute
        LEFT JOIN gains AS bb ON bb.part = b.attribute AND bb.attribute = b.attribute""",
)


def _selection_step_sql(step: int) -> str:
    return f"""options_{step} AS (
        SELECT attribute, position, count(n) AS n_groups,
            coalesce(fsum(n * {_binary_entropy_sql("helpful", "n")}) / sum(n), 0) AS entropy
        FROM {attribute_positions_sql(MULTIWAY_ATTRIBUTES)} LEFT JOIN (
            SELECT attribute, count(*) AS n, count(*) FILTER (helpful_vote = 'Helpful') AS helpful
            FROM {unpivot_sql(f"keyed_{step - 1}", MULTIWAY_ATTRIBUTES)} GROUP BY attribute, value, known) USING (attribute)
        WHERE attribute NOT IN (SELECT attribute FROM chosen_{step - 1})
        GROUP BY attribute, position),
    pick_{step} AS MATERIALIZED (
        SELECT {step} AS step, attribute, n_groups, {snap_to_zero_sql("entropy")} AS remaining_entropy
        FROM options_{step} QUALIFY entropy <= min(entropy) OVER () + 1e-12 ORDER BY position LIMIT 1),
    chosen_{step} AS MATERIALIZED (FROM (FROM chosen_{step - 1} UNION ALL FROM pick_{step})),
    keyed_{step} AS MATERIALIZED (
        SELECT {", ".join(MULTIWAY_ATTRIBUTES)}, helpful_vote, list_append(known, value) AS known
        FROM {unpivot_sql(f"keyed_{step - 1}", MULTIWAY_ATTRIBUTES)} SEMI JOIN pick_{step} USING (attribute))"""


FORWARD_ATTRIBUTE_SELECTION = query(
    features(),
    "keyed_0 AS (SELECT *, []::VARCHAR[] AS known FROM features)",
    "chosen_0 AS (SELECT 0 AS step, '' AS attribute, 0 AS n_groups, 0 AS remaining_entropy WHERE false)",
    *map(_selection_step_sql, range(1, len(MULTIWAY_ATTRIBUTES) + 1)),
    f"SELECT * FROM chosen_{len(MULTIWAY_ATTRIBUTES)}",
)

ROLLING_MONTHLY_GAIN = query(
    features(),
    "months AS (SELECT DISTINCT date_trunc('month', review_date)::DATE AS month FROM features)",
    gains(
        f"""SELECT month AS part, attribute, value, helpful_vote AS label
            FROM {unpivot_sql("features", BINARY_ATTRIBUTES)} JOIN months ON date_diff('month', review_date, month) BETWEEN 0 AND 11"""
    ),
    "SELECT part AS month, attribute, n_rows, joint_gain, conditional_gain FROM gains",
)


def _value_shares_sql(source: str, alias: str) -> str:
    return f"""(SELECT attribute, value, count(*) / (SELECT count(*) FROM {source}) AS {alias}
                FROM {unpivot_sql(source, ALL_FEATURES)} GROUP BY attribute, value)"""


FEED_DRIFT = query(
    features(),
    features("review_feed", "incoming"),
    f"""spreads AS (
        SELECT attribute, -sum(p * log2(p)) AS h_p, -sum(q * log2(q)) AS h_q, -sum(m * log2(m)) AS h_m,
            count(*) FILTER (p IS NULL) AS n_new_values
        FROM (SELECT *, (coalesce(p, 0) + coalesce(q, 0)) / 2 AS m
              FROM {_value_shares_sql("features", "p")} FULL JOIN {_value_shares_sql("incoming", "q")} USING (attribute, value))
        GROUP BY attribute)""",
    f"""SELECT attribute, IF(h_q IS NULL, NULL, {snap_to_zero_sql("h_p")}) AS stored_entropy,
            IF(h_p IS NULL, NULL, {snap_to_zero_sql("h_q")}) AS feed_entropy,
            {snap_to_zero_sql("h_m - (h_p + h_q) / 2")} AS divergence, {fill_zero_sql("n_new_values")}
        FROM {attribute_positions_sql(ALL_FEATURES)} LEFT JOIN spreads USING (attribute)""",
)

_LENGTH_HISTOGRAM = """bins_0 AS (
    SELECT 0 AS bin, body_length, count(*) AS n, count(*) FILTER (helpful_vote = 'Helpful') AS helpful
    FROM features GROUP BY body_length)"""


def _binning_pass_sql(number: int) -> str:
    return f"""cuts_{number} AS MATERIALIZED (
        SELECT *, (n_short * {_binary_entropy_sql("h_short", "n_short")}
                   + (n_all - n_short) * {_binary_entropy_sql("h_all - h_short", "n_all - n_short")}) / n_all AS entropy
        FROM (SELECT bin, body_length AS cut,
                  sum(n) OVER (PARTITION BY bin ORDER BY body_length) - n AS n_short,
                  sum(helpful) OVER (PARTITION BY bin ORDER BY body_length) - helpful AS h_short,
                  sum(n) OVER (PARTITION BY bin) AS n_all, sum(helpful) OVER (PARTITION BY bin) AS h_all
              FROM bins_{number - 1})
        WHERE n_short > 0),
    best_{number} AS (
        SELECT bin, min(cut) AS best_cut, bool_and(n_all >= 500 AND h_all > 0 AND h_all < n_all) AS applies
        FROM (SELECT * FROM cuts_{number} QUALIFY entropy <= min(entropy) OVER (PARTITION BY bin) + 1e-12)
        GROUP BY bin),
    bins_{number} AS MATERIALIZED (
        SELECT 2 * bin + IF(applies AND body_length >= best_cut, 1, 0) AS bin, body_length, n, helpful
        FROM bins_{number - 1} LEFT JOIN best_{number} USING (bin))"""


LENGTH_CUT_SEARCH = query(
    features(),
    _LENGTH_HISTOGRAM,
    _binning_pass_sql(1),
    f"""SELECT cut, n_short::BIGINT AS n_short, (n_all - n_short)::BIGINT AS n_long,
            {snap_to_zero_sql(_binary_entropy_sql("h_all", "n_all") + " - entropy")} AS gain, cut = best_cut AS is_best
        FROM cuts_1 JOIN best_1 USING (bin)""",
)

ENTROPY_LENGTH_BINS = query(
    features(),
    _LENGTH_HISTOGRAM,
    *map(_binning_pass_sql, range(1, 5)),
    """SELECT (row_number() OVER (ORDER BY bin))::INT AS bin_no, min(body_length) AS min_length,
           max(body_length) AS max_length, sum(n)::BIGINT AS n_rows, sum(helpful)::BIGINT AS n_helpful
       FROM bins_4 GROUP BY bin""",
)
