"""DuckDB equivalents of the `plans.files` queries."""

from treelens.plans.common_sql import (
    REVIEW_COLUMNS,
    TREE_COLUMNS,
    TRIALS,
    TYPED_FEATURES,
    features,
    gains,
    query,
    binary_trees_sql,
    score_trees_sql,
)


def _parse_integer_sql(field: int, sql_type: str) -> str:
    return f"IF(regexp_full_match(f[{field}], '[+-]?[0-9]+'), try_cast(f[{field}] AS {sql_type}), NULL)"


PARSED_LINES = f"""below_header AS (
        SELECT * FROM review_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)),
    checked AS (
        SELECT *,
            string_split(line_text, chr(9)) AS f,
            coalesce(list_max(list_transform(f, lambda x, i: IF(x = '', NULL, i))), 0)::INT AS n_fields,
            CASE WHEN n_fields < 14 THEN 'too_few_fields'
                 WHEN {_parse_integer_sql(8, "INT")} IS NULL THEN 'bad_star_rating'
                 WHEN {_parse_integer_sql(9, "INT")} IS NULL THEN 'bad_helpful_votes' END AS reason
        FROM below_header WHERE line_text <> ''),
    accepted AS (
        SELECT file_name, line_no, f[1] AS marketplace, {_parse_integer_sql(2, "BIGINT")} AS customer_id, f[3] AS review_id,
            f[4] AS product_id, {_parse_integer_sql(5, "BIGINT")} AS product_parent, f[6] AS product_title,
            f[7] AS product_category, {_parse_integer_sql(8, "INT")} AS star_rating, {_parse_integer_sql(9, "INT")} AS helpful_votes,
            {_parse_integer_sql(10, "INT")} AS total_votes, f[11] AS vine, f[12] AS verified_purchase,
            f[13] AS review_headline, f[14] AS review_body,
            IF(regexp_full_match(f[15], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[15] >= '0001',
               try_cast(f[15] AS DATE), NULL) AS review_date
        FROM checked WHERE reason IS NULL)"""

HELPFULNESS_TREE_JOB = query(
    PARSED_LINES,
    features("accepted"),
    binary_trees_sql(),
    score_trees_sql(),
    TRIALS,
    f"SELECT {TREE_COLUMNS}, n_test, n_correct, accuracy FROM nodes JOIN trials USING (tree)",
)

REVIEW_PROFILE_JOB = query(
    PARSED_LINES,
    features("accepted"),
    gains(
        "SELECT 0 AS part, '' AS attribute, review_length AS value, helpful_vote AS label FROM features"
    ),
    """SELECT coalesce(max(n_rows), 0) AS n_rows, coalesce(max(attribute_entropy), 0) AS length_entropy,
           coalesce(max(label_entropy), 0) AS label_entropy, coalesce(max(joint_gain), 0) AS length_gain,
           coalesce((SELECT star_rating FROM features GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown')
               AS top_star_rating
       FROM gains""",
)

INGEST_REVIEW_FILES = query(
    PARSED_LINES, "SELECT * EXCLUDE (file_name, line_no) FROM accepted"
)

_RAW_FIELDS = ", ".join(
    f"f[{index}] AS {name}" for index, name in enumerate(REVIEW_COLUMNS, start=1)
)

SCAN_TSV = query(PARSED_LINES, f"SELECT file_name, {_RAW_FIELDS} FROM checked")

SKIP_HEADER = query(
    PARSED_LINES,
    """SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_index, line_text
       FROM below_header""",
)

EXTRACT_FIELDS = query(
    PARSED_LINES,
    "SELECT file_name, line_no, star_rating, helpful_votes, vine, verified_purchase, review_body FROM accepted",
)

REJECTED_REVIEW_LINES = query(
    PARSED_LINES,
    "SELECT file_name, line_no, line_text, n_fields, reason FROM checked WHERE reason IS NOT NULL",
)

REVIEW_FILE_REPORT = query(
    PARSED_LINES,
    f"""SELECT file_name,
            arg_min(l.line_text, line_no) = array_to_string({list(REVIEW_COLUMNS)}, chr(9)) AS header_ok,
            count(*) AS n_lines, count(*) FILTER (b.line_text = '') AS n_empty,
            count(n_fields) - count(reason) AS n_accepted, count(reason) AS n_rejected
        FROM review_lines AS l
        LEFT JOIN below_header AS b USING (file_name, line_no) LEFT JOIN checked USING (file_name, line_no)
        GROUP BY file_name""",
)

PREVIEW_ROWS = query(
    PARSED_LINES,
    features("accepted"),
    f"""SELECT (row_number() OVER (ORDER BY file_name, line_no))::INT AS position, file_name, line_no, {TYPED_FEATURES}
        FROM features QUALIFY position <= 50""",
)

AUDIT_REVIEW_FOLDER = query(
    PARSED_LINES,
    """judged AS (
        SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS place, f[3] AS third,
            CASE WHEN place = 0 THEN 'header' WHEN l.line_text = '' THEN 'empty' ELSE coalesce(reason, 'accepted') END
                AS status
        FROM review_lines AS l LEFT JOIN checked USING (file_name, line_no)),
    counted AS (
        SELECT *, count(*) FILTER (status <> 'header') OVER so_far AS n_rows,
            count(*) FILTER (status = 'accepted') OVER so_far AS n_accepted
        FROM judged WINDOW so_far AS (ORDER BY file_name, place))""",
    """SELECT file_name, place AS line_no, status, IF(status = 'accepted', third, NULL) AS review_id,
           IF(status = 'header', NULL, n_rows - 1) AS row_index,
           IF(status = 'accepted' AND n_accepted <= 50, n_accepted, NULL)::INT AS preview_position
       FROM counted""",
)
