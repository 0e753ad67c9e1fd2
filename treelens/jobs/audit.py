"""Audit a folder of review files, numbering and classifying every line in a single scan of the text."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from treelens.functions.sql import literal
from treelens.operators.features import FEATURES, feature_exprs
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join
from treelens.operators.lines import HEADER, IS_REJECTED, PREVIEW_ROWS, classify_lines
from treelens.operators.ordering import running_totals, top_rows
from treelens.reporting import report_problem
from treelens.sources.results import publishing
from treelens.sources.review_files import (
    BLOCK_COLUMNS,
    POSITION_COLUMNS,
    read_lines,
    report_hidden_files,
)
from treelens.workspace import measure, store

_COUNT_CONDITIONS = {
    "n_lines": "true",
    "n_empty": "status = 'empty'",
    "n_accepted": "status = 'accepted'",
    "n_rejected": IS_REJECTED,
}


class AuditResult(NamedTuple):
    """Audit output tables. Field names match the table names in the output folder."""

    lines: DataFrame
    preview: DataFrame
    rejected_lines: DataFrame
    file_report: DataFrame


def audit_files(
    spark: SparkSession, folder: str, output: str, preview_rows: int = PREVIEW_ROWS
) -> AuditResult:
    """Audit the files in `folder` in file name order and publish four tables.

    - `lines`: each line's `line_no` within its file, `status`, global `row_index` (excluding headers) and
      position in the preview.
    - `preview`: the features of the first accepted lines.
    - `rejected_lines`: the text and rejection reason of each malformed line.
    - `file_report`: header validity and line counts per file.
    """
    report_hidden_files(spark, folder)
    with publishing(spark, output) as version:
        classified = store(_classify_lines(read_lines(spark, folder)))
        blocks = measure(_summarize_blocks(classified))
        numbered = lookup_join(classified, blocks, BLOCK_COLUMNS, "inner").selectExpr(
            "*", "first_line_no + line_in_block AS line_no"
        )
        line_key = ["file_name", "line_no"]

        candidates = numbered.filter(
            f"status = 'accepted' AND n_accepted_before < {preview_rows}"
        )
        first_accepted = top_rows(
            candidates.select(*line_key, *FEATURES), line_key, preview_rows
        )
        preview = version.save(
            first_accepted.select("position", *line_key, *FEATURES), "preview"
        )
        lines = numbered.join(
            broadcast(preview.select(*line_key, "position")), line_key, "left"
        ).selectExpr(
            *line_key,
            "status",
            "review_id",
            "IF(status = 'header', NULL, n_lines_before + line_in_block - n_headers_before - n_headers) AS row_index",
            "position AS preview_position",
        )
        malformed = numbered.filter(IS_REJECTED).selectExpr(
            *line_key, "line_text", "n_fields", "status AS reason"
        )
        rejected, n_rejected = version.save_and_count(malformed, "rejected_lines")
        report_problem(n_rejected, "lines are malformed")
        sum_exprs = (f"sum({name}) AS {name}" for name in _COUNT_CONDITIONS)
        report = aggregate(
            blocks.rows, ["file_name"], "any(header_ok) AS header_ok", *sum_exprs
        )
        return AuditResult(
            version.save(lines, "lines"),
            preview,
            rejected,
            version.save(report, "file_report"),
        )


def _classify_lines(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).selectExpr(
        *POSITION_COLUMNS,
        "status",
        "n_fields",
        "IF(status = 'accepted', review_id, NULL) AS review_id",
        "IF(status = 'accepted', NULL, line_text) AS line_text",
        *feature_exprs(FEATURES),
    )


def _summarize_blocks(classified: DataFrame) -> DataFrame:
    """Return line counts per file block, with running totals over the preceding blocks."""
    counts = aggregate(
        classified,
        BLOCK_COLUMNS,
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in _COUNT_CONDITIONS.items()
        ),
        "count_if(status = 'header') AS n_headers",
        f"any(status = 'header' AND line_text = {literal(HEADER)}) AS header_ok",
    )
    cumulative, _ = running_totals(
        counts, BLOCK_COLUMNS, ["n_lines", "n_headers", "n_accepted"]
    )
    file_offset_expr = "min(n_lines_before) OVER (PARTITION BY file_name)"
    return cumulative.selectExpr(
        "*", f"n_lines_before - {file_offset_expr} AS first_line_no"
    )
