"""Tests for reading, validating and ingesting review files. All lines are synthetic, many deliberately malformed."""

import gzip
import logging
from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.made_up import (
    EMOJI,
    make_dataframe,
    make_review_line,
    make_review,
    write_review_file,
    write_tables,
)
from tests.test_plan_shapes import get_explain_output
from treelens.jobs.audit import audit_files
from treelens.jobs.helpfulness import profile_files, train_from_files
from treelens.jobs.ingest import ingest_features, ingest_reviews
from treelens.operators.lines import HEADER, with_row_index, preview
from treelens.plans.files import ingest_review_files
from treelens.reporting import BadInputError
from treelens.sources.line_archive import restore_files
from treelens.sources.results import load_table
from treelens.sources.review_files import (
    read_lines,
    report_hidden_files,
    with_line_numbers,
)
from treelens.trees.spec import TreeSpec


def test_only_first_line_of_each_file_is_flagged_as_header(spark, tmp_path):
    write_review_file(tmp_path, "plain.tsv", HEADER, "one", "", "  ", HEADER)
    write_review_file(tmp_path, "starts empty+%41.tsv", "", "two", end="\r\n")
    write_review_file(tmp_path / "nested", "plain.tsv", make_review_line(), "three")
    write_review_file(tmp_path, "nothing.tsv")
    (tmp_path / "packed.tsv.gz").write_bytes(gzip.compress(b"first\nfour"))
    assert_same_rows(
        read_lines(spark, str(tmp_path))
        .filter("NOT is_header")
        .select("file_name", "line_in_block", "line_text"),
        [
            ("plain.tsv", 1, "one"),
            ("plain.tsv", 2, ""),
            ("plain.tsv", 3, "  "),
            ("plain.tsv", 4, HEADER),
            ("starts empty+%41.tsv", 1, "two"),
            ("nested/plain.tsv", 1, "three"),
            ("packed.tsv.gz", 1, "four"),
        ],
    )


def test_file_read_in_multiple_splits_has_only_one_header(
    spark, tmp_path, with_settings
):
    lines_by_file = {
        name: [f"{name} {line_no}" for line_no in range(400)]
        for name in ("a.tsv", "b.tsv", "c.tsv")
    }
    for name, lines in lines_by_file.items():
        write_review_file(tmp_path, name, *lines)
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.maxPartitionNum": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with with_settings(small_splits_conf):
        lines_df = read_lines(spark, str(tmp_path))
        rows = with_line_numbers(lines_df.filter("NOT is_header"), lines_df).collect()
    assert sorted(row.line_text for row in rows) == sorted(
        text for lines in lines_by_file.values() for text in lines[1:]
    )
    assert len({row.block_start for row in rows}) > 3
    assert all(row.line_text == f"{row.file_name} {row.line_no}" for row in rows)


def test_ingest_casts_typed_fields_and_preserves_text(spark, tmp_path):
    text_fields = {
        "product_title": '"open',
        "review_headline": "NULL",
        "review_body": " a\\tb ",
        "product_category": "",
    }
    invalid_fields = {
        "customer_id": "9" * 20,
        "total_votes": "1.0",
        "review_date": "2019-02-30",
    }
    input_dir = write_review_file(
        tmp_path / "in",
        "a.tsv",
        HEADER,
        make_review_line(**text_fields) + "\tsixteenth",
        make_review_line(**invalid_fields),
        make_review_line(review_body="", star_rating="+9", review_date="2020-02-29"),
        make_review_line().rpartition("\t")[0],
    )
    expected = [
        make_review(**text_fields),
        make_review(**dict.fromkeys(invalid_fields)),
        make_review(review_body="", star_rating=9, review_date=date(2020, 2, 29)),
        make_review(review_date=None),
    ]
    result = ingest_reviews(spark, input_dir, str(tmp_path / "out"), strict=True)
    assert_same_rows(result.accepted, [("a.tsv", *row.values()) for row in expected])


def test_feature_boundaries(spark, tmp_path):
    cases = [
        ({"star_rating": 2}, "star_rating", "low"),
        ({"star_rating": 3}, "star_rating", "high"),
        ({"helpful_votes": 0, "total_votes": 6}, "helpful_vote", "Not Helpful"),
        ({"helpful_votes": 1, "total_votes": 6}, "helpful_vote", "Helpful"),
        ({"review_body": "x" * 199}, "review_length", "short"),
        ({"review_body": "x" * 199 + " "}, "review_length", "long"),
        ({"review_body": EMOJI * 100}, "review_length", "long"),
        ({"review_body": "é" * 199}, "review_length", "short"),
        ({"review_body": ""}, "review_length", "short"),
        ({"vine": "Y"}, "vine", True),
        ({"vine": "y"}, "vine", False),
        ({"verified_purchase": ""}, "verified_purchase", False),
    ]
    lines = [
        make_review_line(review_id=i, **fields) for i, (fields, *_) in enumerate(cases)
    ]
    input_dir = write_review_file(tmp_path / "in", "a.tsv", HEADER, *lines)
    rows = {
        int(row.review_id): row
        for row in ingest_features(
            spark, input_dir, str(tmp_path / "out")
        ).accepted.collect()
    }
    assert [rows[i][feature] for i, (_, feature, _) in enumerate(cases)] == [
        value for *_, value in cases
    ]


def test_malformed_lines_are_quarantined_and_reported(spark, tmp_path, caplog):
    short_line = make_review_line(review_body="", review_date="")
    no_votes_line = make_review_line(helpful_votes="")
    input_dir = write_review_file(
        tmp_path / "in",
        "a.tsv",
        HEADER,
        make_review_line(),
        "",
        " ",
        "\t\t",
        short_line,
        HEADER,
        no_votes_line,
    )
    result = ingest_reviews(spark, input_dir, str(tmp_path / "out"))
    assert result.accepted.count() == 1
    assert_same_rows(
        result.quarantined.drop("file_name"),
        [
            (3, " ", 1, "too_few_fields"),
            (4, "\t\t", 0, "too_few_fields"),
            (5, short_line, 13, "too_few_fields"),
            (6, HEADER, 15, "bad_star_rating"),
            (7, no_votes_line, 15, "bad_helpful_votes"),
        ],
    )
    assert "5 lines are malformed" in caplog.text


def test_rerun_overwrites_table_but_failed_strict_run_does_not(
    spark, tmp_path, with_settings
):
    output_dir = tmp_path / "out"
    write_review_file(output_dir, "notes.txt", "not ours")
    dirty_dir = write_review_file(
        tmp_path / "dirty", "a.tsv", HEADER, make_review_line(review_id="old"), "junk"
    )
    clean_dir = write_review_file(
        tmp_path / "clean", "a.tsv", HEADER, make_review_line(review_id="new")
    )
    with with_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        ingest_reviews(spark, dirty_dir, str(output_dir))
        ingest_reviews(spark, clean_dir, str(output_dir))
    with pytest.raises(BadInputError, match="1 lines are malformed"):
        ingest_reviews(spark, dirty_dir, str(output_dir), strict=True)
    assert [
        row.review_id for row in load_table(spark, str(output_dir), "reviews").collect()
    ] == ["new"]
    assert (output_dir / "notes.txt").exists()


def test_directory_that_is_not_a_saved_result_is_never_overwritten(spark, tmp_path):
    input_dir = write_review_file(
        tmp_path / "reviews", "a.tsv", HEADER, make_review_line()
    )
    ingest_reviews(spark, input_dir, str(tmp_path))
    assert load_table(spark, str(tmp_path), "reviews").count() == 1
    assert (tmp_path / "reviews" / "a.tsv").exists()


def test_end_to_end_training_is_idempotent(spark, tmp_path, caplog):
    lines = [
        make_review_line(
            review_id=f"R{i}", helpful_votes=i % 2, star_rating=1 + 4 * (i % 2)
        )
        for i in range(700)
    ]
    input_dir = write_review_file(tmp_path / "in", "a.tsv", HEADER, *lines, "junk")
    output_dir = str(tmp_path / "out")
    results = []
    for _ in range(2):
        with caplog.at_level(logging.INFO, "treelens"):
            train_from_files(spark, input_dir, output_dir)
        results.append(
            {
                name: load_table(spark, output_dir, name).collect()
                for name in ("tree", "metrics", "profile")
            }
        )
    assert results[0] == results[1]
    (metrics,) = results[0]["metrics"]
    assert (metrics.root_attribute, metrics.n_nodes, metrics.accuracy) == (
        "star_rating",
        3,
        1.0,
    )
    assert metrics.n_train + metrics.n_test == 700
    assert_same_rows(results[0]["profile"], [(700, 0.0, 1.0, 0.0, "high")])
    assert "'n_rows': 700" in caplog.text


def test_profile_of_files_without_reviews(spark, tmp_path):
    input_dir = write_review_file(tmp_path / "in", "a.tsv", HEADER, "junk")
    assert_same_rows(
        profile_files(spark, input_dir, str(tmp_path / "out")),
        [(0, 0.0, 0.0, 0.0, "unknown")],
    )


def test_unknown_attributes_are_rejected_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match="photo_count"):
        train_from_files(
            spark,
            str(tmp_path / "absent"),
            str(tmp_path / "out"),
            TreeSpec("vine", ["photo_count"]),
        )
    assert not (tmp_path / "out").exists()


def test_restore_preserves_lines_and_order_regardless_of_file_name_or_length(
    spark, tmp_path
):
    file_names = [
        "a b=c,{d}.tsv",
        "_hidden.tsv",
        ".dot.tsv",
        "../outside.tsv",
        "c:+%41*[x].tsv",
        f"{EMOJI}.tsv",
    ]
    lines = [f' "{n}\\\t{EMOJI} ' if n % 5 else "" for n in range(115)]
    archive_df = make_dataframe(
        spark,
        "review_lines",
        [(name, 25 + n, text) for name in file_names for n, text in enumerate(lines)],
    )
    restore_files(archive_df.repartition(7), str(tmp_path), lines_per_volume=10)
    assert len(list(tmp_path.rglob("part-*"))) == 12 * len(file_names)
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        with_line_numbers(lines_df, lines_df).select(
            "file_name", "line_no", "line_text", "is_header"
        ),
        [
            (name, n, text, n == 0)
            for name in file_names
            for n, text in enumerate(lines)
        ],
    )


def test_archived_file_is_ingested_even_if_spark_treats_its_name_as_hidden(
    spark, tmp_path
):
    tables = write_tables(
        tmp_path,
        review_lines=[("_a.tsv", 0, HEADER), ("_a.tsv", 1, make_review_line())],
    )
    assert_same_rows(
        ingest_review_files(spark, tables), [tuple(make_review().values())]
    )


def test_hidden_files_are_reported_and_raise_in_strict_mode(spark, tmp_path, caplog):
    hidden_files = ["_d.tsv", "_new/e.tsv", "sub/deep/.f.tsv.gz"]
    for name in ["a.tsv", "_SUCCESS", *hidden_files]:
        file = tmp_path / "in" / name
        write_review_file(file.parent, file.name, HEADER, make_review_line())
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    assert report_hidden_files(spark, input_dir) == hidden_files
    caplog.clear()
    ingest_features(spark, input_dir, output_dir)
    assert "3 files cannot be read" in caplog.text
    with pytest.raises(BadInputError, match="_d.tsv"):
        ingest_features(spark, input_dir, output_dir, strict=True)


def test_failed_write_preserves_existing_tables(spark, tmp_path):
    input_dir = write_review_file(tmp_path / "in", "a.tsv", HEADER, make_review_line())
    output_dir = str(tmp_path / "out")
    train_from_files(spark, input_dir, output_dir)
    existing_files = sorted((tmp_path / "out").rglob("*"))
    (tmp_path / "in" / "cut.tsv.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(9000))).encode())[:-99]
    )
    with pytest.raises(Exception, match="cut.tsv.gz"):
        train_from_files(spark, input_dir, output_dir)
    assert all(
        load_table(spark, output_dir, name).count() == 1
        for name in ("features", "profile", "tree", "metrics")
    )
    assert all(file.exists() for file in existing_files)


def test_audit_and_quarantine_report_correct_line_numbers_across_file_splits(
    spark, tmp_path, with_settings
):
    lines = [
        HEADER,
        *(
            {7: "junk", 8: "", 57: "junk"}.get(n, make_review_line(review_id=f"R{n}"))
            for n in range(1, 60)
        ),
    ]
    input_dir = write_review_file(tmp_path / "in", "big.tsv", *lines, end="\r\n")
    write_review_file(
        tmp_path / "in" / "a", "big.tsv", make_review_line(), "junk", end="\r"
    )
    with with_settings({"spark.sql.files.maxPartitionBytes": "900"}):
        audit = audit_files(spark, input_dir, str(tmp_path / "out"), preview_rows=20)
        quarantined_df = ingest_features(
            spark, input_dir, str(tmp_path / "out")
        ).quarantined
    expected_rejects = [
        (*location, "junk", 1, "too_few_fields")
        for location in (("a/big.tsv", 1), ("big.tsv", 7), ("big.tsv", 57))
    ]
    assert_same_rows(quarantined_df, expected_rejects)
    assert_same_rows(audit.rejected_lines, expected_rejects)
    assert_same_rows(
        audit.file_report,
        [("a/big.tsv", False, 2, 0, 0, 1), ("big.tsv", True, 60, 1, 56, 2)],
    )
    accepted_line_numbers = [n for n in range(1, 60) if n not in (7, 8, 57)]
    assert_same_rows(
        audit.preview.select("position", "line_no"),
        enumerate(accepted_line_numbers[:20], start=1),
    )
    assert_same_rows(
        audit.lines.filter("status = 'accepted'").drop("file_name", "status"),
        [
            (n, f"R{n}", n, position if position <= 20 else None)
            for position, n in enumerate(accepted_line_numbers, start=1)
        ],
    )


def test_preview_reads_only_leading_lines_but_scans_past_malformed_files(
    spark, tmp_path
):
    lines = [
        (name, n, make_review_line() if name > "b.tsv" else "junk")
        for name in ("a.tsv", "b.tsv", "c.tsv")
        for n in range(30)
    ]
    write_tables(
        tmp_path,
        review_lines=[*lines, *(("d.tsv", n, make_review_line()) for n in range(2000))],
    )
    preview_df = preview(
        spark.read.parquet(str(tmp_path / "review_lines.parquet")),
        count=31,
        first_step=4,
    )
    expected_locations = [
        *(("c.tsv", n) for n in range(1, 30)),
        ("d.tsv", 1),
        ("d.tsv", 2),
    ]
    assert [
        (row.file_name, row.line_no) for row in sorted(preview_df.collect())
    ] == expected_locations
    assert "LessThan(file_name,d.tsv)" in get_explain_output(preview_df)


def test_row_index_is_contiguous_across_line_ranges_and_files(spark):
    locations = sorted(
        (name, n * n)
        for name in ("Z.tsv", "a.tsv", "￮.tsv", f"{EMOJI}.tsv")
        for n in range(30)
    )
    archive_df = make_dataframe(
        spark, "review_lines", [(*location, "") for location in reversed(locations)]
    ).repartition(5)
    indexed_df = with_row_index(archive_df, lines_per_stretch=50).drop("line_text")
    assert_same_rows(
        indexed_df, [(*location, index) for index, location in enumerate(locations)]
    )
