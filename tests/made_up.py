"""Synthetic test data, much of it intentionally malformed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treelens.operators.frames import create_local_df
from treelens.operators.lines import HEADER
from treelens.sources.tables import REVIEW_FIELDS, SCHEMAS

START_TIME = datetime(2024, 3, 8)
EMOJI = "\U0001f600"

CATEGORIES = [
    "a/b",
    "a%2Fb",
    "x=y",
    "",
    "missing",
    "all",
    "it's",
    "back\\slash",
    "${x}",
    "Café",
    "Café",
    None,
]
BODIES = [
    None,
    "",
    " ",
    "x" * 199,
    "x" * 200,
    "x" * 199 + " ",
    EMOJI * 99,
    EMOJI * 100,
    "é" * 199,
    "€" * 199,
]
FLAG_VALUES = ["Y", "Y", "N", "N", "N", "y", "Y ", "", None]


def make_review(**overrides) -> dict:
    """Build a review with all 15 fields, applying any overrides to the defaults."""
    defaults = [
        "XA",
        7,
        "R1",
        "007",
        70,
        "Kettle",
        "Kitchen",
        5,
        0,
        0,
        "N",
        "Y",
        "Fine",
        "Boils.",
        date(2020, 5, 17),
    ]
    return {**dict(zip(REVIEW_FIELDS, defaults, strict=True)), **overrides}


def make_review_line(**overrides) -> str:
    """Build a review as a TSV line. Any field can be overridden with arbitrary text."""
    return "\t".join(
        "" if value is None else str(value)
        for value in make_review(**overrides).values()
    )


def make_feed_row(
    delivery_id: int, changed: float, late: float = 0, **overrides
) -> dict:
    """Build a feed row with an event time `changed` hours after `START_TIME` and an arrival delay of `late` hours."""
    changed_at = START_TIME + timedelta(hours=changed)
    timestamps = {
        "changed_at": changed_at,
        "arrived_at": changed_at + timedelta(hours=late),
    }
    return {"delivery_id": delivery_id, **timestamps, **make_review(**overrides)}


def _values(row: dict | tuple) -> tuple:
    return tuple(row.values()) if isinstance(row, dict) else row


def make_dataframe(spark, table_name: str, rows):
    """Create a DataFrame from dicts or tuples using the named table's schema."""
    return create_local_df(spark, map(_values, rows), SCHEMAS[table_name])


def write_review_file(
    folder: Path, file_name: str, *lines: str, end: str = "\n"
) -> str:
    """Write a review file and return its directory."""
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes("".join(line + end for line in lines).encode())
    return str(folder)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, _values(row), strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_edge_case_review(rng: random.Random, review_id: str) -> dict:
    body = rng.choice(BODIES) if rng.random() < 0.7 else "w" * rng.randrange(700)
    category = rng.choice(CATEGORIES[:2] * 8 + CATEGORIES)
    stars = rng.choice([1, 2, 3, 4, 5] * 6 + [-1, 0, 10, None])
    vine = rng.choice(FLAG_VALUES)
    p_helpful = (
        0.15
        + 0.3 * (len(body or "") > 150)
        + 0.3 * (category == "a/b")
        + 0.15 * (stars == 1)
    )
    return make_review(
        marketplace=rng.choice(["XA", "XA", "XB"]),
        customer_id=rng.choice([1, rng.randrange(900), rng.randrange(900)]),
        review_id=review_id,
        product_id=rng.choice(
            ["hot", f"{rng.randrange(12):03d}", f"p{rng.randrange(400)}"]
        ),
        product_title=rng.choice([None, "", 'A 5" pan', "NULL", "t" * 32, "t" * 33]),
        product_category=category,
        star_rating=stars,
        helpful_votes=(
            rng.choice([1, 40])
            if rng.random() < p_helpful
            else rng.choice([0] * 20 + [-1, None])
        ),
        total_votes=rng.choice([None, 0, 9]),
        vine=vine,
        verified_purchase="N" if vine == "Y" else rng.choice(FLAG_VALUES),
        review_headline=rng.choice([None, "", " ", '"open', EMOJI, "￮", "z"]),
        review_body=body,
        review_date=rng.choice(
            [
                None,
                date(999, 1, 31),
                *(date(year, rng.randint(1, 12), 28) for year in (2019, 2020, 2023)),
            ]
        ),
    )


def _make_edge_case_lines(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        "",
        "   ",
        "\t" * 20,
        HEADER,
        "# a remark",
        "\t".join(make_review_line().split("\t")[:13]),
        "\t".join(make_review_line().split("\t")[:14]),
        make_review_line() + "\textra",
        make_review_line(review_body="", review_date=""),
        make_review_line(review_body="a\ttab"),
        make_review_line(
            review_id="", customer_id="9" * 20, product_parent="+8", total_votes="1.0"
        ),
        *(
            make_review_line(star_rating=stars)
            for stars in (" 5", "5.0", "", "+4", "-0", "0" * 30 + "2", "5 ", "٥", 2**31)
        ),
        *(
            make_review_line(helpful_votes=votes)
            for votes in ("x", "+", -(2**31), 2**31 - 1)
        ),
        *(
            make_review_line(review_date=day)
            for day in (
                "2019-02-30",
                "2018-3-4",
                "2020-02-29",
                "0000-01-01",
                "2020-01-01 ",
            )
        ),
    ]
    review_lines = [
        make_review_line(**_make_edge_case_review(rng, f"L{i}")) for i in range(1500)
    ]
    lines_by_file = {
        "B.tsv": [HEADER, *review_lines[:900], *edge_case_lines, *edge_case_lines],
        "a b+c%20.tsv": [HEADER.upper(), *review_lines[900:1200]],
        "no-header.tsv": review_lines[1200:1400],
        "starts-empty.tsv": ["", *review_lines[1400:]],
        "only-header.tsv": [HEADER],
    }
    # Line numbers need not start at 0 or be consecutive.
    return [
        (name, 3 + 400 * index, line)
        for name, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]


def _make_edge_case_trees() -> list[tuple]:
    nodes = [
        (1, "/vine=true", None, "Helpful"),
        (2, "", "photo_count", None),
        (2, "/photo_count=1", None, "Helpful"),
        (3, "", None, None),
        (3, "/vine=true", None, "Helpful"),
        (4, "", None, "unknown"),
        (9, "", "product_category", "Helpful"),
        (9, "/product_category=x=y", None, "Helpful"),
        (9, "/product_category=a%2fb", None, "Helpful"),
        (9, "/stars=1", None, "Helpful"),
        (9, "no slash", None, "Helpful"),
    ]
    for escaped_category in (
        "a%2Fb",
        "a%252Fb",
        "",
        "missing",
        "it's",
        "back\\slash",
        "${x}",
        "Café",
    ):
        category_path = f"/product_category={escaped_category}"
        nodes.append((9, category_path, "review_month", None))
        for month in range(1, 11):
            path = f"{category_path}/review_month={month:02d}"
            nodes += [
                (9, path, "vine", None),
                (9, f"{path}/vine=true", None, [None, "unknown", "Helpful"][month % 3]),
                (9, f"{path}/vine=false", "vine", None),
                (9, f"{path}/vine=false/vine=false", None, "Not Helpful"),
                (9, f"{path}/vine=false/verified_purchase=false", None, "Helpful"),
            ]
    return nodes


def make_edge_case_tables() -> dict[str, list]:
    """Build tables large enough for trees to split, with hot keys, ties, boundary values and special characters."""
    rng = random.Random(11)
    reviews = [_make_edge_case_review(rng, f"R{i}") for i in range(3000)]
    reviews += [reviews[0]] * 200 + reviews[1:60]
    reviews.append(
        make_review(
            **dict.fromkeys(list(REVIEW_FIELDS)[5:]),
            review_id="bare",
            product_id="unusable",
        )
    )

    feed = []
    for i in range(1400):
        review = _make_edge_case_review(
            rng, rng.choice(["R5", f"R{rng.randrange(2600, 3400)}", f"N{i}"])
        )
        feed.append(
            make_feed_row(
                i, 12 * rng.randrange(40), rng.choice([0, 1, 48, 48.001, 400]), **review
            )
        )
    redelivered_at = START_TIME + timedelta(days=50)
    feed += [
        {**row, "delivery_id": -row["delivery_id"], "arrived_at": redelivered_at}
        for row in feed[1:90]
    ]

    prediction_log = [
        (
            i,
            rng.choice([1, 2, 3]),
            rng.choice(
                ["R5", "nowhere", *(f"R{rng.randrange(2600, 3400)}" for _ in range(20))]
            ),
            rng.choice(["Helpful", "Not Helpful", "unknown", "helpful", None]),
            START_TIME + timedelta(hours=12 * rng.randrange(40)),
        )
        for i in range(900)
    ]
    declared_values = {
        "stars": ["5", "1", "2", "7", "05"],
        "vine": ["true", "false"],
        "review_length": ["short", "long"],
        "product_category": ["a/b", "a%2Fb", "x=y", "never"],
        "photo_count": ["1"],
    }
    return {
        "reviews": reviews,
        "review_lines": _make_edge_case_lines(rng),
        "review_feed": feed,
        "prediction_log": [
            *prediction_log,
            (9000, 4, "nowhere", "Helpful", START_TIME),
        ],
        "declared_values": [
            (name, *entry)
            for name, values in declared_values.items()
            for entry in enumerate(values)
        ],
        "saved_trees": _make_edge_case_trees(),
        "fit_settings": [
            (
                1,
                "helpful_vote",
                ["product_category", "stars", "product_category", "vine"],
                0,
            ),
            (2, "product_category", ["stars", "review_length"], -5),
            (3, "vine", ["vine", "stars"], 10),
            (4, "stars", [], 1),
            (5, "helpful_vote", ["marketplace"], 1),
            (6, "helpful_vote", ["vine", None], 1),
            (7, "Vine", ["stars"], 1),
            (8, "vine", None, 1),
            (9, "vine", ["stars"], None),
        ],
    }
