"""Tests for linking replies to parent messages by quoted text. All messages are synthetic."""

import random
import textwrap

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_prose
from treelens.llm.quotations import (
    link_replies,
    parse_quote_levels,
    build_transcripts,
    without_quotations,
)
from treelens.llm.tables import SCHEMAS
from treelens.operators.frames import create_local_df


def messages(spark, rows):
    return create_local_df(
        spark,
        [(conv_id, turn, "user", text) for conv_id, turn, text in rows],
        SCHEMAS["conversations"],
    )


def quote_text(text: str) -> str:
    return textwrap.indent(text, "> ")


def test_quote_levels_ignore_marker_spacing():
    assert parse_quote_levels(">>a\n > > >b\n>\nc > d") == [
        (2, "a"),
        (3, "b"),
        (1, ""),
        (0, "c > d"),
    ]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        (
            "On Monday, Kim wrote:\n\n> Lee wrote:\n>> old\n> newer\n\nFirst.\n> more\n  Second.",
            "First.\n\n  Second.",
        ),
        ("As the poet wrote:\nnothing quoted", "As the poet wrote:\nnothing quoted"),
        ("```\n>>> 1 + 1\n```\n> gone", "```\n>>> 1 + 1\n```"),
        ("> only a quotation", ""),
    ],
)
def test_strips_quoted_text(text, own):
    assert without_quotations(text) == own


def test_reconstructs_random_reply_tree_from_rewrapped_nested_quotes(
    spark, either_join
):
    rng = random.Random(1)
    parents = {0: None}
    bodies = {0: generate_prose(0, 30)}
    rows = [(1, 0, generate_prose(0, 30))]
    for turn in range(1, 60):
        parents[turn] = parent = rng.choice(
            [turn - 1, turn - 1, 0, rng.randrange(turn)]
        )
        bodies[turn] = f"Thanks a lot.\n{generate_prose(turn, 30)}"
        nested = "" if parents[parent] is None else quote_text(bodies[parents[parent]])
        rewrapped = textwrap.fill(bodies[parent].upper(), 30)
        rows.append(
            (
                1,
                turn,
                f"Someone wrote:\n{quote_text(f'{nested}\n{rewrapped}')}\n{bodies[turn]}",
            )
        )

    positions = {}
    for turn, parent in parents.items():
        is_first_reply = parent is not None and turn == min(
            child for child in parents if parents[child] == parent
        )
        positions[turn] = (
            (positions[parent][0], positions[parent][1] + 1)
            if is_first_reply
            else (turn, 0)
        )
    linked_df = link_replies(messages(spark, rows))
    expected = [
        (turn, bodies[turn], parents[turn], *positions[turn]) for turn in parents
    ]
    assert_same_rows(
        linked_df.select("turn", "text", "reply_to", "conversation", "position"),
        expected,
    )

    parts = sorted(build_transcripts(linked_df, turns_per_part=2).collect())
    assert [message.turn for part in parts for message in part.messages] == sorted(
        positions, key=positions.get
    )
    assert max(len(part.messages) for part in parts) == 2


def test_link_replies_handles_edge_cases(spark):
    long_text = generate_prose(1, 30_000)
    cases = [
        (1, 0, "Alpha beta\nno full stop here", None, None, 0, 0),
        (1, 1, "> no full stop here\nGamma.", 0, 1, 0, 1),
        (1, 1, "> no full stop here\nGamma.", 0, 1, 0, 1),
        (1, 2, ">> Gamma.\n> A deleted post.\nDelta.", 1, 2, 0, 2),
        (1, 3, "> Written later.", None, None, 3, 0),
        (1, 4, "Written later.", None, None, 4, 0),
        (1, 5, "> Gamma. Delta.", 2, 1, 0, 3),
        (1, None, "> Gamma.", None, None, None, 0),
        (2, 9, "> Gamma.", None, None, 9, 0),
        (2, 10, None, None, None, 10, 0),
        (None, 0, long_text, None, None, 0, 0),
        (None, 1, quote_text(long_text), 0, 1, 0, 1),
    ]
    input_df = messages(spark, [case[:3] for case in cases]).selectExpr(
        "*", "'mine' AS thread", "'stale' AS position"
    )
    linked_df = link_replies(input_df).drop("role", "text")
    assert_same_rows(
        linked_df, [(conv_id, turn, "mine", *rest) for conv_id, turn, _, *rest in cases]
    )


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(link_replies(messages(spark, []))).collect() == []
