"""Reconstruct conversations from quotations in forum posts or email, and strip the quoted text.

Messages have `conv_id` (a thread or a whole archive), `turn` (their order within it), `role` and `text`. Original
and quoted passages are hashed after normalising case, punctuation and line wrapping, and each quoted hash is
joined to the first message in the thread that contains it unquoted. A message's parent is the earlier message it
quotes most at the shallowest matching level, so if the direct quotation has no match, a nested one links it to
an ancestor.

The first reply to a message continues its conversation, and each later reply starts a new one. Within a
conversation, every message therefore replies to the previous one.

No step collects a whole thread: keys identify individual passages or messages, and hot keys are salted.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, lit, struct

from treelens.functions.sql import quoted
from treelens.llm.tasks import make_scalar_udf
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate
from treelens.operators.joins import lookup_join, salted_join
from treelens.workspace import Measured, ScratchScope, measure, store, observe_metrics

TURNS_PER_PART = 200

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|a écrit|schrieb|escribió)\b[^:]{0,100}:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_LETTERS = re.compile(r"\w+")
_CODE_FENCE = "```"
_PASSAGES_TYPE = "ARRAY<STRUCT<level INT, passage BIGINT, n_chars INT>>"


def link_replies(messages: DataFrame) -> DataFrame:
    """Strip quotations from `text`, and add `reply_to`, `quote_level`, `conversation` and `position`.

    `reply_to` is the parent message's turn and `quote_level` is the nesting depth of the matching quotation;
    both are null if no earlier message is quoted. `conversation` is the first turn of the conversation, and
    `position` is the message's zero-based index within it.

    All rows are preserved, and null text becomes an empty string. A null `conv_id` is treated as a regular thread,
    and rows with the same thread and turn are treated as one message. A message with a null turn has no parent or
    conversation. Ties go to the later message. Existing columns with the same names are overwritten.
    """
    # Wrap conv_id in a struct to make the join key null-safe.
    keyed_df = messages.select(
        struct("conv_id").alias("thread"), "turn", sanitize_text().alias("text")
    )
    with ScratchScope() as scratch:
        parsed_df = keyed_df.filter("turn IS NOT NULL").withColumn(
            "text", make_scalar_udf(hashed_passages, _PASSAGES_TYPE)("text")
        )
        passages = store(parsed_df).select("thread", "turn", inline("text"))
        replies = store(_find_reply_targets(passages))
        resolved_df = replies.join(
            _resolve_reply_chains(replies).rows, ["thread", "turn"], "left"
        ).select(
            struct("thread.conv_id", "turn").alias("message"),
            struct("reply_to", "quote_level", "start", "distance").alias("link"),
        )
        links = scratch.keep_measured(resolved_df)

    base_df = messages.drop("reply_to", "quote_level", "conversation", "position")
    keyed_df = base_df.withColumn("position", struct("conv_id", "turn"))
    joined_df = lookup_join(
        keyed_df, links.renamed("position", "reply_to"), ["position"]
    )
    link = col("reply_to")
    return joined_df.select(
        *map(quoted, base_df.columns),
        link["reply_to"].alias("reply_to"),
        link["quote_level"].alias("quote_level"),
        coalesce(link["start"], "turn").alias("conversation"),
        coalesce(link["distance"], lit(0)).alias("position"),
    ).withColumn("text", make_scalar_udf(without_quotations, "STRING")(sanitize_text()))


def build_transcripts(
    linked_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group `link_replies` output into (conv_id, conversation, part, messages), with messages in reply order.

    Long conversations are split into parts to bound the row size. Rows are deduplicated per message, keeping the
    minimum (turn, role, text) if they conflict. Messages with a null turn are dropped.
    """
    keys = ["conv_id", "conversation"]
    deduplicated_df = aggregate(
        linked_df.filter("turn IS NOT NULL"),
        [*keys, "position"],
        "min((turn, role, text)) AS message",
    )
    parts = deduplicated_df.withColumn("part", expr(f"position DIV {turns_per_part}"))
    return aggregate(
        parts,
        [*keys, "part"],
        "sort_array(collect_list(struct(position, message))).message AS messages",
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return (quote level, content) for each line. Quote markers inside fenced code blocks are treated as content.

    Attribution lines such as `On Monday, Kim wrote:` are dropped when they introduce a deeper quote level.
    """
    lines, in_code_block = [], False
    for line in text.split("\n"):
        quote_prefix = "" if in_code_block else _QUOTE_MARKS.match(line)[0]
        in_code_block ^= (
            line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
        )
        lines.append((quote_prefix.count(">"), line[len(quote_prefix) :]))

    filtered_lines, next_level = [], 0
    for level, content in reversed(lines):
        if not (next_level > level and _ATTRIBUTION.search(content)):
            filtered_lines.append((level, content))
        if content.strip():
            next_level = level
    return filtered_lines[::-1]


def without_quotations(text: str) -> str:
    """Return the message text with quotations and their attribution lines removed."""
    blocks = groupby(parse_quote_levels(text), lambda line: line[0] == 0)
    unquoted_blocks = (
        "\n".join(content for _, content in lines).strip("\r\n")
        for is_unquoted, lines in blocks
        if is_unquoted
    )
    return "\n\n".join(filter(str.strip, unquoted_blocks))


def hashed_passages(text: str) -> list[tuple[int, int, int]]:
    """Return (quote level, hash, length) for each distinct normalised passage in a message."""
    normalised = {
        (level, " ".join(_LETTERS.findall(passage.casefold())))
        for level, passage in _extract_passages(text)
    }
    return [
        (level, xxhash.xxh3_64_intdigest(passage.encode()) >> 1, len(passage))
        for level, passage in normalised
        if passage
    ]


def _extract_passages(text: str) -> Iterator[tuple[int, str]]:
    """Yield (level, passage) for each sentence and each of its lines, to match rewrapped and single-line quotations."""
    for (level, _), lines in groupby(
        parse_quote_levels(text), lambda line: (line[0], bool(line[1].strip()))
    ):
        for sentence in _SENTENCE_END.split("\n".join(content for _, content in lines)):
            for passage in {sentence, *sentence.split("\n")}:
                yield level, passage


def _find_reply_targets(passages: DataFrame) -> DataFrame:
    """Return (thread, turn, reply_to, quote_level), weighting each passage by length / unquoted occurrence count."""
    join_keys = ["thread", "passage"]
    originals = store(
        aggregate(
            passages.filter("level = 0"),
            join_keys,
            "min(turn) AS reply_to",
            "count(*) AS n_writers",
        )
    )
    matched_quotes = salted_join(
        passages.filter("level > 0"), originals, join_keys
    ).filter("reply_to < turn")
    candidates = aggregate(
        matched_quotes,
        ["thread", "turn", "level", "reply_to"],
        "sum(1000L * n_chars DIV n_writers) AS weight",
    )
    best_matches = aggregate(
        candidates,
        ["thread", "turn"],
        "max((-level AS shallow, weight, reply_to)) AS best",
    )
    return best_matches.selectExpr(
        "thread", "turn", "best.reply_to", "-best.shallow AS quote_level"
    )


def _resolve_reply_chains(replies: DataFrame) -> Measured:
    """Return (thread, turn, start, distance) for each first reply: its conversation's root and the distance to it.

    Uses pointer jumping: each iteration replaces a message's pointer with its target's, doubling the distance covered.
    """
    first_replies = aggregate(replies, ["thread", "reply_to"], "min(turn) AS turn")
    pointers = measure(
        first_replies.selectExpr(
            "thread", "turn", "reply_to AS start", "1L AS distance"
        )
    )
    n_updated = pointers.n_rows
    while n_updated:
        joined_df = lookup_join(
            pointers.rows,
            pointers.renamed("thread", "start", "earlier", "further"),
            ["thread", "start"],
        )
        joined_df, metrics = observe_metrics(joined_df, n_moving="count(earlier)")
        jump_exprs = (
            "coalesce(earlier, start) AS start",
            "distance + coalesce(further, 0) AS distance",
        )
        pointers = measure(joined_df.selectExpr("thread", "turn", *jump_exprs))
        n_updated = metrics.get["n_moving"]
    return pointers
