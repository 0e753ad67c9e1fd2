"""Expressions that convert raw review fields into categorical features and labels."""

from treelens.functions.text import shorter_than

# Labels, placeholder values and default binning thresholds.
HELPFUL = "Helpful"
NOT_HELPFUL = "Not Helpful"
UNKNOWN = "unknown"
MISSING = "missing"
HIGH_RATING_THRESHOLD = 3
LONG_BODY_THRESHOLD = 200


def bin_star_rating(rating: str, threshold: int = HIGH_RATING_THRESHOLD) -> str:
    """Bin a rating as `low` below the threshold and `high` at or above it. The range is not validated."""
    return f"CASE WHEN {rating} < {threshold} THEN 'low' WHEN {rating} >= {threshold} THEN 'high' END"


def bin_review_length(body: str, threshold: int = LONG_BODY_THRESHOLD) -> str:
    """Bin the raw text as `short` if it is null or under `threshold` UTF-16 code units, otherwise `long`."""
    return f"IF({shorter_than(body, threshold)}, 'short', 'long')"


def parse_flag(text: str) -> str:
    """Parse a flag as true only if it is exactly `Y`; null, `y` and `Y ` are false."""
    return f"({text} <=> 'Y')"


def label_helpful(helpful_votes: str) -> str:
    """Label a review as helpful if it has at least one helpful vote, regardless of total votes."""
    return f"CASE WHEN {helpful_votes} > 0 THEN '{HELPFUL}' WHEN {helpful_votes} <= 0 THEN '{NOT_HELPFUL}' END"


def fill_missing(text: str) -> str:
    """Replace null with the `MISSING` category."""
    return f"coalesce({text}, '{MISSING}')"
