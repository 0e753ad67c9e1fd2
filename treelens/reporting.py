"""Logging and strict-mode errors for records rejected by jobs."""

import logging

logger = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised in strict mode for input that a job would otherwise skip or quarantine."""


def report_problem(count: int, description: str, strict: bool = False) -> None:
    """Log the number of invalid records, or raise `BadInputError` if there are any and `strict` is set."""
    if count and strict:
        raise BadInputError(f"{count} {description}")
    logger.log(logging.WARNING if count else logging.INFO, "%d %s", count, description)
