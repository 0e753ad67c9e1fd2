"""Helpers for safely quoting identifiers and literals in Spark SQL expressions."""

import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w /=%:.,;+&()-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_text(name: str) -> str:
    """Cast the named column to a string: numbers in decimal, booleans as `true` and `false`."""
    return f"CAST({quoted(name)} AS STRING)"


def literal(value: str | float) -> str:
    """Build a SQL literal. Strings with special characters are hex-encoded so parser settings cannot alter them."""
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{value!r}D"
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def array_literal(values: Iterable[str | float], element_type: str = "STRING") -> str:
    """Build an array of SQL literals."""
    return array_of(map(literal, values), element_type)


def array_of(elements: Iterable[str], element_type: str = "STRING") -> str:
    """Build an array of expressions, cast so that it keeps its element type when empty."""
    return f"CAST(array({', '.join(elements)}) AS ARRAY<{element_type}>)"
