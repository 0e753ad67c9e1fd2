"""String length and strict parsing expressions. Spark's built-in casts accept padding and partial dates."""


def _count_utf16_units(text: str) -> str:
    return f"shiftright(octet_length(encode({text}, 'UTF-16BE')), 1)"


def utf16_length(text: str) -> str:
    """Return the length in UTF-16 code units, or 0 for null. Characters above U+FFFF count as two units."""
    is_ascii = f"length({text}) = octet_length({text})"
    return (
        f"coalesce(IF({is_ascii}, octet_length({text}), {_count_utf16_units(text)}), 0)"
    )


def shorter_than(text: str, limit: int) -> str:
    """Check whether `text` has fewer than `limit` UTF-16 code units.

    A code unit takes one to three bytes in UTF-8, so the byte length decides most cases without decoding.
    """
    n_bytes = f"coalesce(octet_length({text}), 0)"
    exact_check = f"length({text}) < {limit} AND {_count_utf16_units(text)} < {limit}"
    return f"({n_bytes} < {limit} OR ({n_bytes} < {3 * limit} AND {exact_check}))"


def parse_strict_integer(text: str, sql_type: str = "INT") -> str:
    """Parse ASCII digits with an optional sign as `sql_type`. Return null for other input or on overflow."""
    return (
        f"IF({text} RLIKE r'\\A[+-]?[0-9]+\\z', try_cast({text} AS {sql_type}), NULL)"
    )


def parse_strict_date(text: str) -> str:
    """Parse a valid date in exactly yyyy-MM-dd format. Return null for other input."""
    return f"IF({text} RLIKE r'\\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\z', try_cast({text} AS DATE), NULL)"
