"""Node paths such as `/review_length=long/vine=true`: one step per test, empty at the root."""

from treelens.functions.sql import as_text, literal

# Reserved path characters and their percent-encoded forms.
ESCAPES = (("%", "%25"), ("/", "%2F"), ("=", "%3D"))


def escape(text: str) -> str:
    """Build an expression that percent-encodes the reserved path characters in `text`."""
    for char, escaped in ESCAPES:
        text = f"replace({text}, '{char}', '{escaped}')"
    return text


def unescape(text: str) -> str:
    """Build an expression that reverses `escape`."""
    for char, escaped in reversed(ESCAPES):
        text = f"replace({text}, '{escaped}', '{char}')"
    return text


def escape_constant(text: str) -> str:
    """Percent-encode the reserved path characters in a Python string."""
    for char, escaped in ESCAPES:
        text = text.replace(char, escaped)
    return text


def unescape_constant(text: str) -> str:
    """Reverse `escape_constant`."""
    for char, escaped in reversed(ESCAPES):
        text = text.replace(escaped, char)
    return text


def constant_step(attribute: str, value: str = "") -> str:
    """Build a path step from a constant attribute and value, as a Python string."""
    return f"/{escape_constant(attribute)}={escape_constant(value)}"


def step(attribute: str, value: str) -> str:
    """Build a path step from attribute and value expressions."""
    return f"concat('/', {escape(attribute)}, '=', {escape(value)})"


def column_step(name: str) -> str:
    """Build a row's path step for a split on the named column."""
    return f"concat({literal(constant_step(name))}, {escape(as_text(name))})"


def step_attribute(path_step: str) -> str:
    """Extract the split attribute from a path step."""
    return unescape(f"substr(substring_index({path_step}, '=', 1), 2)")


def depth(path: str) -> str:
    """Count the steps in a path."""
    return f"(length({path}) - length(replace({path}, '/', '')))"


def parent(path: str) -> str:
    """Return the parent path, or null for the root."""
    return f"IF({path} = '', NULL, substring_index({path}, '/', {depth(path)}))"


def ancestor_paths(path: str) -> str:
    """Return the paths of all nodes from the root to this node, inclusive."""
    return f"transform(sequence(1, {depth(path)} + 1), parts -> substring_index({path}, '/', parts))"


def path_to_rule(path: str) -> str:
    """The path in words: `review_length = long AND vine = true`."""
    return unescape(f"replace(replace(substr({path}, 2), '=', ' = '), '/', ' AND ')")
