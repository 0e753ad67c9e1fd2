"""Pure Python reference implementations of entropy and ID3, written for clarity, to validate the Spark plans."""

import math
from collections import Counter, defaultdict

from treelens.trees.spec import TreeSpec


def entropy(values) -> float:
    counts = Counter(values)
    return sum(
        n / counts.total() * math.log2(counts.total() / n) for n in counts.values()
    )


def split_entropy(
    rows: list[dict], attribute: str, target: str, criterion: str
) -> float:
    branches = defaultdict(Counter)
    for row in rows:
        branches[row[attribute]][row[target]] += 1
    bits = 0.0
    for label_counts in branches.values():
        total = len(rows) if criterion == "joint" else label_counts.total()
        bits += (
            label_counts.total()
            / len(rows)
            * sum(n / total * math.log2(total / n) for n in label_counts.values())
        )
    return bits


def _escape_path_value(text: str) -> str:
    return "".join(f"%{ord(char):02X}" if char in "%/=" else char for char in text)


def grow(rows: list[dict], spec: TreeSpec) -> list[tuple]:
    """Grow a tree from string-valued rows and return (path, depth, split_attribute, prediction, n_rows) per node."""
    domains = spec.domains or {
        name: {row[name] for row in rows} for name in spec.attributes
    }
    nodes, stack = [], [((), rows)]
    while stack:
        conditions, subset = stack.pop()
        path = "".join(
            f"/{_escape_path_value(name)}={_escape_path_value(value)}"
            for name, value in conditions
        )
        label_counts = Counter(row[spec.target] for row in subset)
        scores = {
            name: split_entropy(subset, name, spec.target, spec.criterion)
            for name in spec.attributes
            if name not in dict(conditions)
        }
        if len(label_counts) > 1 and scores and len(subset) >= spec.threshold:
            best = next(
                name
                for name, score in scores.items()
                if score <= min(scores.values()) + 1e-12
            )
            nodes.append((path, len(conditions), best, None, len(subset)))
            for value in domains[best]:
                stack.append(
                    (
                        (*conditions, (best, value)),
                        [row for row in subset if row[best] == value],
                    )
                )
        else:
            nodes.append(
                (
                    path,
                    len(conditions),
                    None,
                    max(sorted(label_counts), key=label_counts.get, default="unknown"),
                    len(subset),
                )
            )
    return nodes


def find_terminal_node(nodes: list[tuple], row: dict) -> tuple | None:
    """Traverse the tree and return the deepest node the row reaches."""
    by_path = {node[0]: node for node in nodes}
    node = by_path.get("")
    while (
        node
        and node[2] in row
        and (
            child := by_path.get(
                f"{node[0]}/{_escape_path_value(node[2])}={_escape_path_value(row[node[2]])}"
            )
        )
    ):
        node = child
    return node
