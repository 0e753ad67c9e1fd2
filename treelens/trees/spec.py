"""Decision tree training configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from treelens.functions.entropy import CONDITIONAL, CRITERIA, JOINT
from treelens.functions.sql import literal
from treelens.operators.features import ATTRIBUTES, DOMAINS, LABEL, MULTIWAY_ATTRIBUTES

DEFAULT_THRESHOLD = 500


class SplitRule(NamedTuple):
    """Split threshold and criterion as SQL expressions, so they can vary per tree within a run."""

    threshold: str
    criterion: str


@dataclass(frozen=True)
class TreeSpec:
    """Training parameters for a decision tree.

    A node is a leaf if it has fewer rows than `threshold`, at most one label, or no unused attribute.
    Otherwise it splits on the highest-gain attribute, even if the gain is negative, with ties broken by
    attribute order. Every value of that attribute gets a child node, even if no rows reach it.

    `domains` declares the allowed values of each attribute and, optionally, the target. A training row with
    any other value fails the job. If omitted, the values are inferred from the tree's training rows.
    """

    target: str
    attributes: Sequence[str]
    threshold: int = DEFAULT_THRESHOLD
    criterion: str = JOINT
    domains: Mapping[str, Sequence[str]] | None = None

    def __post_init__(self):
        object.__setattr__(self, "attributes", tuple(dict.fromkeys(self.attributes)))
        if self.criterion not in CRITERIA:
            raise ValueError(
                f"Unknown criterion {self.criterion!r}; choose one of {CRITERIA}"
            )
        if self.domains is not None:
            undeclared = [name for name in self.attributes if name not in self.domains]
            if undeclared:
                raise ValueError(
                    f"Unknown attributes {undeclared}; values are declared for {list(self.domains)}"
                )
            deduplicated_domains = {
                name: tuple(dict.fromkeys(values))
                for name, values in self.domains.items()
            }
            object.__setattr__(self, "domains", deduplicated_domains)

    @property
    def columns(self) -> list[str]:
        """The input columns required for training."""
        return list(dict.fromkeys([*self.attributes, self.target]))

    @property
    def rule(self) -> SplitRule:
        return SplitRule(literal(self.threshold), literal(self.criterion))


HELPFULNESS_TREE = TreeSpec(LABEL, ATTRIBUTES, domains=DOMAINS)
MULTIWAY_TREE = TreeSpec(LABEL, MULTIWAY_ATTRIBUTES, criterion=CONDITIONAL)
