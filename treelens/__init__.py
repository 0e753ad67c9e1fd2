"""Profile categorical data and train, apply and evaluate ID3 decision trees on Spark."""

from treelens.sources.results import load_table
from treelens.trees.analysis import prune, rules, summary
from treelens.trees.estimator import ID3Classifier, ID3Model
from treelens.trees.scoring import score
from treelens.trees.spec import TreeSpec
from treelens.trees.training import fit

__all__ = [
    "ID3Classifier",
    "ID3Model",
    "TreeSpec",
    "fit",
    "load_table",
    "prune",
    "rules",
    "score",
    "summary",
]
