"""ID3 decision trees stored as tables.

Training scans the rows once to count each combination of values, then grows any number of trees
from those counts with aggregations and joins. The result is a node table with one row per node:

    path             split conditions from the root, such as /review_length=long/vine=true
    depth            0 at the root
    split_attribute  the attribute that the node splits on; null on leaves
    prediction       a leaf's majority label, `unknown` if it has no rows; null on internal nodes
    n_rows           number of training rows that reach the node
    majority         the most frequent training label, also set on internal nodes
    gain             the split's gain under the tree's criterion; null on leaves
    label_counts     training row count per label
    n_test           number of held-out rows that reach the node
    test_counts      held-out row count per label

Held-out counts are propagated without affecting the splits, so a tree is evaluated during training.
Multiple trees can share one table, keyed by the columns named in `by`.
"""
