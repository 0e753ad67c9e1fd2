"""DataFrame transformations for parsing, features, counts, information gain, cut points and metrics.

Many operators share two arguments. `by` lists grouping columns; each group is processed independently.
`weight` is an expression for the number of rows that each input row represents, so an operator can run
on the pre-aggregated output of `counts.combination_counts` instead of the raw rows.
"""
