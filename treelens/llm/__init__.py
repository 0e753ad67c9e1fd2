"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Unless documented otherwise, each operator expects `doc_id`
and `text` columns, treats null text as an empty string, and returns an empty DataFrame for empty input.
"""
