"""Builders for scalar and aggregate Spark SQL expression strings, for use in `selectExpr`, `where` and `expr`.

Arguments are column names or other expressions. All expressions are evaluated in the JVM.
"""
