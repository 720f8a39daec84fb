"""Scalar SQL expression helpers.

Each helper takes and returns Spark SQL expression strings, so helpers can be composed and passed to
`selectExpr`, `where`, `expr` or `spark.sql`. All of them compile to built-in expressions, and none
depends on the session's time zone or ANSI mode.
"""
