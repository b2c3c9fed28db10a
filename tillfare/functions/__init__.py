"""Builders for scalar and aggregate Spark SQL expressions.

Each function takes SQL expression strings (usually column names) and returns one. Using strings instead of
``Column`` objects lets the same definition work in ``selectExpr``, streaming queries and catalog views.
The expressions are independent of the session time zone and ANSI mode, and never raise on malformed input.
"""
