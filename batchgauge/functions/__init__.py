"""Scalar expression builders.

Each takes and returns Spark SQL strings for use in `selectExpr`, `where` or `functions.expr`. A report has about a
hundred derived columns; as strings they need one JVM call per column instead of one per operator.
"""
