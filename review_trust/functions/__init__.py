"""Spark SQL expression builders.

Each takes column names or SQL strings and returns a SQL string for use in `selectExpr`,
`where`, `named` or `spark.sql`. All expressions are evaluated in the JVM.
"""
