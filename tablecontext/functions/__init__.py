"""Spark SQL expression builders for formatting values, timestamps, JSON and IDs.

The functions take their operands as SQL strings and return SQL for `selectExpr` or `F.expr`. A
schema can have thousands of columns, and a SQL string takes one JVM call, whereas a `Column` tree
takes several per node. Escape identifiers and other external input with `functions.sql`.
"""
