"""Predefined jobs for an exported shop database and its warehouse catalog.

Each job takes a SparkSession and the directory of exported tables, and returns a DataFrame. Jobs
that write data also accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
